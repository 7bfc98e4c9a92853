"""Ingest jobs: stored feed responses to trades, rejects and coverage.

Plan shape: one scan of the response store (only HTTP 200 rows reach the XML
parse), a narrow parse that explodes items, a broadcast lookup of the region
list reduced to one row per code, and column expressions for the checks and
the record. Stored copies of one response (same ``resp_id``) are counted once:
they are removed before the parse, in the job's one large shuffle, which also
spreads the documents over all tasks; the per-response decision of
``drop_response`` reuses that partitioning.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aptfeed.operators.regions import label_from_request, lookup_first_match
from aptfeed.operators.trades import build_trade_records, classify_items, reject_records
from aptfeed.operators.xml_items import extract_items
from aptfeed.schemas import FEED_COLUMNS, RAW_ITEM_COLUMNS, TRADE_COLUMNS

CONTEXT = ["resp_id", "req_code", "deal_ymd", "page_no"]
ON_ERROR_MODES = ("quarantine", "drop_response")


def feed_items(feed: DataFrame, once: bool = True, keep: list[str] = CONTEXT, mark_malformed: bool = False, cancelled: bool = False) -> DataFrame:
    """Raw item rows (columns ``keep`` of the response, ``item_no``, eleven raw fields) of usable responses.

    With ``once``, stored copies of a response contribute their items once. With
    ``mark_malformed``, a body that isn't well-formed gives a row with ``item_no`` 0; with
    ``cancelled``, the item's field of that name is added.
    """
    if once:
        feed = feed.where(F.col("http_status") == 200).dropDuplicates(["resp_id"])
    return extract_items(feed, keep, mark_malformed, cancelled)


def classified_items(
    feed: DataFrame, dim: DataFrame, label_by: str = "item", once: bool = True, keep: list[str] = CONTEXT, mark_malformed: bool = False,
    cancelled: bool = False,
) -> DataFrame:
    """Items with region labels, ``trade_date`` and ``reject_reason``.

    ``label_by='item'`` uses each item's own region code; ``'request'`` uses
    the code that was requested and ignores the item's tag.
    """
    items = feed_items(feed, once, keep, mark_malformed, cancelled)
    if label_by == "request":
        labelled = label_from_request(items, dim, "req_code")
    else:
        labelled = lookup_first_match(items, dim, "region_code")
    return classify_items(labelled)


def drop_failed_responses(classified: DataFrame) -> DataFrame:
    """Keep only items of responses (by ``resp_id``) where every item passes.

    A response has at most one page of items, so each window partition is
    small; the window reuses the ``resp_id`` partitioning of the de-duplication.
    """
    w = Window.partitionBy("resp_id")
    bad = F.max(F.col("reject_reason").isNotNull().cast("int")).over(w)
    return classified.withColumn("_bad", bad).where(F.col("_bad") == 0).drop("_bad")


def ingest_trades(
    feed: DataFrame,
    dim: DataFrame,
    at: _dt.datetime | str | Column | None = None,
    on_error: str = "quarantine",
) -> tuple[DataFrame, DataFrame]:
    """Stored responses to ``(trades, rejects)``.

    ``on_error='quarantine'`` rejects only failing items. ``'drop_response'``
    is the strict mode: one failing item also drops every other trade of its
    response. Rejects are the same in both modes.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    classified = classified_items(feed, dim)
    valid_source = drop_failed_responses(classified) if on_error == "drop_response" else classified
    return build_trade_records(valid_source, at), reject_records(classified)


def ingest_trades_by_request(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Variant ingest: items labelled by the requested region; no load stamp."""
    classified = classified_items(feed, dim, label_by="request")
    return build_trade_records(classified, stamp=False)


def malformed_responses(feed: DataFrame, marked: DataFrame) -> DataFrame:
    """The responses that ``marked`` items (see ``feed_items``) say aren't well-formed, once per ``resp_id``."""
    bad = marked.where("item_no = 0").select("resp_id")
    return feed.where(F.col("http_status") == 200).join(bad, "resp_id", "left_semi").select(*FEED_COLUMNS).dropDuplicates(["resp_id"])


def run_trades(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Trades for coverage only, without a load stamp."""
    return build_trade_records(classified_items(feed, dim), stamp=False)


@dataclass
class IngestOutputs:
    """Where one ingest run put its results."""

    trades: str
    rejects: str
    malformed: str


def run_ingest(
    feed: DataFrame,
    dim: DataFrame,
    trade_target,
    quarantine_dir: str,
    at: _dt.datetime | str | None = None,
    on_error: str = "quarantine",
) -> IngestOutputs:
    """Ingest and store: append trades, write rejects and malformed responses to quarantine.

    The classified items are written once to a staging table in the
    quarantine folder; trades, rejects and the ids of malformed responses are then
    read from it, so each document is parsed once and the run's lineage is cut at a
    stored table. A response without items writes nothing.
    """
    from aptfeed.sources.trade_store import append_trades

    spark = feed.sparkSession
    at = at or _dt.datetime.now(_dt.timezone.utc)
    staged_path = f"{quarantine_dir}/staged-{uuid.uuid4().hex}"
    classified = classified_items(feed, dim, mark_malformed=True)
    if on_error == "drop_response":
        w = Window.partitionBy("resp_id")
        classified = classified.withColumn(
            "_response_ok", F.max(F.col("reject_reason").isNotNull().cast("int")).over(w) == 0
        )
    else:
        classified = classified.withColumn("_response_ok", F.lit(True))
    classified.write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    trades = build_trade_records(staged.where("_response_ok"), at)
    append_trades(trades, trade_target)
    rejects_path = f"{quarantine_dir}/rejects"
    reject_records(staged.where("item_no > 0")).write.mode("append").parquet(rejects_path)
    malformed_path = f"{quarantine_dir}/malformed_responses"
    malformed_responses(feed, staged).write.mode("append").parquet(malformed_path)
    target = trade_target if isinstance(trade_target, str) else trade_target.table
    return IngestOutputs(trades=target, rejects=rejects_path, malformed=malformed_path)


__all__ = [
    "CONTEXT",
    "RAW_ITEM_COLUMNS",
    "TRADE_COLUMNS",
    "classified_items",
    "drop_failed_responses",
    "feed_items",
    "ingest_trades",
    "ingest_trades_by_request",
    "malformed_responses",
    "run_ingest",
    "run_trades",
]
