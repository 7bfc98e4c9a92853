"""Item-level and trade-table reports, and the idempotent rebuild of the trade table.

Item reports reuse the ingest classification (items counted once per
``resp_id``). Trade-table reports aggregate the stored table; each groups on
well-spread keys first (partial aggregation inside every task), so one hot
region does not turn into one hot task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aptfeed.functions.dates import trade_date_int
from aptfeed.functions.text import clean_amount, compose_address, parse_int, strip_text
from aptfeed.operators.regions import lookup_first_match
from aptfeed.operators.trades import build_trade_records, reject_records
from aptfeed.plans.ingest import classified_items, feed_items
from aptfeed.plans.responses import PAGE_KEYS, latest_good_ids, response_facts
from aptfeed.schemas import RAW_ITEM_COLUMNS, TRADE_VALUE_COLUMNS

ITEM_KEY = ["resp_id", "item_no"]


def extract_item_fields(feed: DataFrame) -> DataFrame:
    """The eleven raw fields of every item, once per ``(resp_id, item_no)``."""
    return feed_items(feed).select(*ITEM_KEY, *RAW_ITEM_COLUMNS)


def lookup_items(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Every item labelled with the first region row of its own code; never multiplies items."""
    return lookup_first_match(feed_items(feed), dim, "region_code").select(*ITEM_KEY, "code", "state", "district")


def item_columns(feed: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Items with the derived columns of the trade record, before any check."""
    items = feed_items(feed)
    if dim is not None:
        items = lookup_first_match(items, dim, "region_code")
    return items


def clean_amounts(feed: DataFrame) -> DataFrame:
    return feed_items(feed).select(*ITEM_KEY, clean_amount("amount").alias("amount_clean"))


def strip_neighbourhoods(feed: DataFrame) -> DataFrame:
    return feed_items(feed).select(*ITEM_KEY, strip_text("dong").alias("dong_clean"))


def trade_dates(feed: DataFrame) -> DataFrame:
    from aptfeed.functions.dates import compose_trade_date

    return feed_items(feed).select(*ITEM_KEY, compose_trade_date("y", "m", "d").alias("trade_date"))


def addresses(feed: DataFrame, dim: DataFrame) -> DataFrame:
    labelled = lookup_first_match(feed_items(feed), dim, "region_code")
    return labelled.select(
        *ITEM_KEY, compose_address("state", "district", strip_text("dong"), "lot").alias("address")
    )


def item_region_mismatch(feed: DataFrame) -> DataFrame:
    """Items whose own region code is missing, not an integer, or not the requested code."""
    items = feed_items(feed)
    code = parse_int("region_code", "bigint")
    mismatch = code.isNull() | (code != F.col("req_code").cast("bigint"))
    return items.where(mismatch).groupBy("req_code", "region_code").agg(F.count(F.lit(1)).alias("n"))


def late_items(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Valid items whose trade month differs from the month requested."""
    c = classified_items(feed, dim)
    return c.where(
        F.col("reject_reason").isNull() & (F.substring("trade_date", 1, 6) != F.col("deal_ymd"))
    ).select("resp_id", "item_no", "req_code", "deal_ymd", "trade_date")


def reject_summary(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Rejected items counted per requested code and reason."""
    c = classified_items(feed, dim)
    return (
        c.where(F.col("reject_reason").isNotNull())
        .groupBy("req_code", "reject_reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _dated(trades: DataFrame) -> DataFrame:
    return trades.where(trade_date_int("trade_date").isNotNull())


def monthly_trade_counts(trades: DataFrame) -> DataFrame:
    """Rows and distinct value rows (all but ``insert_ymd``) per region name pair and month.

    First a count per distinct value row (spread over every column), then a
    sum per month: both phases combine map-side.
    """
    per_value = (
        _dated(trades)
        .withColumn("month", F.substring("trade_date", 1, 6))
        .groupBy("month", *TRADE_VALUE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_value.groupBy("address_1", "address_2", "month").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )


def repeated_trade_rows(trades: DataFrame) -> DataFrame:
    """Value rows (all but ``insert_ymd``) stored more than once, with their load count."""
    return (
        trades.groupBy(*TRADE_VALUE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("insert_ymd").alias("n_loads"))
        .where(F.col("n_rows") > 1)
    )


def nonnumeric_amounts(trades: DataFrame) -> DataFrame:
    """Stored prices that are empty or hold anything but ASCII digits, counted per region."""
    amount = F.col("trade_amount")
    bad = (amount == F.lit("")) | amount.rlike("[^0-9]")
    return trades.where(bad).groupBy("address_1", "address_2", "trade_amount").agg(F.count(F.lit(1)).alias("n"))


def latest_good_responses(feed: DataFrame) -> DataFrame:
    """Stored rows of the newest good response per request page (copies included)."""
    winners = latest_good_ids(response_facts(feed)).select("resp_id")
    return feed.join(winners, "resp_id", "left_semi")


def upsert_batch(feed: DataFrame, dim: DataFrame, at: _dt.datetime | str | Column | None = None) -> DataFrame:
    """Trades of the newest good response of each request page, with that response's keys."""
    latest = latest_good_responses(feed)
    c = classified_items(latest, dim)
    return build_trade_records(c, at, keep=["resp_id", *PAGE_KEYS])


def upsert_pages(feed: DataFrame) -> DataFrame:
    """The request pages an upsert batch replaces: every page with a good response."""
    return latest_good_ids(response_facts(feed)).select(*PAGE_KEYS, "resp_id")


def merge_by_request(existing: DataFrame, batch: DataFrame, pages: DataFrame) -> DataFrame:
    """Existing rows of pages not in ``pages``, plus the batch: a page's rows are replaced whole.

    A page whose newest response holds no trade still replaces its old rows.
    Running the merge again with the same batch gives the same table.
    """
    kept = existing.join(pages.select(*PAGE_KEYS).distinct(), PAGE_KEYS, "left_anti")
    return kept.select(*existing.columns).unionByName(batch.select(*existing.columns))


def upsert_trades(
    feed: DataFrame, dim: DataFrame, out_dir: str, existing: DataFrame | None = None, at: _dt.datetime | str | Column | None = None
) -> DataFrame:
    """Merge the newest good responses of ``feed`` into ``existing``; returns the new table.

    Writes two new tables under ``out_dir``: ``trades``, the merged table, and
    ``rejects``, the items that fail a check. ``existing`` (default: no rows) isn't
    changed, so a run that fails leaves it whole, and repeating a run gives the same
    table. Items are parsed once, for both tables.
    """
    spark = feed.sparkSession
    winners = upsert_pages(feed)
    winners.write.parquet(f"{out_dir}/pages")
    pages = spark.read.parquet(f"{out_dir}/pages")
    latest = feed.join(pages.select("resp_id"), "resp_id", "left_semi")
    classified_items(latest, dim).write.parquet(f"{out_dir}/items")
    items = spark.read.parquet(f"{out_dir}/items")
    reject_records(items).write.parquet(f"{out_dir}/rejects")
    batch = build_trade_records(items, at, keep=["resp_id", *PAGE_KEYS])
    merged = batch if existing is None else merge_by_request(existing, batch, pages)
    merged.write.parquet(f"{out_dir}/trades")
    return spark.read.parquet(f"{out_dir}/trades")


def store_vs_feed_counts(trades: DataFrame, feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Per region name pair and month: trades the feed yields vs distinct stored value rows."""
    feed_side = (
        upsert_batch(feed, dim, "2000-01-01 00:00:00")
        .withColumn("month", F.substring("trade_date", 1, 6))
        .groupBy("address_1", "address_2", "month")
        .agg(F.count(F.lit(1)).alias("feed_n"))
    )
    store_side = (
        _dated(trades)
        .withColumn("month", F.substring("trade_date", 1, 6))
        .select("month", *TRADE_VALUE_COLUMNS)
        .distinct()
        .groupBy("address_1", "address_2", "month")
        .agg(F.count(F.lit(1)).alias("store_n"))
    )
    keys = ["address_1", "address_2", "month"]
    joined = feed_side.join(store_side, [feed_side[k].eqNullSafe(store_side[k]) for k in keys], "full")
    return joined.select(
        *[F.coalesce(feed_side[k], store_side[k]).alias(k) for k in keys],
        F.coalesce(F.col("feed_n"), F.lit(0)).cast("bigint").alias("feed_n"),
        F.coalesce(F.col("store_n"), F.lit(0)).cast("bigint").alias("store_n"),
    )
