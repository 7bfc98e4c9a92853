"""Structured Streaming jobs: continuous ingest and continuous coverage.

Responses are read as a stream from the response store. There is no watermark
and nothing is dropped for age: an old month or a late arrival is always
ingested, and a late trade still lowers a region's first date.

* ``stream_ingest`` de-duplicates responses by ``resp_id`` in streaming state
  (keys only, kept across restarts in the checkpoint), parses them with the
  same transforms as the batch ingest, and appends trades and rejects through
  Spark's file sink, whose commit log makes each micro-batch land exactly
  once, even when a batch is replayed after a failure.
* ``stream_coverage`` folds each micro-batch into the latest coverage
  snapshot of an earlier batch and writes the result as a new snapshot of its
  own. A snapshot counts once it is complete, so neither a half-written nor a
  replayed batch loses bounds.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aptfeed.functions.dates import stamp_ingest_time
from aptfeed.operators.coverage import scan_coverage_frame, update_coverage
from aptfeed.operators.regions import lookup_first_match
from aptfeed.operators.trades import build_trade_records, classify_items, reject_records
from aptfeed.operators.xml_items import extract_items
from aptfeed.plans.ingest import CONTEXT, run_trades
from aptfeed.schemas import COVERAGE_COLUMNS, FEED_SCHEMA, TRADE_COLUMNS


def read_response_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stored responses as a stream; ``path`` is a Parquet file or a folder of them."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, a path may name one file, which a stream takes no other way.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _classified_stream(responses: DataFrame, dim: DataFrame) -> DataFrame:
    once = responses.dropDuplicates(["resp_id"])
    items = extract_items(once, keep=CONTEXT)
    return classify_items(lookup_first_match(items, dim, "region_code"))


def stream_ingest(
    responses: DataFrame,
    dim: DataFrame,
    trade_target: str,
    quarantine_target: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the trade and quarantine streams; returns both running queries.

    ``insert_ymd`` is the micro-batch's load time, shared by all rows of a
    response. ``trigger`` is passed to ``DataStreamWriter.trigger`` (for
    example ``{"availableNow": True}``).
    """
    trigger = trigger or {"processingTime": "1 minute"}
    classified = _classified_stream(responses, dim)
    trades = build_trade_records(classified, at=F.current_timestamp()).select(*TRADE_COLUMNS)
    rejects = reject_records(classified)
    q_trades = (
        trades.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(checkpoint_dir, "trades"))
        .outputMode("append")
        .trigger(**trigger)
        .start(trade_target)
    )
    q_rejects = (
        rejects.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(checkpoint_dir, "rejects"))
        .outputMode("append")
        .trigger(**trigger)
        .start(quarantine_target)
    )
    return q_trades, q_rejects


def latest_snapshot(spark: SparkSession, snapshot_table: str, initial: DataFrame, before: int | None = None) -> DataFrame:
    """The newest complete snapshot (of a batch earlier than ``before``), or ``initial`` if there is none.

    Only file names are listed, not earlier snapshots read. An error while listing is raised.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{snapshot_table}/batch_id=*/run=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(marks) or []
    runs = [f.getPath().getParent() for f in found]
    numbered = [(int(r.getParent().getName().partition("=")[2]), r.toString()) for r in runs]
    numbered = [x for x in numbered if before is None or x[0] < before]
    return spark.read.parquet(max(numbered)[1]).select(*COVERAGE_COLUMNS) if numbered else initial


def stream_coverage(
    responses: DataFrame,
    dim: DataFrame,
    coverage: DataFrame,
    snapshot_table: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep coverage current: each micro-batch adds a snapshot.

    ``coverage`` is the stored coverage table the stream starts from. The
    snapshot table is partitioned by ``batch_id`` and ``run``; ``latest_snapshot`` reads the newest.
    """
    trigger = trigger or {"processingTime": "1 minute"}
    spark = responses.sparkSession
    start = scan_coverage_frame(coverage)

    def fold(batch: DataFrame, batch_id: int) -> None:
        previous = latest_snapshot(spark, snapshot_table, start, before=batch_id)
        merged = update_coverage(previous, run_trades(batch, dim))
        merged.write.parquet(f"{snapshot_table}/batch_id={batch_id}/run={uuid.uuid4().hex}")

    return (
        responses.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


__all__ = [
    "latest_snapshot",
    "read_response_stream",
    "stamp_ingest_time",
    "stream_coverage",
    "stream_ingest",
]
