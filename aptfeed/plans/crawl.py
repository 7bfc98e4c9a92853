"""Collection runs that carry on from one another.

A run plans the requests that have no good answer yet, fetches them, ingests the answers
and brings coverage up to date. Everything lies in one state folder, in a subfolder for
each run. Each step writes a new table there and counts once it is complete, so nothing
that is in use is ever written over. A run that was cut off is finished by the next call,
from its first incomplete step on: what was fetched isn't fetched again.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptfeed.operators.coverage import scan_coverage_frame, update_coverage
from aptfeed.operators.requests import plan_requests
from aptfeed.operators.trades import build_trade_records, reject_records
from aptfeed.plans.ingest import classified_items, malformed_responses
from aptfeed.plans.responses import plan_missing_requests
from aptfeed.schemas import COVERAGE_COLUMNS, FEED_SCHEMA, TRADE_SCHEMA
from aptfeed.sources.csv_files import scan_coverage_csv, write_coverage
from aptfeed.sources.feed import fetch_responses

Fetch = Callable[[DataFrame], DataFrame]


def finished(spark: SparkSession, state: str, table: str) -> dict[str, str]:
    """For each run that has completed ``table``, by name and in order, the path of what it wrote."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{state}/run-*/{table}-*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern) or []
    paths = sorted(str(f.getPath().getParent()) for f in files)
    return {p.split("/")[-2]: p for p in reversed(paths)}


def _read(spark: SparkSession, state: str, table: str, schema) -> DataFrame:
    paths = [*finished(spark, state, table).values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def stored_responses(spark: SparkSession, state: str) -> DataFrame:
    """Every answer that any run got, failures included."""
    return _read(spark, state, "responses", FEED_SCHEMA)


def stored_trades(spark: SparkSession, state: str) -> DataFrame:
    """The trade table: what each run appended."""
    return _read(spark, state, "trades", TRADE_SCHEMA)


def stored_coverage(spark: SparkSession, state: str) -> DataFrame | None:
    """Coverage after the last complete run; None before the first."""
    tables = finished(spark, state, "coverage")
    return scan_coverage_frame(scan_coverage_csv(spark, tables[max(tables)])).select(*COVERAGE_COLUMNS) if tables else None


def crawl(
    regions: DataFrame, state: str, endpoint: str, end_month: str, coverage: DataFrame,
    fetch: Fetch = fetch_responses, at: _dt.datetime | str | None = None,
) -> DataFrame:
    """One collection run for all months through ``end_month``; returns coverage after it.

    ``coverage`` is the stored coverage table that the first run starts from. ``fetch`` turns
    requests into responses; the default asks the live feed, and honours its robots rules.
    A run that was cut off after it had planned its requests is finished first.
    """
    spark = regions.sparkSession
    started, done = finished(spark, state, "requests"), finished(spark, state, "coverage")
    for run in sorted(set(started) - set(done)):
        _run(spark, state, run, lambda: None, coverage, regions, fetch, at)

    def plan() -> DataFrame:
        if not finished(spark, state, "responses"):
            return plan_requests(regions, endpoint, end_month)
        return plan_missing_requests(stored_responses(spark, state), regions, endpoint, end_month)

    return _run(spark, state, f"run-{len(started) + 1:06d}", plan, coverage, regions, fetch, at)


def _run(spark: SparkSession, state: str, run: str, plan: Callable, coverage: DataFrame, regions: DataFrame, fetch: Fetch, at) -> DataFrame:
    def step(table: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The table as this run stored it, made now if it isn't complete."""
        if run not in finished(spark, state, table):
            make().write.parquet(f"{state}/{run}/{table}-{uuid.uuid4().hex}")
        return spark.read.parquet(finished(spark, state, table)[run])

    requests = step("requests", plan)
    answers = step("responses", lambda: fetch(requests))
    items = step("items", lambda: classified_items(answers, regions, mark_malformed=True))
    step("rejects", lambda: reject_records(items.where("item_no > 0")))
    step("malformed", lambda: malformed_responses(answers, items))
    trades = step("trades", lambda: build_trade_records(items, at or _dt.datetime.now(_dt.timezone.utc)))
    before = stored_coverage(spark, state)
    now = update_coverage(scan_coverage_frame(coverage) if before is None else before, trades)
    write_coverage(now, f"{state}/{run}/coverage-{uuid.uuid4().hex}")
    return stored_coverage(spark, state)
