"""Named queries over a folder of stored tables, each a function of ``(spark, folder)``.

``folder`` holds ``legal_codes``, ``region_codes``, ``coverage_status``,
``feed_responses`` and ``apt_trades`` as Parquet. Queries that write (trade
appends, quarantine tables, CSV files, coverage snapshots) write into a new
folder under the session's shared work folder (``spark.checkpoint.dir``) and
return what they wrote, read back. The run parameters below are fixed so that
results are reproducible; the underlying functions take them as arguments.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptfeed.operators import regions as reg
from aptfeed.operators.coverage import (
    date_bounds,
    merge_bounds,
    empty_coverage,
    scan_coverage_frame,
    update_coverage,
)
from aptfeed.operators.requests import plan_requests, region_month_grid
from aptfeed.plans import coverage_jobs, dimension, ingest, responses, trades
from aptfeed.schemas import COVERAGE_COLUMNS, TRADE_COLUMNS
from aptfeed.session import new_run_dir
from aptfeed.sources import csv_files
from aptfeed.sources import tables as tb
from aptfeed.sources.trade_store import append_trades as append_to_store
from aptfeed.sources.trade_store import read_trade_table as read_store

# Feed endpoint the stored requests were made against; request URLs append
# their parameters directly to it.
ENDPOINT = "https://trade-feed.example/v1/apt/deals?"
# Last month planned by request queries (the stored feed covers 2006-01 to 2026-12).
END_MONTH = "202612"
# Load time stamped on trades by the ingest queries (UTC).
LOAD_TIME = "2027-01-01 00:00:00"
# Responses fetched from then on are merged into the table that earlier ones gave.
MERGED_SINCE = "2025-01-01 00:00:00"


# --- region dimension -------------------------------------------------------

def q_build_region_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce the code master to the region dimension and store it as CSV; return the dimension."""
    dim = reg.build_region_dim(tb.legal_codes(spark, folder))
    out = os.path.join(new_run_dir(spark, "region-dim"), "region_dim.csv")
    csv_files.write_region_dim(dim, out)
    return csv_files.scan_region_dim(spark, out)


def q_write_region_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dimension as headed UTF-8 CSV and read it back."""
    return q_build_region_dim(spark, folder)


def q_filter_active_codes(spark: SparkSession, folder: str) -> DataFrame:
    return reg.filter_active_codes(tb.legal_codes(spark, folder))


def q_split_legal_names(spark: SparkSession, folder: str) -> DataFrame:
    return reg.split_legal_names(tb.legal_codes(spark, folder))


def q_scan_code_master(spark: SparkSession, folder: str) -> DataFrame:
    return dimension.flag_code_master(tb.legal_codes(spark, folder))


def q_scan_region_dim(spark: SparkSession, folder: str) -> DataFrame:
    return reg.normalize_regions(tb.region_codes(spark, folder))


def q_first_region(spark: SparkSession, folder: str) -> DataFrame:
    return reg.first_region(tb.region_codes(spark, folder))


def q_dim_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dimension.dim_key_conflicts(tb.region_codes(spark, folder))


def q_dim_drift(spark: SparkSession, folder: str) -> DataFrame:
    return dimension.dim_drift(tb.region_codes(spark, folder), tb.legal_codes(spark, folder))


def q_region_month_grid(spark: SparkSession, folder: str) -> DataFrame:
    return region_month_grid(tb.region_codes(spark, folder), END_MONTH)


# --- requests ---------------------------------------------------------------

def q_plan_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the request set and store it before any fetch; return the stored set."""
    plan = plan_requests(tb.region_codes(spark, folder), ENDPOINT, END_MONTH)
    out = os.path.join(new_run_dir(spark, "requests"), "requests")
    plan.write.parquet(out)
    return spark.read.parquet(out)


def q_seed_gated_requests(spark: SparkSession, folder: str) -> DataFrame:
    return responses.seed_gated_requests(
        tb.feed_responses(spark, folder), tb.region_codes(spark, folder), ENDPOINT, END_MONTH
    )


def q_plan_missing_requests(spark: SparkSession, folder: str) -> DataFrame:
    return responses.plan_missing_requests(
        tb.feed_responses(spark, folder), tb.region_codes(spark, folder), ENDPOINT, END_MONTH
    )


def q_plan_next_pages(spark: SparkSession, folder: str) -> DataFrame:
    return responses.plan_next_pages(tb.feed_responses(spark, folder), ENDPOINT)


def q_request_status(spark: SparkSession, folder: str) -> DataFrame:
    return responses.request_status(tb.feed_responses(spark, folder), tb.region_codes(spark, folder), END_MONTH)


# --- stored responses ---------------------------------------------------------

def q_explode_xml_items(spark: SparkSession, folder: str) -> DataFrame:
    return responses.explode_xml_items(tb.feed_responses(spark, folder))


def q_drop_empty_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.drop_empty_responses(tb.feed_responses(spark, folder))


def q_stamp_ingest_time(spark: SparkSession, folder: str) -> DataFrame:
    return responses.stamp_ingest_times(tb.feed_responses(spark, folder))


def q_response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return responses.response_outcomes(tb.feed_responses(spark, folder))


def q_latest_response_per_request(spark: SparkSession, folder: str) -> DataFrame:
    return responses.latest_response_per_request(tb.feed_responses(spark, folder))


def q_refetch_report(spark: SparkSession, folder: str) -> DataFrame:
    return responses.refetch_report(tb.feed_responses(spark, folder))


def q_validate_feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.validate_feed_responses(tb.feed_responses(spark, folder), END_MONTH)


# --- items --------------------------------------------------------------------

def q_extract_item_fields(spark: SparkSession, folder: str) -> DataFrame:
    return trades.extract_item_fields(tb.feed_responses(spark, folder))


def q_lookup_first_match(spark: SparkSession, folder: str) -> DataFrame:
    return trades.lookup_items(tb.feed_responses(spark, folder), tb.region_codes(spark, folder))


def q_compose_trade_date(spark: SparkSession, folder: str) -> DataFrame:
    return trades.trade_dates(tb.feed_responses(spark, folder))


def q_clean_amount(spark: SparkSession, folder: str) -> DataFrame:
    return trades.clean_amounts(tb.feed_responses(spark, folder))


def q_strip_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    return trades.strip_neighbourhoods(tb.feed_responses(spark, folder))


def q_compose_address(spark: SparkSession, folder: str) -> DataFrame:
    return trades.addresses(tb.feed_responses(spark, folder), tb.region_codes(spark, folder))


def q_item_region_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return trades.item_region_mismatch(tb.feed_responses(spark, folder))


def q_late_items(spark: SparkSession, folder: str) -> DataFrame:
    return trades.late_items(tb.feed_responses(spark, folder), tb.region_codes(spark, folder))


def q_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trades.reject_summary(tb.feed_responses(spark, folder), tb.region_codes(spark, folder))


# --- ingest -------------------------------------------------------------------

def _run_ingest(spark: SparkSession, folder: str, on_error: str) -> tuple[str, ingest.IngestOutputs]:
    run = new_run_dir(spark, "ingest")
    target = os.path.join(run, "apt_trades")
    outs = ingest.run_ingest(
        tb.feed_responses(spark, folder), tb.region_codes(spark, folder), target,
        os.path.join(run, "quarantine"), at=LOAD_TIME, on_error=on_error,
    )
    return run, outs


def _read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def q_ingest_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all stored responses into a new trade table (rejects quarantined); return the trades."""
    _, outs = _run_ingest(spark, folder, "quarantine")
    return read_store(spark, outs.trades)


def q_ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine side output of the ingest run, read back from the quarantine table."""
    _, outs = _run_ingest(spark, folder, "quarantine")
    from aptfeed.schemas import RAW_ITEM_COLUMNS

    cols = ["resp_id", "req_code", "deal_ymd", "item_no", *RAW_ITEM_COLUMNS, "reject_reason"]
    return _read_back(spark, outs.rejects, cols)


def q_ingest_trades_drop_response(spark: SparkSession, folder: str) -> DataFrame:
    _, outs = _run_ingest(spark, folder, "drop_response")
    return read_store(spark, outs.trades)


def q_label_from_request_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Variant ingest labelled by the requested region, appended to a new trade table."""
    batch = ingest.ingest_trades_by_request(tb.feed_responses(spark, folder), tb.region_codes(spark, folder))
    out = os.path.join(new_run_dir(spark, "variant"), "apt_trades")
    batch.write.parquet(out)
    return spark.read.parquet(out)


def q_append_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the stored trade table to a new target, append one ingest batch, read the target back."""
    target = os.path.join(new_run_dir(spark, "append"), "apt_trades")
    append_to_store(read_store(spark, tb.table_path(folder, "apt_trades")), target)
    batch, _ = ingest.ingest_trades(
        tb.feed_responses(spark, folder), tb.region_codes(spark, folder), at=LOAD_TIME
    )
    append_to_store(batch, target)
    return read_store(spark, target)


def q_read_trade_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_store(spark, tb.table_path(folder, "apt_trades"))


def q_upsert_trades_by_request(spark: SparkSession, folder: str) -> DataFrame:
    """Build a trade table from the earlier fetches, then merge the later ones into it, page by page."""
    feed, dim, run = tb.feed_responses(spark, folder), tb.region_codes(spark, folder), new_run_dir(spark, "upsert")
    later = F.col("fetched_at") >= F.to_timestamp(F.lit(MERGED_SINCE))
    first = trades.upsert_trades(feed.where(~later), dim, f"{run}/first", at=LOAD_TIME)
    return trades.upsert_trades(feed.where(later), dim, f"{run}/merged", existing=first, at=LOAD_TIME)


# --- coverage -----------------------------------------------------------------

def _write_snapshot(spark: SparkSession, coverage: DataFrame, label: str) -> DataFrame:
    out = os.path.join(new_run_dir(spark, label), "coverage.csv")
    csv_files.write_coverage(coverage, out)
    return scan_coverage_frame(csv_files.scan_coverage_csv(spark, out)).select(*COVERAGE_COLUMNS)


def q_collect_trades_run(spark: SparkSession, folder: str) -> DataFrame:
    """One full run: ingest and append trades, quarantine rejects, write a new coverage snapshot."""
    _, outs = _run_ingest(spark, folder, "quarantine")
    run_trades = read_store(spark, outs.trades)
    stored = scan_coverage_frame(tb.coverage_status(spark, folder))
    return _write_snapshot(spark, update_coverage(stored, run_trades), "coverage")


def q_write_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return q_collect_trades_run(spark, folder)


def q_reconcile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return coverage_jobs.reconcile_coverage(
        read_store(spark, tb.table_path(folder, "apt_trades")), tb.coverage_status(spark, folder)
    )


def q_scan_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return scan_coverage_frame(tb.coverage_status(spark, folder))


def q_fresh_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """From the code master and stored responses alone: create a coverage table from nothing."""
    dim = reg.build_region_dim(tb.legal_codes(spark, folder))
    run = ingest.run_trades(tb.feed_responses(spark, folder), dim)
    return _write_snapshot(spark, merge_bounds(empty_coverage(dim), date_bounds(run)), "fresh-coverage")


def q_coverage_changes(spark: SparkSession, folder: str) -> DataFrame:
    return coverage_jobs.coverage_changes(tb.apt_trades(spark, folder), tb.coverage_status(spark, folder))


def q_coverage_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return coverage_jobs.coverage_month_gaps(tb.apt_trades(spark, folder))


def q_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return date_bounds(tb.apt_trades(spark, folder))


# --- trade table reports --------------------------------------------------------

def q_monthly_trade_counts(spark: SparkSession, folder: str) -> DataFrame:
    return trades.monthly_trade_counts(tb.apt_trades(spark, folder))


def q_repeated_trade_rows(spark: SparkSession, folder: str) -> DataFrame:
    return trades.repeated_trade_rows(tb.apt_trades(spark, folder))


def q_nonnumeric_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return trades.nonnumeric_amounts(tb.apt_trades(spark, folder))


def q_store_vs_feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    return trades.store_vs_feed_counts(
        tb.apt_trades(spark, folder), tb.feed_responses(spark, folder), tb.region_codes(spark, folder)
    )


# --- streaming ------------------------------------------------------------------

def q_stream_ingest_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored responses into a new trade table until all have arrived; return the table."""
    from aptfeed.streaming.jobs import read_response_stream, stream_ingest

    run = new_run_dir(spark, "stream-ingest")
    source = read_response_stream(spark, tb.table_path(folder, "feed_responses"))
    target = os.path.join(run, "apt_trades")
    queries = stream_ingest(
        source, tb.region_codes(spark, folder), target, os.path.join(run, "rejects"),
        os.path.join(run, "checkpoint"), trigger={"availableNow": True},
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(target).select(*TRADE_COLUMNS)


def q_stream_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored responses into coverage snapshots; return the newest snapshot."""
    from aptfeed.streaming.jobs import latest_snapshot, read_response_stream, stream_coverage

    run = new_run_dir(spark, "stream-coverage")
    source = read_response_stream(spark, tb.table_path(folder, "feed_responses"))
    table = os.path.join(run, "snapshots")
    stored = tb.coverage_status(spark, folder)
    q = stream_coverage(
        source, tb.region_codes(spark, folder), stored, table,
        os.path.join(run, "checkpoint"), trigger={"availableNow": True},
    )
    q.awaitTermination()
    return latest_snapshot(spark, table, scan_coverage_frame(stored))


__all__ = [name for name in dir() if name.startswith("q_")] + ["ENDPOINT", "END_MONTH", "LOAD_TIME", "F", "TRADE_COLUMNS"]
