"""Coverage jobs: fold trades into the stored coverage table, report what changes.

Coverage is small (one row per region row), while the trades it summarises
are the bulk of the data: every job reduces trades to one bound row per region
name before the (small) merge, and a snapshot is always written to a new
location, never over the snapshot it was computed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.functions.bounds import coverage_flag, merge_max_date, merge_min_date
from aptfeed.functions.dates import trade_date_int
from aptfeed.operators.coverage import date_bounds, join_coverage, scan_coverage_frame
from aptfeed.schemas import COVERAGE_COLUMNS


def reconcile_coverage(trades: DataFrame, stored: DataFrame) -> DataFrame:
    """Fold the whole trade table into stored coverage: bounds only widen."""
    from aptfeed.operators.coverage import merge_bounds

    return merge_bounds(scan_coverage_frame(stored), date_bounds(trades))


def coverage_changes(trades: DataFrame, stored: DataFrame) -> DataFrame:
    """Coverage rows a reconciliation would change, old and new values side by side.

    Old and new come from the same joined row, so no second join is needed.
    """
    joined = join_coverage(scan_coverage_frame(stored), date_bounds(trades))
    lo = merge_min_date("min_date", "_new_min")
    hi = merge_max_date("max_date", "_new_max")
    out = joined.select(
        "code", "state", "district",
        F.col("min_date").alias("old_min"), F.col("max_date").alias("old_max"),
        lo.alias("new_min"), hi.alias("new_max"),
        F.col("status").alias("old_status"), coverage_flag(lo, hi).alias("new_status"),
    )
    changed = (
        ~F.col("old_min").eqNullSafe(F.col("new_min"))
        | ~F.col("old_max").eqNullSafe(F.col("new_max"))
        | ~F.col("old_status").eqNullSafe(F.col("new_status"))
    )
    return out.where(changed)


def coverage_month_gaps(trades: DataFrame) -> DataFrame:
    """Months without a stored trade between each region's first and last trade month.

    Trades are first reduced to distinct ``(region, month)`` rows (map-side
    combined); the month range per region is then generated and anti-joined
    against them, so no work grows with rows per region.
    """
    d = trade_date_int("trade_date")
    valid = trades.where(d.isNotNull() & F.try_to_date(F.col("trade_date"), "yyyyMMdd").isNotNull())
    months = valid.select(
        "address_1", "address_2", F.trunc(F.to_date("trade_date", "yyyyMMdd"), "month").alias("m")
    ).distinct()
    spans = months.groupBy("address_1", "address_2").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    every = spans.select(
        "address_1", "address_2", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")
    )
    keys = ["address_1", "address_2", "m"]
    return every.join(months, keys, "left_anti").select(
        "address_1", "address_2", F.date_format("m", "yyyyMM").alias("month")
    )


__all__ = ["COVERAGE_COLUMNS", "coverage_changes", "coverage_month_gaps", "reconcile_coverage"]
