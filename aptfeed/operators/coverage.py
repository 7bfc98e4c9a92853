"""Coverage operators: first/last trade date per region name and the merge into stored coverage.

Coverage is keyed by region *name*: a trade moves every coverage row whose
``(state, district)`` equals its ``(address_1, address_2)``, so sibling codes
sharing a name move together. Bounds are ``yyyyMMdd`` integers; the merge uses
``least``/``greatest``, which makes folding idempotent and independent of how
trades are split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.functions.bounds import coverage_flag, merge_max_date, merge_min_date
from aptfeed.functions.dates import stored_date_int, trade_date_int
from aptfeed.schemas import COVERAGE_COLUMNS

BOUND_KEYS = ["address_1", "address_2"]


def date_bounds(trades: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Least and greatest ``trade_date`` (as integers) per key; bad dates are ignored.

    A two-phase aggregate: each task reduces its rows to one per key before the
    shuffle, so a region holding a third of all trades costs no more than any
    other.
    """
    keys = keys or BOUND_KEYS
    d = trade_date_int("trade_date")
    return (
        trades.select(*keys, d.alias("_d"))
        .where(F.col("_d").isNotNull())
        .groupBy(*keys)
        .agg(F.min("_d").alias("min_date"), F.max("_d").alias("max_date"))
    )


def scan_coverage_frame(stored: DataFrame) -> DataFrame:
    """Stored coverage rows with typed values, one per input row.

    Dates are read from ``yyyyMMdd`` or ``yyyyMMdd.0``; null or empty is null.
    ``status`` is the stored text (``True``/``False``) as a boolean, not
    recomputed. A null district reads as ``''``.
    """
    status = F.col("status").cast("string")
    return stored.select(
        F.col("code").cast("int").alias("code"),
        F.col("state"),
        F.coalesce(F.col("district"), F.lit("")).alias("district"),
        stored_date_int(F.col("min_date").cast("string")).alias("min_date"),
        stored_date_int(F.col("max_date").cast("string")).alias("max_date"),
        F.when(status == F.lit("True"), F.lit(True))
        .when(status == F.lit("False"), F.lit(False))
        .alias("status"),
    )


def empty_coverage(dim: DataFrame) -> DataFrame:
    """Coverage that starts from a region dimension: every row with null bounds, false."""
    return dim.select(
        F.col("code").cast("int").alias("code"),
        F.col("state"),
        F.coalesce(F.col("district"), F.lit("")).alias("district"),
        F.lit(None).cast("int").alias("min_date"),
        F.lit(None).cast("int").alias("max_date"),
        F.lit(False).alias("status"),
    )


def join_coverage(coverage: DataFrame, bounds: DataFrame) -> DataFrame:
    """Left join of coverage rows to bounds on exact ``(state, district)`` names.

    Every coverage row is kept once (bounds hold one row per name pair);
    bounds for names missing from coverage are dropped.
    """
    b = bounds.select(
        F.col("address_1").alias("_b_state"),
        F.col("address_2").alias("_b_district"),
        F.col("min_date").alias("_new_min"),
        F.col("max_date").alias("_new_max"),
    )
    cond = (coverage["state"] == b["_b_state"]) & (coverage["district"] == b["_b_district"])
    return coverage.join(b, cond, "left")


def merge_bounds(coverage: DataFrame, bounds: DataFrame) -> DataFrame:
    """Fold bounds into typed coverage: smaller minimum, larger maximum, recomputed flag."""
    joined = join_coverage(coverage, bounds)
    lo = merge_min_date("min_date", "_new_min")
    hi = merge_max_date("max_date", "_new_max")
    return joined.select(
        "code",
        "state",
        "district",
        lo.alias("min_date"),
        hi.alias("max_date"),
        coverage_flag(lo, hi).alias("status"),
    ).select(*COVERAGE_COLUMNS)


def update_coverage(coverage: DataFrame, trades: DataFrame) -> DataFrame:
    """Fold a batch of trades into typed coverage; repeating a batch changes nothing."""
    return merge_bounds(coverage, date_bounds(trades))
