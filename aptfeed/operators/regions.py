"""Region dimension operators: reduce the code master, pick first matches, label items.

The region list is not keyed: one code can carry several names and one
``(state, district)`` several codes, so every lookup first reduces the list to
one row per code. That reduced side is bounded by the number of distinct
codes, and it is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.functions.text import code_prefix, is_integer, name_token, parse_int
from aptfeed.schemas import ACTIVE_STATUS


def normalize_regions(dim: DataFrame) -> DataFrame:
    """``code, state, district`` with a null district read as ``''``; nothing else changes."""
    return dim.select(
        F.col("code").cast("int").alias("code"),
        F.col("state"),
        F.coalesce(F.col("district"), F.lit("")).alias("district"),
    )


def filter_active_codes(master: DataFrame) -> DataFrame:
    """Code master rows whose status is exactly the active status; the rest are dropped."""
    return master.where(F.col("legal_status") == F.lit(ACTIVE_STATUS))


def split_legal_names(master: DataFrame) -> DataFrame:
    """Each legal code with its five-digit region prefix and its first two name tokens."""
    return master.select(
        "legal_code",
        code_prefix("legal_code", 5).alias("code5"),
        name_token("legal_name", 0).alias("state"),
        name_token("legal_name", 1).alias("district"),
    )


def build_region_dim(master: DataFrame) -> DataFrame:
    """Code master to region dimension: active rows, prefix, name tokens, distinct rows.

    Distinct is over the whole ``(code, state, district)`` triple, so rows of
    one code with different names stay apart. One shuffle, with map-side
    partial de-duplication.
    """
    return (
        split_legal_names(filter_active_codes(master))
        .select(F.col("code5").alias("code"), "state", "district")
        .distinct()
    )


def first_region(dim: DataFrame) -> DataFrame:
    """The region row with the smallest ``(code, state, district)``; one row.

    A global ``min`` over a struct: each task keeps one candidate, so nothing
    is sorted or gathered whole.
    """
    best = normalize_regions(dim).agg(F.min(F.struct("code", "state", "district")).alias("r"))
    return best.where(F.col("r").isNotNull()).select("r.code", "r.state", "r.district")


def first_match_per_code(dim: DataFrame) -> DataFrame:
    """One row per code: the name with the smallest ``(state, district)`` by code point.

    The region list's row order is not a key, so "first" is made explicit; a
    blank or one-space district sorts before any other name.
    """
    return (
        normalize_regions(dim)
        .groupBy("code")
        .agg(F.min(F.struct("state", "district")).alias("_first"))
        .select("code", "_first.state", "_first.district")
    )


def lookup_first_match(items: DataFrame, dim: DataFrame, code_col: str = "region_code") -> DataFrame:
    """Label rows with the first region row of their own region code.

    Adds ``code`` (``code_col`` stripped and read as an integer; null if it is
    not one), ``state`` and ``district`` (null when there is no such code).
    The lookup side holds one row per code, so rows never multiply.
    """
    lookup = first_match_per_code(dim).select(
        F.col("code").cast("bigint").alias("_lk_code"),
        F.col("state").alias("_lk_state"),
        F.col("district").alias("_lk_district"),
    )
    keyed = items.withColumn("_code_big", parse_int(code_col, "bigint"))
    joined = keyed.join(lookup, keyed["_code_big"] == lookup["_lk_code"], "left")
    return joined.select(
        *[c for c in items.columns if c not in ("code", "state", "district")],
        F.col("_code_big").try_cast("int").alias("code"),
        F.coalesce(is_integer(code_col), F.lit(False)).alias("_code_ok"),
        F.col("_lk_state").alias("state"),
        F.col("_lk_district").alias("district"),
    )


def label_from_request(items: DataFrame, dim: DataFrame, code_col: str = "req_code") -> DataFrame:
    """Label rows with the first region row of the code that was requested.

    The item's own region tag is ignored, so items need no region code.
    """
    lookup = first_match_per_code(dim).select(
        F.col("code").alias("_lk_code"),
        F.col("state").alias("_lk_state"),
        F.col("district").alias("_lk_district"),
    )
    joined = items.join(lookup, items[code_col] == lookup["_lk_code"], "left")
    return joined.select(
        *[c for c in items.columns if c not in ("code", "state", "district")],
        F.col(code_col).cast("int").alias("code"),
        F.lit(True).alias("_code_ok"),
        F.col("_lk_state").alias("state"),
        F.col("_lk_district").alias("district"),
    )
