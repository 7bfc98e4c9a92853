"""Region dimension jobs: checks on the code master and the shipped region list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.operators.regions import build_region_dim, normalize_regions
from aptfeed.schemas import ABOLISHED_STATUS, ACTIVE_STATUS


def flag_code_master(master: DataFrame) -> DataFrame:
    """Every code master row with ``valid``: a ten-digit code, a non-empty name, a known status.

    Nothing is dropped or merged; text is left exactly as read.
    """
    code = F.col("legal_code").cast("bigint")
    valid = (
        code.between(1_000_000_000, 9_999_999_999)
        & F.coalesce(F.col("legal_name") != F.lit(""), F.lit(False))
        & F.col("legal_status").isin(ACTIVE_STATUS, ABOLISHED_STATUS)
    )
    return master.select(
        code.alias("legal_code"), "legal_name", "legal_status", F.coalesce(valid, F.lit(False)).alias("valid")
    )


def dim_key_conflicts(dim: DataFrame) -> DataFrame:
    """Codes with several distinct names (kind ``code``) and names with several codes (kind ``name``).

    Both sides aggregate the distinct triples, so each is two small shuffles
    with map-side combining.
    """
    triples = normalize_regions(dim).distinct()
    by_code = (
        triples.groupBy("code")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit("code").alias("kind"),
            "code",
            F.lit(None).cast("string").alias("state"),
            F.lit(None).cast("string").alias("district"),
            "n",
        )
    )
    by_name = (
        triples.groupBy("state", "district")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("name").alias("kind"), F.lit(None).cast("int").alias("code"), "state", "district", "n")
    )
    return by_code.unionByName(by_name)


def dim_drift(shipped: DataFrame, master: DataFrame) -> DataFrame:
    """Triples found only in the shipped region list or only in a fresh reduction of the master.

    Shipped null and one-space districts both read as ``''``. One shuffle:
    both sides are tagged, unioned and grouped by the triple.
    """
    ship = shipped.select(
        F.col("code").cast("int").alias("code"),
        "state",
        F.when(F.coalesce(F.col("district"), F.lit(" ")) == F.lit(" "), F.lit("")).otherwise(
            F.col("district")
        ).alias("district"),
        F.lit(1).alias("_side"),
    )
    fresh = build_region_dim(master).select("code", "state", "district", F.lit(2).alias("_side"))
    sides = ship.unionByName(fresh).groupBy("code", "state", "district").agg(
        F.min("_side").alias("_lo"), F.max("_side").alias("_hi")
    )
    return sides.where(F.col("_lo") == F.col("_hi")).select(
        "code",
        "state",
        "district",
        F.when(F.col("_lo") == 1, F.lit("shipped_only")).otherwise(F.lit("fresh_only")).alias("side"),
    )
