"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.operators.joins import join_with_nulls

ZERO_BIN = -(1 << 40)  # before all others, as 0 has no logarithm


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys``, ``n`` (the rows) and ``median``: the middle value, or the mean of the two middle ones.

    Values are 0 or more and not null; null keys are equal. Equal values are counted before
    anything is sorted. Then values go in bins, some 180 to each doubling; only bins that hold
    a middle value are looked through. So no task sorts all values of a large group.
    """
    values = rows.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    counts = values.withColumn("_bin", F.coalesce(F.floor(F.log2("_v") * 180), F.lit(ZERO_BIN)))
    group = ", ".join(keys)
    bins = counts.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_n"))
    bins = bins.selectExpr(*keys, "_bin", f"sum(_n) OVER (PARTITION BY {group} ORDER BY _bin) AS _upto", "_n", f"sum(_n) OVER (PARTITION BY {group}) AS n")
    middle = bins.selectExpr(*keys, "_bin", "_upto - _n AS _before", "n", "_upto", "(n + 1) DIV 2 AS _low", "(n + 2) DIV 2 AS _high")
    middle = middle.where("_before < _high AND _upto >= _low").drop("_upto")
    near = join_with_nulls(counts, middle, [*keys, "_bin"])
    ranked = near.withColumn("_upto", F.expr(f"_before + sum(_n) OVER (PARTITION BY {group}, _bin ORDER BY _v)"))
    found = ranked.where("_upto - _n < _high AND _upto >= _low")
    return found.groupBy(*keys).agg(F.max("n").alias("n"), ((F.min("_v") + F.max("_v")) / 2).alias("median"))
