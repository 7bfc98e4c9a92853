"""Estimate what an apartment should sell for, from earlier sales alone.

The price is a region's level times the area to some power. The power is fitted within
regions, so it lies between one price for all sizes and one price per m², as the sales say. A
region's level is the exact median of the last year's sales. All that leaves the
executors is one row of sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.analysis.medians import exact_medians
from aptfeed.operators.joins import join_with_nulls

REGION = ["address_1", "address_2"]
RECENT_DAYS = 365


def size_exponent(sales: DataFrame) -> float:
    """How prices grow with the area inside a region: the slope of their logarithms; 1 if all areas are alike."""
    logs = sales.select(*REGION, F.ln("area").alias("x"), F.ln("price").alias("y"))
    sums = logs.groupBy(*REGION).agg(F.covar_pop("x", "y").alias("xy"), F.var_pop("x").alias("xx"), F.count(F.lit(1)).alias("n"))
    xy, xx = sums.agg(F.sum(F.expr("xy * n")), F.sum(F.expr("xx * n"))).first()
    return xy / xx if xx and xx > 1e-9 else 1.0


def estimate_prices(typed: DataFrame, since: dt.date) -> DataFrame:
    """Trades from ``since`` on with ``estimate``, the expected price by the trades before that day.

    Trades without a price or an area above 0 are left out. A region without recent sales takes
    the level of all regions; without any recent sale, all earlier ones count. ``estimate`` is
    null only if there are no earlier sales.
    """
    sales = typed.where("price > 0 AND area > 0")
    known = sales.where(F.col("trade_date") < F.lit(since))
    recent = known.where(F.col("trade_date") >= F.lit(since - dt.timedelta(days=RECENT_DAYS)))
    recent = known if recent.isEmpty() else recent
    power = F.pow("area", F.lit(size_exponent(recent)))
    levels = recent.select(*REGION, (F.col("price") / power).alias("_level"))
    regions = exact_medians(levels, REGION, "_level").select(*REGION, F.col("median").alias("_level"))
    every = exact_medians(levels.select(F.lit(0).alias("_all"), "_level"), ["_all"], "_level").first()
    later = sales.where(F.col("trade_date") >= F.lit(since)).select(*REGION, "apt_name", "address_3", "trade_date", "area", "built_year", "floor", "price")
    level = F.coalesce("_level", F.lit(every and every["median"]).cast("double"))
    return join_with_nulls(later, regions, REGION, "left").select(
        "apt_name", *REGION, "address_3", "trade_date", "area", "built_year", "floor", "price", (level * power).alias("estimate")
    )
