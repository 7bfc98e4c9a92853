"""A monthly price index that compares like with like.

The logarithm of each price is explained by its region, its month, and the size, year
built and floor of the apartment, by least squares over all trades. Trades are reduced
to one row of sums for each region and month. Regions, of which there may be many, drop
out of the equations one by one, each in the task that holds its months. What is left
has one unknown for each month and three more, however many trades there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log area, year built, floor and log price; round figures off them keep sums of squares exact enough.
MEASURES = {"log_area": "ln(area) - 4", "built": "built_year - 2000D", "level": "floor - 8D", "log_price": "ln(price) - 10"}
SAME = 1e-9  # share of a measure's spread below which nothing is left of it
NOISE = 1e-12  # share of a sum of squares that may be rounding


def _products() -> list[tuple[str, str]]:
    names = list(MEASURES)
    return [(a, b) for i, a in enumerate(names) for b in names[i:]]


def _cells(typed: DataFrame) -> DataFrame:
    """Number of trades, sums and sums of products for each region and month."""
    month = F.year("trade_date") * 12 + F.month("trade_date") - 1
    used = typed.where("price > 0 AND area > 0 AND built_year IS NOT NULL AND floor IS NOT NULL")
    rows = used.select("address_1", "address_2", month.alias("month"), *(F.expr(c).alias(n) for n, c in MEASURES.items()))
    sums = [F.sum(n).alias(n) for n in MEASURES] + [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in _products()]
    return rows.groupBy("address_1", "address_2", "month").agg(F.count(F.lit(1)).alias("n"), *sums)


def _without_regions(months: list[int]):
    """Sum the equations of all regions of a task, each with its own effect taken out."""
    names, number = list(MEASURES), {m: i for i, m in enumerate(months)}

    def add(total: np.ndarray, region: pd.DataFrame) -> None:
        at = np.array([number[m] for m in region["month"]])
        count, sums = region["n"].to_numpy(float), region[names].to_numpy(float)
        extra = len(months) + np.arange(len(names))
        total[at, at] += count
        total[np.ix_(at, extra)] += sums
        total[np.ix_(extra, at)] += sums.T
        for a, b in _products():
            i, j, value = len(months) + names.index(a), len(months) + names.index(b), region[f"{a}*{b}"].sum()
            total[i, j] += value
            total[j, i] += value * (i != j)
            total[-1, i] += value * (i == j)  # the last row keeps squares with the regions in them
        every = np.concatenate((at, extra))
        mean = np.concatenate((count, sums.sum(axis=0)))
        total[np.ix_(every, every)] -= np.outer(mean, mean) / count.sum()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(months) + len(names) + 1
        total, rest = np.zeros((size, size)), None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows])
            regions = [g for _, g in rows.groupby(["address_1", "address_2"], dropna=False, sort=False)]
            for region in regions[:-1]:
                add(total, region)
            rest = regions[-1] if regions else None  # the next rows may belong to it
        if rest is not None:
            add(total, rest)
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    return run


def _linked(months: int, total: np.ndarray) -> np.ndarray:
    """For each month whether a chain of regions that sold in two months each links it to the first."""
    linked, new = np.zeros(months, bool), np.array([0])
    while len(new):
        linked[new] = True
        new = np.flatnonzero((total[new, :months] != 0).any(axis=0) & ~linked)
    return linked


def _effects(months: int, total: np.ndarray) -> np.ndarray:
    """The effect of each month less that of the first; NaN where the equations leave it open."""
    linked = _linked(months, total)
    effect = np.full(months, np.nan)
    own = np.flatnonzero(linked)[1:]
    others = np.flatnonzero(~linked)
    measures = months + np.arange(len(MEASURES))
    varied = total[measures, measures] > NOISE * total[-1, measures]  # else the region alone tells the measure
    measures = measures[varied | (measures == measures[-1])]
    # Months apart from the first still say something about size, year built and floor.
    known = np.concatenate((own, _one_less_each(others, total)))
    slope = np.linalg.solve(total[np.ix_(known, known)], total[np.ix_(known, measures)]) if len(known) else np.zeros((0, len(measures)))
    left = total[np.ix_(measures, measures)] - total[np.ix_(measures, known)] @ slope
    scale = np.sqrt(np.diag(total)[measures[:-1]])
    value, vector = np.linalg.eigh(left[:-1, :-1] / np.outer(scale, scale))
    fixed = value > SAME
    weight = (vector[:, fixed] / value[fixed]) @ (vector[:, fixed].T @ (left[:-1, -1] / scale)) / scale
    effect[0] = 0
    effect[own] = (slope[:, -1] - slope[:, :-1] @ weight)[: len(own)]
    # A mix of measures that could have any weight leaves open the months that it would shift.
    loose = slope[: len(own), :-1] @ (vector[:, ~fixed] / scale[:, None])
    size = np.abs(slope[: len(own), :-1]) @ np.abs(vector[:, ~fixed] / scale[:, None])
    effect[own[(np.abs(loose) > 1e-6 * size + 1e-12).any(axis=1)]] = np.nan
    return effect


def _one_less_each(months: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``months`` without the first of each group that regions link."""
    rest, kept = months, []
    while len(rest):
        linked = _linked(len(rest), total[np.ix_(rest, rest)])
        kept.append(rest[linked][1:])
        rest = rest[~linked]
    return np.concatenate(kept).astype(int) if kept else np.zeros(0, int)


def quality_adjusted_index(typed: DataFrame, folder: str) -> DataFrame:
    """For each month with usable trades: ``month``, ``n_trades`` and ``price_index``, 100 in the first month.

    Trades need a price and area above 0, a year built and a floor. The index is null
    where the fit leaves it open: no chain of regions links the month to the first one, or
    size, year built or floor can't be told from it. ``folder`` takes a small table of sums.
    """
    spark = typed.sparkSession
    _cells(typed).write.parquet(f"{folder}/region_months")
    cells = spark.read.parquet(f"{folder}/region_months")
    counts = {r.month: r.n for r in cells.groupBy("month").agg(F.sum("n").alias("n")).collect()}  # one row a month
    months = sorted(counts)
    if not months:
        return spark.createDataFrame([], "month string, n_trades bigint, price_index double")
    by_region = cells.repartition("address_1", "address_2").sortWithinPartitions("address_1", "address_2")
    sums = by_region.mapInPandas(_without_regions(months), "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    size = len(months) + len(MEASURES) + 1
    total = np.zeros((size, size))
    for i, j, value in sums.collect():  # as many rows as two months, or measures, make pairs
        total[i, j] = value
    effect = _effects(len(months), total)
    rows = [(f"{m // 12:04d}{m % 12 + 1:02d}", counts[m], None if np.isnan(e) else float(100 * np.exp(e))) for m, e in zip(months, effect, strict=True)]
    return spark.createDataFrame(rows, "month string, n_trades bigint, price_index double")
