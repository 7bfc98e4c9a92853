"""The analyses over whole stored tables.

Each function takes a session and the folder that holds the tables as Parquet. Tables
that a job writes go to a new folder under the session's shared work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aptfeed.analysis import complexes, estimates, feed_history, legal_names, price_index, prices, revisions
from aptfeed.analysis.typed_trades import store_typed_trades
from aptfeed.analysis.typed_trades import typed_trades as typed
from aptfeed.plans.catalog import END_MONTH
from aptfeed.session import new_run_dir
from aptfeed.sources import tables as tb

ESTIMATES_SINCE = dt.date(2024, 1, 1)


def typed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed trade table and the rows that don't fit it; returns the typed table."""
    return store_typed_trades(tb.apt_trades(spark, folder), new_run_dir(spark, "typed-trades"))


def price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per m² by region and month, and its change in a year."""
    return prices.price_trends(typed(tb.apt_trades(spark, folder)))


def record_price_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades that set a new record price per m² for their apartment complex."""
    return prices.record_price_trades(typed(tb.apt_trades(spark, folder)))


def quality_adjusted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price index of like with like."""
    return price_index.quality_adjusted_index(typed(tb.apt_trades(spark, folder)), new_run_dir(spark, "price-index"))


def match_legal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The official legal code of each neighbourhood that has trades."""
    return legal_names.match_legal_codes(tb.apt_trades(spark, folder), tb.legal_codes(spark, folder))


def migrate_region_names(spark: SparkSession, folder: str) -> DataFrame:
    """Store the trade table under the current names of renamed districts; returns that table."""
    path = f"{new_run_dir(spark, 'migrated-trades')}/apt_trades"
    legal_names.migrate_region_names(tb.apt_trades(spark, folder), tb.region_codes(spark, folder), tb.legal_codes(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def response_item_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Items that responses repeat, or that fetching a page again brought again."""
    return feed_history.response_item_repeats(tb.feed_responses(spark, folder))


def request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Months planned and months fetched well, by region code."""
    return feed_history.request_coverage(tb.feed_responses(spark, folder), tb.region_codes(spark, folder), END_MONTH)


def coverage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the coverage table as responses came in."""
    return feed_history.coverage_history(tb.feed_responses(spark, folder), tb.region_codes(spark, folder), tb.coverage_status(spark, folder))


def recent_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade against what its apartment complex sold for in the year before."""
    return prices.recent_price_gaps(typed(tb.apt_trades(spark, folder)))


def estimate_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The expected price of every sale since 2024, by the sales before."""
    return estimates.estimate_prices(typed(tb.apt_trades(spark, folder)), ESTIMATES_SINCE)


def feed_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """What each later fetch of a page changed in it."""
    return revisions.feed_revisions(tb.feed_responses(spark, folder))


def cancelled_record_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled deals that had been reported at a record price."""
    return revisions.cancelled_record_trades(tb.feed_responses(spark, folder), tb.region_codes(spark, folder))


def apartment_complexes(spark: SparkSession, folder: str) -> DataFrame:
    """The apartment complex of every name and lot that has trades."""
    return complexes.apartment_complexes(tb.apt_trades(spark, folder), new_run_dir(spark, "complexes"))
