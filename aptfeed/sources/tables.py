"""Read the project's stored tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: ``legal_codes``,
``region_codes``, ``coverage_status``, ``feed_responses`` and ``apt_trades``.
Scans are lazy, so Spark prunes columns and pushes filters into each read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("legal_codes", "region_codes", "coverage_status", "feed_responses", "apt_trades")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def legal_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "legal_codes")


def region_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "region_codes")


def coverage_status(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coverage_status")


def feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_responses")


def apt_trades(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "apt_trades")
