"""Trade checks and trade record assembly over labelled feed items.

Input rows carry the raw item columns plus ``code``/``state``/``district`` and
``_code_ok`` from a region lookup. The checks run in a fixed order and the
first failure names the reject reason; a row with no reason is a trade.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aptfeed.functions.dates import compose_trade_date, stamp_ingest_time
from aptfeed.functions.text import clean_amount, compose_address, strip_text
from aptfeed.schemas import RAW_ITEM_COLUMNS, TRADE_COLUMNS, TRADE_VALUE_COLUMNS


def reject_reason() -> Column:
    """The first failing check, or null for a valid item.

    Order: region code not an integer, code not in the region list, no
    neighbourhood, no lot, year/month/day not a real date, no price.
    """
    return (
        F.when(~F.col("_code_ok"), F.lit("bad_region_code"))
        .when(F.col("state").isNull(), F.lit("unknown_region"))
        .when(F.col("dong").isNull(), F.lit("missing_dong"))
        .when(F.col("lot").isNull(), F.lit("missing_lot"))
        .when(F.col("trade_date").isNull(), F.lit("bad_date"))
        .when(F.col("amount").isNull(), F.lit("missing_amount"))
    )


def classify_items(labelled: DataFrame) -> DataFrame:
    """Add ``trade_date`` and ``reject_reason`` to labelled items."""
    return labelled.withColumn("trade_date", compose_trade_date("y", "m", "d")).withColumn(
        "reject_reason", reject_reason()
    )


def trade_columns(at: _dt.datetime | str | Column | None = None, stamp: bool = True) -> list[Column]:
    """The trade record's columns in stored order, from classified items."""
    dong = strip_text("dong")
    cols = [
        F.col("apt_name").alias("apt_name"),
        F.col("state").alias("address_1"),
        F.col("district").alias("address_2"),
        dong.alias("address_3"),
        F.col("lot").alias("address_4"),
        compose_address("state", "district", dong, "lot").alias("address"),
        F.col("built_year").alias("age"),
        F.col("floor_no").alias("floor"),
        F.col("area").alias("available_space"),
        F.col("trade_date").alias("trade_date"),
        clean_amount("amount").alias("trade_amount"),
    ]
    if stamp:
        cols.append(stamp_ingest_time(at).alias("insert_ymd"))
    return cols


def build_trade_records(classified: DataFrame, at=None, keep: list[str] | None = None, stamp: bool = True) -> DataFrame:
    """Valid items as trade records (twelve text columns), optionally keeping context columns."""
    keep = keep or []
    return classified.where(F.col("reject_reason").isNull()).select(*keep, *trade_columns(at, stamp))


def reject_records(classified: DataFrame) -> DataFrame:
    """Failing items with their request context, raw fields and first failing reason."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        F.col("resp_id").cast("bigint"),
        F.col("req_code").cast("int"),
        "deal_ymd",
        F.col("item_no").cast("int"),
        *RAW_ITEM_COLUMNS,
        "reject_reason",
    )


__all__ = [
    "TRADE_COLUMNS",
    "TRADE_VALUE_COLUMNS",
    "build_trade_records",
    "classify_items",
    "reject_reason",
    "reject_records",
    "trade_columns",
]
