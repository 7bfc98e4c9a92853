"""Schemas, column orders and feed tag names shared by every job.

The trade feed answers one XML document per (region code, month, page). Each
``item`` element carries Korean child tags; the jobs read eleven of them and
ignore the rest. Everything the trade table stores is text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feed item tags read by the jobs, as (XML tag, raw column name), in the order
# the raw item columns are reported: region code, apartment name,
# neighbourhood, lot number, year built, floor, exclusive area (m2), year,
# month, day, price (10,000 won units, with commas and padding).
ITEM_TAGS: list[tuple[str, str]] = [
    ("지역코드", "region_code"),
    ("아파트", "apt_name"),
    ("법정동", "dong"),
    ("지번", "lot"),
    ("건축년도", "built_year"),
    ("층", "floor_no"),
    ("전용면적", "area"),
    ("년", "y"),
    ("월", "m"),
    ("일", "d"),
    ("거래금액", "amount"),
]
RAW_ITEM_COLUMNS: list[str] = [name for _, name in ITEM_TAGS]
# Child tag that says O if a deal was cancelled.
CANCELLED_TAG = ("해제여부", "cancelled")

# Status text of a live legal code in the code master ("exists"); the other
# status the master uses is "abolished".
ACTIVE_STATUS = "존재"
ABOLISHED_STATUS = "폐지"

# The trade table: twelve text columns in stored order.
TRADE_COLUMNS: list[str] = [
    "apt_name",
    "address_1",
    "address_2",
    "address_3",
    "address_4",
    "address",
    "age",
    "floor",
    "available_space",
    "trade_date",
    "trade_amount",
    "insert_ymd",
]
TRADE_VALUE_COLUMNS: list[str] = TRADE_COLUMNS[:-1]
TRADE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TRADE_COLUMNS])

CODE_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("legal_code", T.LongType(), True),
        T.StructField("legal_name", T.StringType(), True),
        T.StructField("legal_status", T.StringType(), True),
    ]
)

REGION_SCHEMA = T.StructType(
    [
        T.StructField("code", T.IntegerType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("district", T.StringType(), True),
    ]
)

COVERAGE_COLUMNS: list[str] = ["code", "state", "district", "min_date", "max_date", "status"]
COVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("code", T.IntegerType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("district", T.StringType(), True),
        T.StructField("min_date", T.IntegerType(), True),
        T.StructField("max_date", T.IntegerType(), True),
        T.StructField("status", T.BooleanType(), True),
    ]
)

REQUEST_COLUMNS: list[str] = ["req_code", "deal_ymd", "page_no", "page_size", "url"]
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("req_code", T.IntegerType(), True),
        T.StructField("deal_ymd", T.StringType(), True),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("page_size", T.IntegerType(), True),
        T.StructField("url", T.StringType(), True),
    ]
)

RESPONSE_COLUMNS: list[str] = REQUEST_COLUMNS + ["http_status", "body", "error"]
FEED_COLUMNS: list[str] = ["resp_id"] + RESPONSE_COLUMNS + ["fetched_at"]
FEED_SCHEMA = T.StructType(
    [T.StructField("resp_id", T.LongType(), True)]
    + list(REQUEST_SCHEMA.fields)
    + [
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

# Reject reasons, in the order the checks run: the first failing one wins.
REJECT_REASONS: list[str] = [
    "bad_region_code",
    "unknown_region",
    "missing_dong",
    "missing_lot",
    "bad_date",
    "missing_amount",
]

# Request defaults of the feed: first page, 999 rows per page, from 2006-01.
DEFAULT_PAGE_SIZE = 999
FIRST_MONTH = "200601"
