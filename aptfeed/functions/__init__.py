"""Column expressions used by the jobs; every one is a built-in Spark expression."""

from aptfeed.functions.bounds import coverage_flag, merge_max_date, merge_min_date
from aptfeed.functions.dates import (
    compose_trade_date,
    format_stamp,
    month_key,
    month_series,
    stamp_ingest_time,
    stored_date_int,
    trade_date_int,
    ym_to_date,
)
from aptfeed.functions.text import (
    clean_amount,
    code_prefix,
    compose_address,
    empty_to_null,
    name_token,
    parse_int,
    strip_text,
)
from aptfeed.functions.urls import build_request_url

__all__ = [
    "build_request_url",
    "clean_amount",
    "code_prefix",
    "compose_address",
    "compose_trade_date",
    "coverage_flag",
    "empty_to_null",
    "format_stamp",
    "merge_max_date",
    "merge_min_date",
    "month_key",
    "month_series",
    "name_token",
    "parse_int",
    "stamp_ingest_time",
    "stored_date_int",
    "strip_text",
    "trade_date_int",
    "ym_to_date",
]
