"""Request planning: region-month grids, request URLs, follow-up pages and gaps.

Grids are generated per region row with ``explode`` over a month sequence, so
no join or cross product is needed and the work is narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.functions.dates import month_series, ym_to_date
from aptfeed.functions.urls import build_request_url
from aptfeed.operators.regions import normalize_regions
from aptfeed.schemas import DEFAULT_PAGE_SIZE, FIRST_MONTH, REQUEST_COLUMNS


def months_through(end_month: str, start_month: str = FIRST_MONTH):
    """Month keys (``yyyyMM``) from ``start_month`` through ``end_month``, as an array column."""
    months = month_series(ym_to_date(F.lit(start_month)), ym_to_date(F.lit(end_month)))
    return F.transform(months, lambda d: F.date_format(d, "yyyyMM"))


def region_month_grid(dim: DataFrame, end_month: str, start_month: str = FIRST_MONTH) -> DataFrame:
    """Every region row (state-level rows and repeated codes included) for every month."""
    return normalize_regions(dim).select(
        "code", "state", "district", F.explode(months_through(end_month, start_month)).alias("deal_ymd")
    )


def request_rows(codes: DataFrame, endpoint: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """``req_code, deal_ymd[, page_no]`` rows to request rows with their URLs."""
    page = F.col("page_no") if "page_no" in codes.columns else F.lit(1)
    return codes.select(
        F.col("req_code").cast("int").alias("req_code"),
        F.col("deal_ymd"),
        page.cast("int").alias("page_no"),
        F.lit(page_size).cast("int").alias("page_size"),
    ).withColumn(
        "url", build_request_url(endpoint, "req_code", "deal_ymd", "page_no", "page_size")
    ).select(*REQUEST_COLUMNS)


def plan_requests(
    dim: DataFrame, endpoint: str, end_month: str, start_month: str = FIRST_MONTH,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Page-1 requests for every distinct region code and month; a code is asked once."""
    codes = dim.select(F.col("code").cast("int").alias("req_code")).distinct()
    grid = codes.select("req_code", F.explode(months_through(end_month, start_month)).alias("deal_ymd"))
    return request_rows(grid, endpoint, page_size)


def next_page_requests(
    first_pages: DataFrame, endpoint: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Pages 2..P for months whose first page reported ``total_count`` above the page size.

    ``first_pages`` holds ``req_code, deal_ymd, total_count`` (one row per
    month, the largest count seen). P is ``ceil(total_count / page_size)``.
    """
    pages = F.ceil(F.col("total_count") / F.lit(page_size)).cast("int")
    wanted = first_pages.where(pages >= 2).select(
        "req_code", "deal_ymd", F.explode(F.sequence(F.lit(2), pages)).alias("page_no")
    )
    return request_rows(wanted, endpoint, page_size)
