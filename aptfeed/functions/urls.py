"""Feed request URL expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(c)


def build_request_url(
    endpoint: str | Column,
    code: Column | str,
    deal_ymd: Column | str,
    page_no: Column | str | int = 1,
    page_size: Column | str | int = 999,
) -> Column:
    """The endpoint followed directly by the four encoded query parameters.

    Order is ``pageNo``, ``numOfRows``, ``LAWD_CD``, ``DEAL_YMD``. Nothing is
    inserted after the endpoint, so it must already end in ``?`` or ``&``.
    """
    ep = endpoint if isinstance(endpoint, Column) else F.lit(endpoint)

    def enc(c: Column | str | int) -> Column:
        return F.url_encode(_col(c).cast("string"))

    return F.concat(
        ep,
        F.lit("pageNo="), enc(page_no),
        F.lit("&numOfRows="), enc(page_size),
        F.lit("&LAWD_CD="), enc(code),
        F.lit("&DEAL_YMD="), enc(deal_ymd),
    )
