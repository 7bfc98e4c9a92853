"""Builders for small, made-up feed responses used by the tests."""

from __future__ import annotations

import datetime as dt

from aptfeed.schemas import FEED_SCHEMA, ITEM_TAGS

TAG = dict((name, tag) for tag, name in ITEM_TAGS)
ENVELOPE = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?><response><header><resultCode>00</resultCode>'
            '</header><body><items>{items}</items><numOfRows>999</numOfRows><pageNo>1</pageNo>'
            '<totalCount>{total}</totalCount></body></response>')


def item(**fields) -> str:
    """An item element; pass raw column names (region_code, dong, ...) with text, or None to leave out."""
    base = dict(region_code="11110", apt_name="A", dong=" D", lot="7", built_year="1999", floor_no="3",
                area="84.5", y="2020", m="1", d="5", amount=" 1,000")
    base.update(fields)
    parts = "".join(f"<{TAG[k]}>{v}</{TAG[k]}>" for k, v in base.items() if v is not None)
    return f"<item>{parts}</item>"


def body(*items: str, total: int | None = None) -> str:
    return ENVELOPE.format(items="".join(items), total=len(items) if total is None else total)


def feed(spark, rows):
    """rows: (resp_id, req_code, deal_ymd, http_status, body) tuples."""
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [
        (rid, code, ym, 1, 999, f"E?pageNo=1&numOfRows=999&LAWD_CD={code}&DEAL_YMD={ym}", st, b,
         None if st == 200 else "HTTP error", ts + dt.timedelta(minutes=rid))
        for rid, code, ym, st, b in rows
    ]
    return spark.createDataFrame(data, FEED_SCHEMA)


def regions(spark, rows):
    return spark.createDataFrame(rows, "code int, state string, district string")
