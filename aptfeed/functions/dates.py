"""Date and month column expressions: trade dates, month series, load stamps.

Coverage keeps dates as nullable ``yyyyMMdd`` integers: the stored coverage
file mixes ``20060103`` and ``20060103.0``, and integers compare exactly
where floats would bring NaN into ``least``/``greatest``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from aptfeed.functions.text import parse_int, stripped_match, strip_text

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
EIGHT_DIGITS = r"^[0-9]{8}\z"
_STORED_DATE = r"^([0-9]+)(\.0*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_trade_date(y: Column | str, m: Column | str, d: Column | str) -> Column:
    """Validate unpadded year, month and day text as a calendar date; ``yyyyMMdd``.

    Each part is stripped and read as a base-10 integer. Impossible dates
    (day 0, 30 February, 2021-02-29) and years outside 1..9999 give null rather
    than an error.
    """
    year = stripped_match(y, r"\+?0*([1-9][0-9]{0,3})").try_cast("int")
    ts = F.try_make_timestamp_ntz(year, parse_int(m), parse_int(d), F.lit(0), F.lit(0), F.lit(0))
    return F.date_format(ts, "yyyyMMdd")


def trade_date_int(s: Column | str) -> Column:
    """A stored trade date as an integer, or null unless it is exactly eight ASCII digits."""
    c = _col(s)
    return F.when(c.rlike(EIGHT_DIGITS), c.cast("int"))


def stored_date_int(s: Column | str) -> Column:
    """A coverage date read from ``'yyyyMMdd'`` or ``'yyyyMMdd.0'``; null or empty gives null."""
    t = strip_text(s)
    digits = F.regexp_extract(t, _STORED_DATE, 1)
    return F.when(t.rlike(_STORED_DATE), digits.try_cast("int"))


def month_key(d: Column | str) -> Column:
    """A date or timestamp as its ``yyyyMM`` month text."""
    return F.date_format(_col(d), "yyyyMM")


def ym_to_date(ym: Column | str) -> Column:
    """``yyyyMM`` text to the first day of that month; null if it is not a month."""
    c = _col(ym)
    return F.when(c.rlike(r"^[0-9]{6}$"), F.try_to_date(F.concat(c, F.lit("01")), "yyyyMMdd"))


def month_series(start: Column | str, end: Column | str) -> Column:
    """Month starts from ``start`` through ``end`` inclusive, as an array of dates.

    ``sequence`` raises when start is after end; this gives an empty array
    instead, so an end month before the start plans nothing.
    """
    s, e = F.trunc(_col(start), "month"), F.trunc(_col(end), "month")
    return F.when(
        s <= e, F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def format_stamp(at: Column) -> Column:
    """A timestamp as the trade table's ``yyyy-MM-dd HH:mm:ss`` text, in UTC.

    Fractional seconds are dropped (truncated). The text is made from a timestamp
    without time zone, so the session's zone and its clock changes don't touch it.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(at), epoch).cast("string")


def stamp_ingest_time(at: _dt.datetime | str | Column | None = None) -> Column:
    """The load-time stamp: a fixed time, a column, or the query's current time.

    A naive ``datetime`` or a ``'yyyy-MM-dd HH:mm:ss'`` string is taken as UTC
    wall-clock time and rendered as given.
    """
    if at is None:
        return format_stamp(F.current_timestamp())
    if isinstance(at, Column):
        return format_stamp(at)
    if isinstance(at, _dt.datetime):
        if at.tzinfo is not None:
            at = at.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return F.lit(at.strftime("%Y-%m-%d %H:%M:%S"))
    parsed = _dt.datetime.fromisoformat(str(at))
    return stamp_ingest_time(parsed)


__all__ = [
    "STAMP_FORMAT",
    "compose_trade_date",
    "format_stamp",
    "month_key",
    "month_series",
    "stamp_ingest_time",
    "stored_date_int",
    "strip_text",
    "trade_date_int",
    "ym_to_date",
]
