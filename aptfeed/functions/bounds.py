"""Coverage bound expressions: merge stored and new first/last trade dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def merge_min_date(old: Column | str, new: Column | str) -> Column:
    """The earlier of two ``yyyyMMdd`` integers; if one is null the other, both null gives null."""
    return F.least(_col(old), _col(new))


def merge_max_date(old: Column | str, new: Column | str) -> Column:
    """The later of two ``yyyyMMdd`` integers, with the same null rule as ``merge_min_date``."""
    return F.greatest(_col(old), _col(new))


def coverage_flag(lo: Column | str, hi: Column | str) -> Column:
    """True when both bounds exist: some trade was seen, not that every month was collected."""
    return _col(lo).isNotNull() & _col(hi).isNotNull()
