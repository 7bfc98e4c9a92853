"""The trade table: read it whole in parallel and append batches to it.

The store is either a Parquet folder or a SQL table reached over JDBC. A JDBC
read is split into disjoint ranges of ``trade_date`` (the table has no
numeric key) that together cover every row, nulls included, so executors read
in parallel without gaps or overlaps.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptfeed.schemas import TRADE_COLUMNS


@dataclass(frozen=True)
class JdbcTable:
    """A SQL table: connection URL, table name and driver properties (user, password, driver)."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    # Identifier quote of the database: '"' in standard SQL, '`' for MySQL.
    quote: str = '"'
    # Extra writer options, such as ``createTableColumnTypes`` for a new table.
    write_options: dict = field(default_factory=dict)


def range_predicates(column: str, bounds: list[str]) -> list[str]:
    """Disjoint ``WHERE`` clauses over ``column`` that together cover every row.

    ``bounds`` are sorted split points: the clauses are ``< b0``, ``[b0, b1)``,
    ..., ``>= bn`` and ``IS NULL``.
    """
    preds = []
    if not bounds:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds.append(f"{column} < '{bounds[0]}'")
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= '{lo}' AND {column} < '{hi}'")
    preds.append(f"{column} >= '{bounds[-1]}'")
    preds.append(f"{column} IS NULL")
    return preds


def year_bounds(first_year: int = 2006, last_year: int = 2030) -> list[str]:
    """Split points at each year start, for ``yyyyMMdd`` text dates."""
    return [str(y) for y in range(first_year, last_year + 1)]


def month_bounds(first_year: int = 2006, last_year: int = 2030) -> list[str]:
    """Split points at each month start, for tables with very many trades a year."""
    return [f"{y}{m:02d}" for y in range(first_year, last_year + 1) for m in range(1, 13)]


def read_trade_table(
    spark: SparkSession, source: str | JdbcTable, predicates: list[str] | None = None, bounds: list[str] | None = None
) -> DataFrame:
    """The whole trade table, twelve text columns in stored order, every stored row.

    A Parquet folder is split by Spark into file ranges. A JDBC table is read
    with one partition between any two of ``bounds``, trade dates or beginnings of them
    (default: one per trade year; ``month_bounds()`` gives months), or one per predicate.
    """
    if isinstance(source, JdbcTable):
        column = f"{source.quote}trade_date{source.quote}"
        preds = predicates or range_predicates(column, bounds or year_bounds())
        df = spark.read.jdbc(source.url, source.table, predicates=preds, properties=dict(source.properties))
        lower = {c.lower(): c for c in df.columns}
        return df.select(*[F.col(lower[c.lower()]).cast("string").alias(c) for c in TRADE_COLUMNS])
    return spark.read.parquet(source).select(*[F.col(c).cast("string") for c in TRADE_COLUMNS])


def append_trades(trades: DataFrame, target: str | JdbcTable) -> None:
    """Append rows to the trade table, creating it if absent.

    Duplicates are kept and no index column is added; columns are written in
    the stored order.
    """
    out = trades.select(*TRADE_COLUMNS)
    if isinstance(target, JdbcTable):
        props = {**target.properties, **target.write_options}
        out.write.mode("append").jdbc(target.url, target.table, properties=props)
    else:
        out.write.mode("append").parquet(target)
