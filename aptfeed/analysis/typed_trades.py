"""The all-text trade table as typed rows, without the copies that repeated loads left.

Trades have no key, and equal trades of one load are different trades. So rows with
equal values count as often as the load that holds most of them does: copies that
other loads brought go, twins within one load stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aptfeed.functions.dates import EIGHT_DIGITS
from aptfeed.functions.text import UNICODE_SPACE_CLASS, strip_text
from aptfeed.schemas import TRADE_COLUMNS, TRADE_VALUE_COLUMNS

NAME_COLUMNS = ["apt_name", "address_1", "address_2", "address_3", "address_4", "address"]
COMPLEX_DAY = ["apt_name", "address_1", "address_2", "address_3", "trade_date"]
REPEATS = 1 << 16  # copies of one row that are made from one array


def number(text: str, pattern: str, to: str) -> Column:
    """Text as a number if it has the pattern, apart from white space round it; else null."""
    stripped = strip_text(text)
    return F.when(stripped.rlike(rf"\A(?:{pattern})\z"), stripped.cast(to))


def trade_day(text: str = "trade_date") -> Column:
    """Eight digits as a date from year 1 on; null if they are none."""
    digits = F.col(text)
    return F.when(digits.rlike(EIGHT_DIGITS) & (digits >= "0001"), F.try_to_date(digits, "yyyyMMdd"))


def price() -> Column:
    """A trade's price in units of 10,000 won."""
    return number("trade_amount", "[0-9]{1,18}", "bigint")


def repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column.

    A row that is repeated very often is made piece by piece, so memory stays small.
    """
    others = [c for c in rows.columns if c != times]
    pieces = rows.where(F.col(times) > 0).select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(times) - 1, F.lit(REPEATS).cast("bigint"))).alias("_from"))
    size = F.least(F.lit(REPEATS), F.col(times) - F.col("_from")).cast("int")
    return pieces.select(*others, F.explode(F.array_repeat(F.lit(0), size)).alias("_copy")).select(*others)


def typed_trades(trades: DataFrame) -> DataFrame:
    """Trades with a valid date and price, typed, each as often as its fullest load has it.

    Names and addresses stay as they are. ``built_year``, ``floor`` and ``area`` are null
    where the text is no such number. ``first_loaded`` is the first load that had the trade.

    Trades are shuffled once, by apartment complex and day. Both steps here group within that,
    and so can later steps; even a complex with very many trades is spread over its days.
    """
    # A valid date has one text only, so equal dates are equal texts.
    usable = trades.withColumn("trade_date", trade_day()).where(F.col("trade_date").isNotNull() & price().isNotNull())
    loads = usable.repartition(*COMPLEX_DAY).groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    different = loads.groupBy(*TRADE_VALUE_COLUMNS).agg(F.max("_n").alias("_n"), F.min("insert_ymd").alias("first_loaded"))
    typed = different.select(
        *NAME_COLUMNS,
        number("age", "[0-9]{1,9}", "int").alias("built_year"),
        number("floor", "-?[0-9]{1,9}", "int").alias("floor"),
        number("available_space", r"[0-9]+(?:\.[0-9]+)?", "double").alias("area"),
        "trade_date",
        price().alias("price"),
        "first_loaded",
        "_n",
    )
    return repeated(typed, "_n")


def unusable_trades(trades: DataFrame) -> DataFrame:
    """Stored rows without a valid date or price, with the reason; the date is checked first."""
    reason = F.when(trade_day().isNull(), "bad_date").when(price().isNull(), "bad_price")
    return trades.select(*TRADE_COLUMNS, reason.alias("reason")).where("reason IS NOT NULL")


def store_typed_trades(trades: DataFrame, folder: str) -> DataFrame:
    """Write the typed table and the unusable rows to new tables in ``folder``; returns the typed table."""
    unusable_trades(trades).write.parquet(f"{folder}/quarantine")
    typed_trades(trades).write.parquet(f"{folder}/typed_trades")
    return trades.sparkSession.read.parquet(f"{folder}/typed_trades")


def _stripped(column: str) -> str:
    return f"regexp_replace({column}, '\\A{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+\\z', '', 'g')"


def _read(column: str, pattern: str, to: str) -> str:
    return f"CASE WHEN regexp_full_match({_stripped(column)}, '{pattern}') THEN CAST({_stripped(column)} AS {to}) END"


# The same table in DuckDB's SQL.
TYPED_TRADES_SQL = f"""
WITH loads AS (SELECT {", ".join(TRADE_COLUMNS)}, count(*) AS n FROM apt_trades GROUP BY ALL),
different AS (SELECT {", ".join(TRADE_VALUE_COLUMNS)}, max(n) AS n, min(insert_ymd) AS first_loaded FROM loads GROUP BY {", ".join(TRADE_VALUE_COLUMNS)}),
read AS (
  SELECT {", ".join(NAME_COLUMNS)}, {_read("age", "[0-9]{1,9}", "INT")} AS built_year, {_read("floor", "-?[0-9]{1,9}", "INT")} AS floor,
    {_read("available_space", "[0-9]+([.][0-9]+)?", "DOUBLE")} AS area,
    CASE WHEN regexp_full_match(trade_date, '[0-9]{{8}}') AND trade_date >= '0001' THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
    {_read("trade_amount", "[0-9]{1,18}", "BIGINT")} AS price, first_loaded, unnest(range(n)) AS copy
  FROM different)
SELECT * EXCLUDE (copy) FROM read WHERE trade_date IS NOT NULL AND price IS NOT NULL"""
