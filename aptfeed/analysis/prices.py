"""Prices per square metre: trends of regions, records and gaps of apartment complexes.

All functions take typed trades (``typed_trades.typed_trades``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.analysis.medians import exact_medians
from aptfeed.analysis.typed_trades import TYPED_TRADES_SQL, repeated
from aptfeed.operators.joins import join_with_nulls

REGION = ["address_1", "address_2"]
COMPLEX = ["apt_name", "address_1", "address_2", "address_3"]
UNIT_PRICE = "price / area"


def price_trends(typed: DataFrame) -> DataFrame:
    """Median price per m² by region and month, and its ratio to the same month a year earlier.

    ``year_ratio`` is null if that month has no trade or a median of 0.
    """
    month = F.year("trade_date") * 12 + F.month("trade_date") - 1
    sold = typed.where("area > 0").select(*REGION, month.alias("_month"), F.expr(UNIT_PRICE).alias("_unit"))
    medians = exact_medians(sold, [*REGION, "_month"], "_unit")
    # One row a month, so a region's window is short however many trades it has.
    before = F.expr("max(median) OVER (PARTITION BY address_1, address_2 ORDER BY _month RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)")
    year, number = F.floor(F.col("_month") / 12), F.col("_month") % 12 + 1
    return medians.withColumn("_before", before).select(
        *REGION,
        F.format_string("%04d%02d", year, number).alias("month"),
        F.col("n").alias("n_trades"),
        F.col("median").alias("median_price"),
        F.when(F.col("_before") > 0, F.col("median") / F.col("_before")).alias("year_ratio"),
    )


PRICE_TRENDS_SQL = f"""
WITH typed AS ({TYPED_TRADES_SQL}),
months AS (SELECT address_1, address_2, date_trunc('month', trade_date) AS m, count(*) AS n_trades, median(price / area) AS median_price
  FROM typed WHERE area > 0 GROUP BY ALL)
SELECT a.address_1, a.address_2, strftime(a.m, '%Y%m') AS month, a.n_trades, a.median_price, a.median_price / nullif(b.median_price, 0) AS year_ratio
FROM months a LEFT JOIN months b ON a.address_1 = b.address_1 AND a.address_2 = b.address_2 AND a.m = b.m + INTERVAL 1 YEAR"""


def record_price_trades(typed: DataFrame) -> DataFrame:
    """Trades at a higher price per m² than any of their complex on earlier days.

    Trades of one day aren't compared with each other, and the first day has no record.
    """
    # The join leaves out null prices and areas on its side. Leaving them out on both makes the
    # two sides begin alike, so that they share one shuffle of the trades.
    priced = typed.where("apt_name IS NOT NULL AND price IS NOT NULL AND area IS NOT NULL AND area > 0")
    sold = priced.select(*COMPLEX, "trade_date", "area", "floor", "price")
    # A complex has at most one row a day here, so its window stays small.
    days = sold.groupBy(*COMPLEX, "trade_date").agg(F.max(F.expr(UNIT_PRICE)).alias("_best"))
    over = f"PARTITION BY {', '.join(COMPLEX)} ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    days = days.withColumn("previous_record", F.expr(f"max(_best) OVER ({over})")).where("_best > previous_record")
    records = join_with_nulls(sold, days.drop("_best"), [*COMPLEX, "trade_date"])
    return records.select(*sold.columns, F.expr(UNIT_PRICE).alias("unit_price"), "previous_record").where("unit_price > previous_record")


RECORD_PRICE_TRADES_SQL = f"""
WITH typed AS ({TYPED_TRADES_SQL}),
sold AS (SELECT {", ".join(COMPLEX)}, trade_date, area, floor, price, price / area AS unit_price FROM typed WHERE apt_name IS NOT NULL AND area > 0),
ranked AS (SELECT *, max(unit_price) OVER (PARTITION BY {", ".join(COMPLEX)} ORDER BY trade_date
  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous_record FROM sold)
SELECT * FROM ranked WHERE unit_price > previous_record"""


def recent_price_gaps(typed: DataFrame) -> DataFrame:
    """Each trade's price per m² against the median of its complex in the 365 days before.

    Trades of one day aren't compared with each other, and trades without any before them give
    nothing. A complex is gone through year by year, each with the year before it, so even one with
    very many trades is split; equal trades are one row until the end. Every row is shuffled for
    two years, so columns that follow from others are added only after that.
    """
    values = [*COMPLEX, "trade_date", "area", "floor", "price"]
    sold = typed.where("apt_name IS NOT NULL AND area > 0").groupBy(*values).agg(F.count(F.lit(1)).alias("_n"))
    year = F.year("trade_date")
    rows = sold.withColumn("_year", F.explode(F.array(year, year + 1))).repartition(*COMPLEX, "_year")
    rows = rows.withColumn("unit_price", F.expr(UNIT_PRICE)).withColumn("_day", F.unix_date("trade_date"))
    over = f"OVER (PARTITION BY {', '.join(COMPLEX)}, _year ORDER BY _day RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING)"
    compared = rows.withColumn("n_recent", F.expr(f"sum(_n) {over}")).withColumn("typical_price", F.expr(f"percentile(unit_price, 0.5D, _n) {over}"))
    compared = compared.where((F.col("_year") == year) & (F.col("n_recent") > 0))
    ratio = F.when(F.col("typical_price") != 0, F.col("unit_price") / F.col("typical_price")).alias("price_ratio")
    return repeated(compared.select(*values, "unit_price", "n_recent", "typical_price", ratio, "_n"), "_n")


RECENT_PRICE_GAPS_SQL = f"""
WITH typed AS ({TYPED_TRADES_SQL}),
sold AS (SELECT {", ".join(COMPLEX)}, trade_date, area, floor, price, price / area AS unit_price FROM typed WHERE apt_name IS NOT NULL AND area > 0),
compared AS (SELECT *, count(*) OVER recent AS n_recent, median(unit_price) OVER recent AS typical_price FROM sold
  WINDOW recent AS (PARTITION BY {", ".join(COMPLEX)} ORDER BY trade_date RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT *, unit_price / nullif(typical_price, 0) AS price_ratio FROM compared WHERE n_recent > 0"""
