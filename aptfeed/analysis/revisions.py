"""How the feed revised what it had reported: changed months, and cancelled deals at record prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aptfeed.analysis.prices import COMPLEX, UNIT_PRICE
from aptfeed.analysis.typed_trades import number, price, trade_day
from aptfeed.functions.text import strip_text
from aptfeed.operators.trades import build_trade_records
from aptfeed.operators.xml_items import extract_items
from aptfeed.plans.ingest import classified_items
from aptfeed.plans.reference_sql import BASE_CTES, _field, _strip
from aptfeed.plans.responses import PAGE_KEYS, latest_response_per_request, response_facts
from aptfeed.schemas import CANCELLED_TAG, RAW_ITEM_COLUMNS

ITEM = [*RAW_ITEM_COLUMNS, "cancelled"]


def feed_revisions(feed: DataFrame) -> DataFrame:
    """Items that a page's fetch has more or less often than the good fetch before it.

    Only pages with several good fetches are read for their items. Each fetch counts its items
    for itself and for the next one, so the two sides meet in one aggregate and without a join.
    """
    fetches = response_facts(feed).where("good").select(*PAGE_KEYS, "resp_id", "fetched_at").distinct()
    order = Window.partitionBy(*PAGE_KEYS).orderBy("fetched_at", "resp_id")
    fetches = fetches.select("resp_id", F.lag("resp_id").over(order).alias("_before"), F.lead("resp_id").over(order).alias("_next"))
    again = feed.join(fetches.where("_before IS NOT NULL OR _next IS NOT NULL"), "resp_id").dropDuplicates(["resp_id"])
    items = extract_items(again, [*PAGE_KEYS, "resp_id", "_before", "_next"], cancelled=True)
    counted = items.groupBy(*PAGE_KEYS, "resp_id", "_before", "_next", *ITEM).agg(F.count(F.lit(1)).alias("_n"))
    none = F.lit(0).cast("bigint")
    here = F.when(F.col("_before").isNotNull(), F.struct(F.col("resp_id").alias("resp_id"), none.alias("n_before"), F.col("_n").alias("n_after")))
    later = F.when(F.col("_next").isNotNull(), F.struct(F.col("_next").alias("resp_id"), F.col("_n").alias("n_before"), none.alias("n_after")))
    sides = counted.select(*PAGE_KEYS, *ITEM, F.explode(F.array_compact(F.array(here, later))).alias("_side"))
    both = sides.groupBy(*PAGE_KEYS, "_side.resp_id", *ITEM).agg(F.sum("_side.n_before").alias("n_before"), F.sum("_side.n_after").alias("n_after"))
    return both.where("n_before <> n_after")


def cancelled_record_trades(feed: DataFrame, regions: DataFrame) -> DataFrame:
    """Cancelled deals above every earlier standing deal of their complex, and how many later ones beat that record too.

    Deals come from the newest good fetch of each page. ``previous_record`` is the highest price
    per m² among standing deals on earlier days; ``n_followers`` counts those on later days above it.
    """
    items = classified_items(latest_response_per_request(feed), regions, cancelled=True)
    trades = build_trade_records(items, keep=["resp_id", "item_no", "cancelled"], stamp=False)
    deals = trades.select(
        "resp_id", "item_no", *COMPLEX, trade_day().alias("trade_date"), number("available_space", r"[0-9]+(?:\.[0-9]+)?", "double").alias("area"),
        price().alias("price"), F.coalesce(strip_text("cancelled") == "O", F.lit(False)).alias("_cancelled"),
    )
    deals = deals.where("apt_name IS NOT NULL AND price IS NOT NULL AND area > 0").withColumn("unit_price", F.expr(UNIT_PRICE))
    # One row a day, days with cancelled deals alone included, so that each finds the record before it.
    standing = F.when(~F.col("_cancelled"), F.col("unit_price"))
    days = deals.groupBy(*COMPLEX, "trade_date").agg(F.max(standing).alias("_best"), F.max(F.when(F.col("_cancelled"), F.col("unit_price"))).alias("_gone"))
    before = Window.partitionBy(*COMPLEX).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("previous_record", F.max("_best").over(before)).where("_gone > previous_record").select(*COMPLEX, "trade_date", "previous_record")

    prices = deals.where("NOT _cancelled").groupBy(*COMPLEX, F.col("trade_date").alias("_day"), F.col("unit_price").alias("_unit")).agg(F.count(F.lit(1)).alias("_n"))
    followers = days.join(prices, COMPLEX).where("_day > trade_date AND _unit > previous_record").groupBy(*COMPLEX, "trade_date").agg(F.sum("_n").alias("n_followers"))
    records = days.join(followers, [*COMPLEX, "trade_date"], "left").fillna({"n_followers": 0})
    found = deals.where("_cancelled").join(records, [*COMPLEX, "trade_date"]).where("unit_price > previous_record")
    return found.select("resp_id", "item_no", *COMPLEX, "trade_date", "area", "price", "unit_price", "previous_record", "n_followers")


_CANCELLED = f"{_field(CANCELLED_TAG[0])} AS cancelled"
_GROUPED = ", ".join(ITEM)

FEED_REVISIONS_SQL = f"""
WITH {BASE_CTES.strip().rstrip(",")},
fetches AS (SELECT DISTINCT req_code, deal_ymd, page_no, resp_id, fetched_at FROM facts WHERE good),
paired AS (SELECT *, lag(resp_id) OVER (PARTITION BY req_code, deal_ymd, page_no ORDER BY fetched_at, resp_id) AS earlier FROM fetches),
counted AS (SELECT resp_id, {_GROUPED}, count(*) AS n FROM (SELECT *, {_CANCELLED} FROM fields) GROUP BY ALL),
sides AS (
  SELECT p.req_code, p.deal_ymd, p.page_no, p.resp_id, {_GROUPED}, 0 AS b, n AS a FROM paired p JOIN counted c ON c.resp_id = p.resp_id WHERE earlier IS NOT NULL
  UNION ALL
  SELECT p.req_code, p.deal_ymd, p.page_no, p.resp_id, {_GROUPED}, n, 0 FROM paired p JOIN counted c ON c.resp_id = p.earlier)
SELECT req_code, deal_ymd, page_no, resp_id, {_GROUPED}, sum(b) AS n_before, sum(a) AS n_after FROM sides GROUP BY ALL HAVING sum(b) <> sum(a)"""

CANCELLED_RECORD_TRADES_SQL = f"""
WITH {BASE_CTES.strip().rstrip(",")},
latest AS (SELECT arg_max(resp_id, (fetched_at, resp_id)) AS resp_id FROM facts WHERE good GROUP BY req_code, deal_ymd, page_no),
deals AS (
  SELECT resp_id, CAST(item_no AS INT) AS item_no, apt_name, state AS address_1, district AS address_2, {_strip("dong")} AS address_3,
    CAST(strptime(trade_date, '%Y%m%d') AS DATE) AS trade_date,
    CASE WHEN regexp_full_match({_strip("area")}, '[0-9]+([.][0-9]+)?') THEN CAST({_strip("area")} AS DOUBLE) END AS area,
    CASE WHEN regexp_full_match(replace({_strip("amount")}, ',', ''), '[0-9]{{1,18}}') THEN CAST(replace({_strip("amount")}, ',', '') AS BIGINT) END AS price,
    coalesce({_strip(_field(CANCELLED_TAG[0]))} = 'O', false) AS gone
  FROM cls2 WHERE reject_reason IS NULL AND resp_id IN (SELECT resp_id FROM latest)),
priced AS (SELECT *, price / area AS unit_price FROM deals WHERE apt_name IS NOT NULL AND price IS NOT NULL AND area > 0),
compared AS (
  SELECT c.*, (SELECT max(s.unit_price) FROM priced s WHERE NOT s.gone AND s.trade_date < c.trade_date
    AND (s.apt_name, s.address_1, s.address_2, s.address_3) = (c.apt_name, c.address_1, c.address_2, c.address_3)) AS previous_record
  FROM priced c WHERE gone)
SELECT resp_id, item_no, {", ".join(COMPLEX)}, trade_date, area, price, unit_price, previous_record,
  (SELECT count(*) FROM priced s WHERE NOT s.gone AND s.trade_date > c.trade_date AND s.unit_price > c.previous_record
    AND (s.apt_name, s.address_1, s.address_2, s.address_3) = (c.apt_name, c.address_1, c.address_2, c.address_3)) AS n_followers
FROM compared c WHERE unit_price > previous_record"""
