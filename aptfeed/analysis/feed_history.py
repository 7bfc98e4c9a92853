"""What the stored responses say about the feed over time: repeats, gaps and how coverage grew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.functions.bounds import coverage_flag, merge_max_date, merge_min_date
from aptfeed.functions.dates import trade_date_int
from aptfeed.llm import storage
from aptfeed.operators.coverage import scan_coverage_frame
from aptfeed.operators.joins import join_with_nulls
from aptfeed.operators.requests import months_through
from aptfeed.operators.trades import build_trade_records
from aptfeed.plans.ingest import CONTEXT, classified_items, feed_items
from aptfeed.plans.reference_sql import BASE_CTES, END_MONTH
from aptfeed.plans.responses import PAGE_KEYS, good_pages
from aptfeed.schemas import RAW_ITEM_COLUMNS

NAME = ["address_1", "address_2"]


def response_item_repeats(feed: DataFrame) -> DataFrame:
    """For each request page with repeated items: how many a response repeats, and how many another fetch brought again.

    Items are equal when all raw fields are. ``feed_repeats`` counts within responses,
    ``rerun_repeats`` across them, so that ``n_items`` less both is the number of different items.
    """
    first = (F.col("item_no") == 1).cast("bigint")  # each response with items has one
    fetched = feed_items(feed).groupBy(*PAGE_KEYS, *RAW_ITEM_COLUMNS, "resp_id").agg(F.count(F.lit(1)).alias("n"), F.sum(first).alias("first"))
    items = fetched.groupBy(*PAGE_KEYS, *RAW_ITEM_COLUMNS).agg(F.sum("n").alias("n"), F.sum("first").alias("first"), F.count(F.lit(1)).alias("in_responses"))
    pages = items.groupBy(*PAGE_KEYS).agg(
        F.sum("first").alias("n_responses"),
        F.sum("n").alias("n_items"),
        (F.sum("n") - F.sum("in_responses")).alias("feed_repeats"),
        (F.sum("in_responses") - F.count(F.lit(1))).alias("rerun_repeats"),
    )
    return pages.where("feed_repeats > 0 OR rerun_repeats > 0")


RESPONSE_ITEM_REPEATS_SQL = f"""
WITH {BASE_CTES},
keyed AS (SELECT req_code, deal_ymd, page_no, resp_id, ({", ".join(RAW_ITEM_COLUMNS)})::VARCHAR AS item FROM fields),
per_response AS (SELECT req_code, deal_ymd, page_no, resp_id, count(*) AS n, count(DISTINCT item) AS d FROM keyed GROUP BY ALL),
per_page AS (SELECT req_code, deal_ymd, page_no, count(DISTINCT item) AS d FROM keyed GROUP BY ALL)
SELECT req_code, deal_ymd, page_no, count(*) AS n_responses, sum(r.n) AS n_items, sum(r.n - r.d) AS feed_repeats, sum(r.d) - min(p.d) AS rerun_repeats
FROM per_response r JOIN per_page p USING (req_code, deal_ymd, page_no) GROUP BY ALL HAVING sum(r.n) > min(p.d)"""


def request_coverage(feed: DataFrame, regions: DataFrame, end_month: str) -> DataFrame:
    """For each region code the months planned through ``end_month``, and those with a good fetch of page 1."""
    months = months_through(end_month)
    done = good_pages(feed.where("page_no = 1")).where(F.array_contains(months, F.col("deal_ymd")))
    fetched = done.groupBy("req_code").agg(F.count(F.lit(1)).alias("fetched"))
    codes = regions.select(F.col("code").cast("int").alias("req_code")).distinct()
    return codes.join(fetched, "req_code", "left").select("req_code", F.size(months).cast("bigint").alias("planned"), F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"))


REQUEST_COVERAGE_SQL = f"""
WITH {BASE_CTES},
months AS (SELECT strftime(m, '%Y%m') AS deal_ymd FROM (SELECT unnest(generate_series(DATE '2006-01-01', strptime('{END_MONTH}01', '%Y%m%d'), INTERVAL 1 MONTH)) AS m)),
good AS (SELECT DISTINCT req_code, deal_ymd FROM facts JOIN months USING (deal_ymd) WHERE good AND page_no = 1)
SELECT req_code, (SELECT count(*) FROM months) AS planned, (SELECT count(*) FROM good g WHERE g.req_code = c.req_code) AS fetched
FROM (SELECT DISTINCT code AS req_code FROM region_codes) c"""


def _widenings(trades: DataFrame) -> DataFrame:
    """When the first or last trade date of a region name moved, with both dates from then on.

    ``trades`` has ``fetched_at``. Bounds run over days first and then within each day, so
    that no task goes through all fetches of a busy region. The dates of each fetch are
    written to the shared work folder first, since both steps need them.
    """
    dated = trades.select(*NAME, "fetched_at", trade_date_int("trade_date").alias("d")).where("d IS NOT NULL")
    instants = storage.stored(dated.groupBy(*NAME, "fetched_at").agg(F.min("d").alias("lo"), F.max("d").alias("hi")), "fetched-dates").withColumn("day", F.to_date("fetched_at"))
    name = ", ".join(NAME)
    days = instants.groupBy(*NAME, "day").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    earlier = f"OVER (PARTITION BY {name} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    days = days.selectExpr(*NAME, "day", f"min(lo) {earlier} AS day_lo", f"max(hi) {earlier} AS day_hi")
    before = f"OVER (PARTITION BY {name}, day ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    known = join_with_nulls(instants, days, [*NAME, "day"]).selectExpr(
        *NAME, "fetched_at", "lo", "hi", f"least(day_lo, min(lo) {before}) AS old_lo", f"greatest(day_hi, max(hi) {before}) AS old_hi"
    )
    moved = known.where("old_lo IS NULL OR lo < old_lo OR hi > old_hi")
    return moved.select(*NAME, "fetched_at", F.least("lo", "old_lo").alias("lo"), F.greatest("hi", "old_hi").alias("hi"))


def coverage_history(feed: DataFrame, regions: DataFrame, stored: DataFrame) -> DataFrame:
    """Every version of each stored coverage row while responses came in, in the order fetched.

    The first version of a row has no ``valid_from``, the last no ``valid_to``. Responses
    fetched at one instant count together, and those that widen nothing open no version.
    """
    items = classified_items(feed, regions, keep=[*CONTEXT, "fetched_at"])
    steps = _widenings(build_trade_records(items, stamp=False, keep=["fetched_at"])).withColumnsRenamed({"address_1": "state", "address_2": "district"})
    start = scan_coverage_frame(stored).select("code", "state", "district", "min_date", "max_date")
    later = start.join(steps, ["state", "district"]).select(
        "code", "state", "district", merge_min_date("min_date", "lo").alias("min_date"), merge_max_date("max_date", "hi").alias("max_date"), F.col("fetched_at").alias("valid_from")
    )
    row = "OVER (PARTITION BY code, state, district ORDER BY valid_from NULLS FIRST)"
    all_steps = start.withColumn("valid_from", F.lit(None).cast("timestamp")).unionByName(later)
    versions = all_steps.withColumn("same", F.expr(f"lag(struct(min_date, max_date)) {row}").eqNullSafe(F.struct("min_date", "max_date"))).where("not same")
    return versions.select(
        "code", "state", "district", "valid_from", F.expr(f"lead(valid_from) {row}").alias("valid_to"), "min_date", "max_date", coverage_flag("min_date", "max_date").alias("status")
    )


COVERAGE_HISTORY_SQL = f"""
WITH {BASE_CTES},
trades AS (SELECT state, district, CAST(trade_date AS INT) AS d, fetched_at FROM cls2 JOIN (SELECT resp_id, any_value(fetched_at) AS fetched_at FROM fr GROUP BY resp_id) USING (resp_id)
  WHERE reject_reason IS NULL),
cov AS (SELECT code, state, coalesce(district, '') AS district, TRY_CAST(split_part(min_date, '.', 1) AS INT) AS lo, TRY_CAST(split_part(max_date, '.', 1) AS INT) AS hi FROM coverage_status),
steps AS (
  SELECT code, state, district, NULL AS valid_from, lo, hi FROM cov
  UNION ALL
  SELECT c.code, c.state, c.district, fetched_at, min(min(d)) OVER w, max(max(d)) OVER w FROM cov c JOIN trades t ON t.state = c.state AND t.district = c.district
  GROUP BY c.code, c.state, c.district, fetched_at WINDOW w AS (PARTITION BY c.code, c.state, c.district ORDER BY fetched_at)),
merged AS (SELECT code, state, district, valid_from, least(lo, first_value(lo) OVER r) AS lo, greatest(hi, first_value(hi) OVER r) AS hi
  FROM steps WINDOW r AS (PARTITION BY code, state, district ORDER BY valid_from NULLS FIRST)),
marked AS (SELECT *, row_number() OVER r = 1 OR lo IS DISTINCT FROM lag(lo) OVER r OR hi IS DISTINCT FROM lag(hi) OVER r AS new
  FROM merged WINDOW r AS (PARTITION BY code, state, district ORDER BY valid_from NULLS FIRST))
SELECT code, state, district, valid_from, lead(valid_from) OVER (PARTITION BY code, state, district ORDER BY valid_from NULLS FIRST) AS valid_to,
  lo AS min_date, hi AS max_date, lo IS NOT NULL AND hi IS NOT NULL AS status
FROM marked WHERE new"""
