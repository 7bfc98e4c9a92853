"""Jobs and reports over the stored feed responses.

The response store holds every fetch: failures, error documents, empty
months, refetches under new ``resp_id`` values and exact stored copies.
Reports work on a narrow per-response projection (no bodies) wherever they
can, so shuffles carry ids, keys and counts rather than XML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.functions.dates import format_stamp, ym_to_date
from aptfeed.operators.requests import next_page_requests, plan_requests, request_rows
from aptfeed.operators.regions import first_region
from aptfeed.operators.xml_items import explode_items, with_document_checks
from aptfeed.schemas import DEFAULT_PAGE_SIZE, FEED_COLUMNS, FIRST_MONTH, REQUEST_COLUMNS

PAGE_KEYS = ["req_code", "deal_ymd", "page_no"]


def response_facts(feed: DataFrame) -> DataFrame:
    """One narrow row per stored response row: keys, status, parse facts, no body."""
    checked = with_document_checks(feed)
    return checked.select(
        "resp_id", "req_code", "deal_ymd", "page_no", "page_size", "url", "http_status",
        "error", "fetched_at", F.col("body").isNotNull().alias("has_body"),
        "ok_status", "well_formed", "has_items_element", "total_count", "n_items",
        (F.col("ok_status") & F.col("has_items_element")).alias("good"),
    )


def explode_xml_items(feed: DataFrame) -> DataFrame:
    """Item elements of HTTP 200, well-formed responses: context, position, exact source text."""
    return explode_items(feed.where(F.col("http_status") == 200).dropDuplicates(["resp_id"]))


def drop_empty_responses(feed: DataFrame) -> DataFrame:
    """Stored responses that hold at least one item element, each ``resp_id`` once."""
    checked = with_document_checks(feed.where(F.col("http_status") == 200).dropDuplicates(["resp_id"]))
    return checked.where(F.col("ok_status") & (F.col("n_items") > 0)).select(*FEED_COLUMNS)


def stamp_ingest_times(feed: DataFrame) -> DataFrame:
    """Each response's fetch time as the trade table's text stamp, in UTC."""
    return feed.select("resp_id", "fetched_at").distinct().select(
        "resp_id", format_stamp(F.col("fetched_at")).alias("insert_ymd")
    )


def response_outcomes(feed: DataFrame) -> DataFrame:
    """Responses and item elements per outcome, each ``resp_id`` once.

    Outcomes, first that applies: ``transport_error``, ``http_error``,
    ``malformed``, ``error_document``, ``empty``, ``truncated`` (fewer items
    than ``totalCount``), ``complete``.
    """
    facts = response_facts(feed)
    outcome = (
        F.when(F.col("http_status").isNull(), F.lit("transport_error"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~F.col("well_formed"), F.lit("malformed"))
        .when(~F.col("has_items_element"), F.lit("error_document"))
        .when(F.col("n_items") == 0, F.lit("empty"))
        .when(F.coalesce(F.col("total_count") > F.col("n_items"), F.lit(False)), F.lit("truncated"))
        .otherwise(F.lit("complete"))
    )
    per_response = facts.select("resp_id", outcome.alias("outcome"), "n_items").distinct()
    return per_response.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("n_items").cast("bigint").alias("items")
    )


def latest_good_ids(facts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per request page, the ``resp_id`` of the newest good fetch (ties: larger ``resp_id``).

    A two-phase ``max`` over a narrow struct, so a page fetched many times is
    reduced inside each task before the shuffle.
    """
    keys = keys or PAGE_KEYS
    return (
        facts.where("good")
        .groupBy(*keys)
        .agg(F.max(F.struct("fetched_at", "resp_id")).alias("_w"))
        .select(*keys, F.col("_w.resp_id").alias("resp_id"))
    )


def latest_response_per_request(feed: DataFrame) -> DataFrame:
    """The newest good stored response per request page, all columns, once.

    Winners are found on the narrow projection, then the bodies are selected
    with a semi join on ``resp_id``.
    """
    winners = latest_good_ids(response_facts(feed)).select("resp_id")
    return feed.join(winners, "resp_id", "left_semi").select(*FEED_COLUMNS).dropDuplicates(["resp_id"])


def refetch_report(feed: DataFrame) -> DataFrame:
    """Request pages fetched under more than one ``resp_id``, with how often and whether answers differed.

    Bodies are compared by SHA-256 digest, so only 64 characters per fetch
    travel through the shuffle; a null body counts as one value.
    """
    per_fetch = feed.select(
        *PAGE_KEYS, "resp_id", "fetched_at",
        F.coalesce(F.sha2(F.col("body"), 256), F.lit("null")).alias("_body_key"),
    ).distinct()
    return (
        per_fetch.groupBy(*PAGE_KEYS)
        .agg(
            F.count_distinct("resp_id").alias("n_fetches"),
            F.count_distinct("_body_key").alias("n_bodies"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .where(F.col("n_fetches") > 1)
    )


def validate_feed_responses(feed: DataFrame, end_month: str, start_month: str = FIRST_MONTH) -> DataFrame:
    """Every broken consistency rule per response (``resp_id``, ``rule``), each once."""
    facts = response_facts(feed)
    expected_tail = F.concat(
        F.lit("pageNo="), F.col("page_no").cast("string"),
        F.lit("&numOfRows="), F.col("page_size").cast("string"),
        F.lit("&LAWD_CD="), F.col("req_code").cast("string"),
        F.lit("&DEAL_YMD="), F.col("deal_ymd"),
    )
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    month = ym_to_date("deal_ymd")
    in_range = month.isNotNull() & month.between(ym_to_date(F.lit(start_month)), ym_to_date(F.lit(end_month)))
    rules = [
        ("url_mismatch", ~F.coalesce(F.col("url").endswith(expected_tail), F.lit(False))),
        ("body_without_ok", F.col("has_body") & ~ok),
        ("ok_without_body", ok & ~F.col("has_body")),
        ("status_with_error", ok & F.col("error").isNotNull()),
        ("malformed_body", ok & F.col("has_body") & ~F.col("well_formed")),
        ("bad_month", ~in_range),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    return facts.select("resp_id", F.explode(broken).alias("rule")).distinct()


def request_status(feed: DataFrame, dim: DataFrame, end_month: str) -> DataFrame:
    """Completeness per planned page-1 request: ``never``, ``failed``, ``empty`` or ``items``.

    Fetches are summarised per request on the narrow projection first; the
    plan then meets that summary in one join keyed by ``(req_code, deal_ymd)``.
    """
    facts = response_facts(feed.where(F.col("page_no") == 1))
    keys = ["req_code", "deal_ymd"]
    summary = facts.groupBy(*keys).agg(
        F.count_distinct("resp_id").alias("n_fetches"),
        F.max(F.when(F.col("good"), F.struct("fetched_at", "resp_id", "n_items"))).alias("_latest"),
    )
    plan = plan_requests(dim, "", end_month).select(*keys)
    joined = plan.join(summary, keys, "left")
    state = (
        F.when(F.col("n_fetches").isNull(), F.lit("never"))
        .when(F.col("_latest").isNull(), F.lit("failed"))
        .when(F.col("_latest.n_items") > 0, F.lit("items"))
        .otherwise(F.lit("empty"))
    )
    return joined.select(
        *keys, F.coalesce(F.col("n_fetches"), F.lit(0)).cast("bigint").alias("n_fetches"), state.alias("state")
    )


def good_pages(feed: DataFrame) -> DataFrame:
    """Distinct ``(req_code, deal_ymd, page_no)`` with at least one good fetch."""
    return response_facts(feed).where("good").select(*PAGE_KEYS).distinct()


def plan_missing_requests(feed: DataFrame, dim: DataFrame, endpoint: str, end_month: str) -> DataFrame:
    """Planned page-1 requests with no good stored fetch yet; failed fetches are planned again."""
    planned = plan_requests(dim, endpoint, end_month)
    done = good_pages(feed.where(F.col("page_no") == 1))
    return planned.join(done, PAGE_KEYS, "left_anti").select(*REQUEST_COLUMNS)


def plan_next_pages(feed: DataFrame, endpoint: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Follow-up pages for months whose first page reported more rows than one page holds."""
    facts = response_facts(feed)
    first = (
        facts.where(F.col("good") & (F.col("page_no") == 1))
        .groupBy("req_code", "deal_ymd")
        .agg(F.max("total_count").alias("total_count"))
        .where(F.col("total_count").isNotNull())
    )
    wanted = next_page_requests(first, endpoint, page_size)
    done = facts.where("good").select(*PAGE_KEYS).distinct()
    return wanted.join(done, PAGE_KEYS, "left_anti").select(*REQUEST_COLUMNS)


def seed_gated_requests(feed: DataFrame, dim: DataFrame, endpoint: str, end_month: str) -> DataFrame:
    """Probe the first region at the first month; plan the whole grid only if the probe holds items.

    Whether it does is a table of one row or none, which the grid is joined to by a constant key.
    """
    probe = first_region(dim).select(F.col("code").alias("req_code"), F.lit(FIRST_MONTH).alias("deal_ymd"))
    hits = (
        response_facts(feed.where((F.col("deal_ymd") == FIRST_MONTH) & (F.col("page_no") == 1)))
        .where(F.col("ok_status") & (F.col("n_items") > 0))
        .join(probe, ["req_code", "deal_ymd"], "left_semi")
    )
    gate = hits.agg(F.count(F.lit(1)).alias("n")).where("n > 0").select(F.lit(FIRST_MONTH).alias("gate"))
    grid = plan_requests(dim, endpoint, end_month)
    grid = grid.join(F.broadcast(gate), F.lit(FIRST_MONTH) == F.col("gate"), "left_semi")
    alone = request_rows(probe, endpoint)
    return grid.union(alone.join(F.broadcast(gate), alone["deal_ymd"] == F.col("gate"), "left_anti"))
