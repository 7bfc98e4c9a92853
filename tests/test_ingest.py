"""Ingest rules on small made-up responses: checks, quarantine, copies, labelling."""

from pyspark.sql import functions as F

from aptfeed.plans.ingest import classified_items, ingest_trades, ingest_trades_by_request, run_ingest
from tests.feed_rows import body, feed, item, regions

T = "2027-01-01 00:00:00"


def dim(spark):
    return regions(spark, [(11110, "S", "X"), (11110, "S", "W"), (36110, "T", " "), (36110, "T", "Z")])


def test_quarantine_and_drop_response(spark):
    f = feed(spark, [(1, 11110, "202001", 200, body(item(), item(lot="8"), item(lot=None)))])
    trades, rejects = ingest_trades(f, dim(spark), at=T)
    assert trades.count() == 2
    assert [r.reject_reason for r in rejects.collect()] == ["missing_lot"]
    dropped, _ = ingest_trades(f, dim(spark), at=T, on_error="drop_response")
    assert dropped.count() == 0


def test_first_match_and_fields(spark):
    f = feed(spark, [(1, 36110, "202001", 200,
                      body(item(region_code=" 36110", apt_name=" A ", dong=" B ", lot="007")))])
    t = ingest_trades(f, dim(spark), at=T)[0].collect()
    assert len(t) == 1
    r = t[0]
    assert (r.apt_name, r.address_1, r.address_2, r.address_3, r.address_4) == (" A ", "T", " ", "B", "007")
    assert r.address == "T   B 007"
    assert (r.trade_date, r.trade_amount, r.insert_ymd) == ("20200105", "1000", T)


def test_first_match_prefers_smallest_name(spark):
    f = feed(spark, [(1, 11110, "202001", 200, body(item()))])
    r = ingest_trades(f, dim(spark), at=T)[0].first()
    assert r.address_2 == "W"


def test_reject_reasons_in_order(spark):
    items = [
        item(region_code="abc", dong=None),
        item(region_code="99999"),
        item(dong=None, lot=None),
        item(lot=None, d="32"),
        item(m="2", d="30", amount=None),
        item(amount=None),
        item(region_code=None),
    ]
    f = feed(spark, [(1, 11110, "202001", 200, body(*items))])
    _, rejects = ingest_trades(f, dim(spark), at=T)
    got = [r.reject_reason for r in rejects.orderBy("item_no").collect()]
    assert got == ["bad_region_code", "unknown_region", "missing_dong", "missing_lot", "bad_date",
                   "missing_amount", "bad_region_code"]


def test_whitespace_dong_kept_and_optional_fields_null(spark):
    f = feed(spark, [(1, 11110, "202001", 200,
                      body(item(dong="\t　", apt_name=None, built_year=None, floor_no="", area=None)))])
    r = ingest_trades(f, dim(spark), at=T)[0].first()
    assert r.address_3 == "" and r.apt_name is None and r.floor is None and r.age is None


def test_repeated_tag_first_wins_and_entities(spark):
    raw = item(apt_name="A &amp; B").replace("<층>3</층>", "<층>3</층><층>9</층>")
    f = feed(spark, [(1, 11110, "202001", 200, body(raw))])
    r = ingest_trades(f, dim(spark), at=T)[0].first()
    assert (r.floor, r.apt_name) == ("3", "A & B")


def test_copies_once_identical_items_twice(spark):
    b = body(item(), item())
    f = feed(spark, [(1, 11110, "202001", 200, b), (1, 11110, "202001", 200, b), (2, 11110, "202001", 200, b)])
    trades, _ = ingest_trades(f, dim(spark), at=T)
    assert trades.count() == 4


def test_empty_error_malformed_failed_give_nothing(spark, scratch):
    error_doc = '<?xml version="1.0"?><response><header><resultCode>99</resultCode></header></response>'
    cut = body(item(), item())[:-40]
    f = feed(spark, [(1, 11110, "202001", 200, body()), (2, 11110, "202002", 200, error_doc),
                     (3, 11110, "202003", 200, cut), (4, 11110, "202004", 503, None)])
    trades, rejects = ingest_trades(f, dim(spark), at=T)
    assert trades.count() == 0 and rejects.count() == 0
    outs = run_ingest(f, dim(spark), f"{scratch}/trades", f"{scratch}/q", at=T)
    assert [r.resp_id for r in spark.read.parquet(outs.malformed).collect()] == [3]


def test_valid_plus_rejects_equals_items(spark, small_folder):
    from aptfeed.sources import tables as tb

    f, d = tb.feed_responses(spark, small_folder), tb.region_codes(spark, small_folder)
    c = classified_items(f, d)
    trades, rejects = ingest_trades(f, d, at=T)
    assert trades.count() + rejects.count() == c.count()


def test_label_from_request_ignores_item_code(spark):
    f = feed(spark, [(1, 36110, "202001", 200, body(item(region_code=None), item(region_code="abc")))])
    rows = ingest_trades_by_request(f, dim(spark)).collect()
    assert [r.address_1 for r in rows] == ["T", "T"] and "insert_ymd" not in rows[0].asDict()


def test_lookup_is_broadcast_and_items_are_read_in_batches(spark):
    f = feed(spark, [(1, 11110, "202001", 200, body(item()))])
    trades, _ = ingest_trades(f, dim(spark), at=T)
    trades.collect()  # the size of the lookup side is known once it has run
    plan = trades._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_each_document_and_item_is_parsed_once(spark):
    from aptfeed.plans.ingest import run_trades

    f = feed(spark, [(1, 11110, "202001", 200, body(item(), item(lot=None)))])
    plan = run_trades(f, dim(spark)).where("trade_date IS NOT NULL")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
