"""Inputs that the stored tables don't hold. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from aptfeed.functions.dates import format_stamp, trade_date_int
from aptfeed.operators.xml_items import explode_items, with_document_checks
from aptfeed.plans.ingest import ingest_trades
from aptfeed.plans.trades import upsert_trades
from aptfeed.sources.csv_files import scan_region_dim, write_region_dim
from tests.feed_rows import body, feed, item, regions


def dim(spark):
    return regions(spark, [(11110, "A", "B")])


def sources(spark, xml: str) -> list[str]:
    rows = explode_items(feed(spark, [(1, 11110, "202001", 200, xml)])).orderBy("item_no").collect()
    assert [r.item_no for r in rows] == list(range(1, len(rows) + 1))
    return [r.item_xml for r in rows]


def test_items_in_comments_and_cdata(spark):
    xml = "<r><!-- <item>no</item> --><items><item><a><![CDATA[</item>]]></a></item><item/></items></r>"
    assert sources(spark, xml) == ["<item><a><![CDATA[</item>]]></a></item>", "<item/>"]


def test_nested_items_are_items_too(spark):
    inner = '<item x="a>b" />'
    outer = f"<item>/>{inner}<아파트>é</아파트></item >"
    assert sources(spark, f"<r><items>{outer}<item\n></item></items></r>") == [outer, inner, "<item\n></item>"]
    trades = ingest_trades(feed(spark, [(1, 11110, "202001", 200, f"<r>{item()[:-7]}{item(lot='8')}</item></r>")]), dim(spark), at="2024-01-01 00:00:00")[0]
    assert sorted(r.address_4 for r in trades.collect()) == ["7", "8"]


def test_nothing_follows_the_root(spark):
    good = body(item())
    bodies = [good, good + "<!-- end -->\n", good + good.partition("?>")[2], good + "text", "<r><!-- <items/> --></r>", "<r><items/></r>", "", None]
    checked = with_document_checks(feed(spark, [(i, 11110, "202001", 200, b) for i, b in enumerate(bodies)])).orderBy("resp_id").collect()
    assert [r.well_formed for r in checked] == [True, True, False, False, True, True, False, False]
    assert [r.has_items_element for r in checked] == [True, True, False, False, False, True, False, False]
    assert [r.n_items for r in checked] == [1, 1, 0, 0, 0, 0, 0, 0]


def test_total_count_with_line_breaks(spark):
    xml = "<r><body><items/><totalCount>\n12\n</totalCount></body></r>"
    assert with_document_checks(feed(spark, [(1, 11110, "202001", 200, xml)])).first().total_count == 12


def test_date_with_line_break_is_no_date(spark):
    df = spark.createDataFrame([("20200101\n",), ("20200101",)], "d string")
    assert [r[0] for r in df.select(trade_date_int("d")).collect()] == [None, 20200101]


def test_huge_region_code_is_unknown_not_malformed(spark):
    f = feed(spark, [(1, 11110, "202001", 200, body(item(region_code="9" * 21)))])
    assert ingest_trades(f, dim(spark), at="2024-01-01 00:00:00")[1].first().reject_reason == "unknown_region"


def test_stamp_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        at = F.timestamp_seconds(F.lit(int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp())))
        assert spark.range(1).select(format_stamp(at)).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_region_file_keeps_empty_names_and_line_breaks(spark, scratch):
    rows = [(1, "", "B"), (2, "A\nB", "")]
    write_region_dim(spark.createDataFrame(rows, "code int, state string, district string"), f"{scratch}/r")
    assert sorted(tuple(r) for r in scan_region_dim(spark, f"{scratch}/r").collect()) == rows


def test_upsert_replaces_refetched_pages_only(spark, scratch):
    old = feed(spark, [(1, 11110, "202001", 200, body(item(), item())), (2, 11110, "202002", 200, body(item()))])
    first = upsert_trades(old, dim(spark), f"{scratch}/a", at="2024-01-01 00:00:00")
    new = feed(spark, [(3, 11110, "202001", 200, body(item(), item(lot=None)))])
    second = upsert_trades(new, dim(spark), f"{scratch}/b", first, at="2024-01-02 00:00:00")
    third = upsert_trades(new, dim(spark), f"{scratch}/c", second, at="2024-01-02 00:00:00")
    assert sorted(r.resp_id for r in second.collect()) == [2, 3]
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, third.collect()))
    assert spark.read.parquet(f"{scratch}/b/rejects").count() == 1
