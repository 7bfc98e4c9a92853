"""Trade store (Parquet and JDBC), streaming restarts and the parallel fetch."""

import os
import uuid

from pyspark.sql import functions as F

from aptfeed.plans.ingest import ingest_trades, run_trades
from aptfeed.operators.coverage import scan_coverage_frame, update_coverage
from aptfeed.schemas import TRADE_COLUMNS
from aptfeed.sources import tables as tb
from aptfeed.sources.feed import fetch_responses
from aptfeed.sources.trade_store import JdbcTable, append_trades, month_bounds, range_predicates, read_trade_table
from aptfeed.streaming.jobs import latest_snapshot, read_response_stream, stream_coverage, stream_ingest
from tests.feed_rows import body, feed, item, regions

T = "2027-01-01 00:00:00"


def rows(df, cols=None):
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_parquet_append_keeps_duplicates(spark, scratch, small_folder):
    target = os.path.join(scratch, "trades")
    base = read_trade_table(spark, tb.table_path(small_folder, "apt_trades"))
    append_trades(base, target)
    append_trades(base.limit(3), target)
    append_trades(base.limit(3), target)
    back = read_trade_table(spark, target)
    assert back.columns == TRADE_COLUMNS and back.count() == base.count() + 6


def test_jdbc_round_trip_with_disjoint_ranges(spark, small_folder):
    # an in-memory Derby database, private to this JVM
    store = JdbcTable(f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true", "APT_TRADES",
                      {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                      write_options={"createTableColumnTypes": "trade_date VARCHAR(16)"})
    base = read_trade_table(spark, tb.table_path(small_folder, "apt_trades"))
    append_trades(base, store)
    back = read_trade_table(spark, store)
    assert back.rdd.getNumPartitions() == len(range_predicates("trade_date", [str(y) for y in range(2006, 2031)]))
    assert rows(back) == rows(base)


def test_range_predicates_cover_everything():
    preds = range_predicates("d", ["2007", "2008"])
    assert preds == ["d < '2007'", "d >= '2007' AND d < '2008'", "d >= '2008'", "d IS NULL"]
    assert month_bounds(2007, 2008)[11:13] == ["200712", "200801"]


def _split_feed(spark, small_folder, folder, parts=4):
    f = tb.feed_responses(spark, small_folder)
    f.repartition(parts).write.parquet(folder)
    return f


def test_stream_ingest_restart_equals_batch(spark, scratch, small_folder):
    src = os.path.join(scratch, "feed")
    f = _split_feed(spark, small_folder, src)
    d = tb.region_codes(spark, small_folder)
    target, rej, ckpt = (os.path.join(scratch, n) for n in ("trades", "rejects", "ckpt"))
    # first run is stopped after its first micro-batch, then the job is restarted twice
    stream = read_response_stream(spark, src, max_files_per_trigger=1)
    started = stream_ingest(stream, d, target, rej, ckpt, trigger={"processingTime": "0 seconds"})
    for q in started:
        while q.lastProgress is None:
            q.awaitTermination(0.2)
        q.stop()
    for _ in range(2):
        stream = read_response_stream(spark, src, max_files_per_trigger=1)
        for q in stream_ingest(stream, d, target, rej, ckpt, trigger={"availableNow": True}):
            q.awaitTermination()
    got = spark.read.parquet(target)
    batch, rejects = ingest_trades(f, d, at=T)
    cols = TRADE_COLUMNS[:-1]
    assert rows(got, cols) == rows(batch, cols)
    assert got.groupBy("insert_ymd").count().count() >= 1
    assert spark.read.parquet(rej).count() == rejects.count()


def test_stream_coverage_matches_batch_fold(spark, scratch, small_folder):
    src = os.path.join(scratch, "feed")
    f = _split_feed(spark, small_folder, src)
    d = tb.region_codes(spark, small_folder)
    stored = tb.coverage_status(spark, small_folder)
    table, ckpt = os.path.join(scratch, "snap"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        q = stream_coverage(read_response_stream(spark, src, max_files_per_trigger=1), d, stored, table, ckpt,
                            trigger={"availableNow": True})
        q.awaitTermination()
    assert spark.read.parquet(table).select("batch_id").distinct().count() == 4
    expected = update_coverage(scan_coverage_frame(stored), run_trades(f, d))
    assert rows(latest_snapshot(spark, table, None)) == rows(expected)


class FakeTransport:
    """Answers from a fixed table; robots forbid one path. Made up for the test."""

    def robots_txt(self, root):
        return "User-agent: *\nDisallow: /blocked\n"

    def get(self, request):
        if request["req_code"] == 2:
            return 503, None, "HTTP 503"
        return 200, body(item()), None


def test_fetch_honours_robots_and_keeps_context(spark):
    req = spark.createDataFrame(
        [(1, "202001", 1, 999, "http://feed.test/ok?x"), (2, "202001", 1, 999, "http://feed.test/ok?y"),
         (3, "202001", 1, 999, "http://feed.test/blocked?z")],
        "req_code int, deal_ymd string, page_no int, page_size int, url string")
    got = {r.req_code: r for r in fetch_responses(req, transport=FakeTransport(), parallelism=2).collect()}
    assert got[1].http_status == 200 and "<item>" in got[1].body
    assert got[2].http_status == 503 and got[2].body is None
    assert got[3].http_status is None and "robots" in got[3].error
    assert len({r.resp_id for r in got.values()}) == 3


def test_stream_reads_one_file_and_a_folder_alike(spark, small_folder, scratch):
    from aptfeed.plans import catalog
    from aptfeed.sources.tables import TABLE_NAMES, read_table

    for name in TABLE_NAMES:
        read_table(spark, small_folder, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    one, many = (rows(catalog.q_stream_coverage(spark, folder)) for folder in (small_folder, scratch))
    assert one == many == rows(catalog.q_collect_trades_run(spark, small_folder))


def test_half_written_snapshot_is_ignored(spark, scratch):
    cols = "1 AS code, 'A' AS state, 'B' AS district, {} AS min_date, 20200201 AS max_date, true AS status"
    for batch, first in ((0, 20200101), (1, 20190101)):
        spark.sql("SELECT " + cols.format(first)).write.parquet(f"{scratch}/s/batch_id={batch}/run=a")
    spark.sql("SELECT " + cols.format(20210101)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch}/s/batch_id=2/run=a"
    )
    assert latest_snapshot(spark, f"{scratch}/s", None).first().min_date == 20190101
    assert latest_snapshot(spark, f"{scratch}/s", None, before=1).first().min_date == 20200101
    assert latest_snapshot(spark, f"{scratch}/none", None) is None
