"""Column expressions on small hand-made rows, including odd ones."""

from pyspark.sql import functions as F

from aptfeed import functions as af
from aptfeed.operators.requests import months_through


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_name_tokens(spark):
    rows = [("A",), ("A B C",), ("A  B",), (None,)]
    assert one(spark, af.name_token("n", 1), rows, "n string") == ["", "B", "", None]
    assert one(spark, af.name_token("n", 0), rows, "n string") == ["A", "A", "A", None]


def test_code_prefix(spark):
    assert one(spark, af.code_prefix("c"), [(5013025021,), (123,)], "c bigint") == [50130, 123]


def test_strip_text_unicode(spark):
    rows = [("　 a b\t\n",), ("  ",), (None,), (" x ",)]
    assert one(spark, af.strip_text("s"), rows, "s string") == ["a b", "", None, "x"]


def test_clean_amount(spark):
    rows = [(" 1,082,500",), ("n/a",), ("    82,500",), (None,)]
    assert one(spark, af.clean_amount("s"), rows, "s string") == ["1082500", "n/a", "82500", None]


def test_trade_dates(spark):
    rows = [("2020", "1", "5"), ("2020", "2", "29"), ("2021", "2", "29"), ("2020", "1", "0"),
            ("2020", "1", "32"), (" 2020", "01 ", "05"), ("abc", "1", "1"), (None, "1", "1")]
    got = one(spark, af.compose_trade_date("y", "m", "d"), rows, "y string, m string, d string")
    assert got == ["20200105", "20200229", None, None, None, "20200105", None, None]


def test_trade_dates_of_odd_years(spark):
    rows = [(y, "+1", "\u3000005 ") for y in ("0002020", "+2020", "-2020", "0", "9999", "10000", "7", "20 20", "99999999999", "")]
    got = one(spark, af.compose_trade_date("y", "m", "d"), rows, "y string, m string, d string")
    assert got == ["20200105", "20200105", None, None, "99990105", None, "00070105", None, None, None]


def test_trade_date_reads_each_part_once():
    # A filter on the date repeats the whole expression, so one that names a part often is slow.
    expression = str(af.compose_trade_date("part_y", "part_m", "part_d"))
    assert [expression.count(p) for p in ("part_y", "part_m", "part_d")] == [1, 1, 1]


def test_compose_address_keeps_spaces(spark):
    rows = [("S", " ", "D", "7"), ("S", "X", "", "7"), ("S", "X", "D", None)]
    got = one(spark, af.compose_address("a", "b", "c", "d"), rows, "a string, b string, c string, d string")
    assert got == ["S   D 7", "S X  7", None]


def test_parse_int(spark):
    rows = [(" 19290",), ("192900",), ("abc",), ("",), ("1.0",), ("+5",), (None,)]
    assert one(spark, af.parse_int("s"), rows, "s string") == [19290, 192900, None, None, None, 5, None]


def test_stored_dates(spark):
    rows = [("20060103.0",), ("20060103",), ("",), (None,)]
    assert one(spark, af.stored_date_int("s"), rows, "s string") == [20060103, 20060103, None, None]


def test_merge_rules(spark):
    rows = [(None, None), (1, None), (None, 2), (3, 1)]
    schema = "a int, b int"
    assert one(spark, af.merge_min_date("a", "b"), rows, schema) == [None, 1, 2, 1]
    assert one(spark, af.merge_max_date("a", "b"), rows, schema) == [None, 1, 2, 3]
    assert one(spark, af.coverage_flag("a", "b"), rows, schema) == [False, False, False, True]


def test_month_series(spark):
    df = spark.range(1)
    assert len(df.select(months_through("202208").alias("m")).first()["m"]) == 200
    assert df.select(months_through("200512").alias("m")).first()["m"] == []


def test_request_url(spark):
    url = af.build_request_url("E?", F.lit(12110), F.lit("202001"))
    assert spark.range(1).select(url).first()[0] == "E?pageNo=1&numOfRows=999&LAWD_CD=12110&DEAL_YMD=202001"


def test_stamp_is_utc_whatever_the_session_zone(spark):
    import datetime as dt

    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 5, 1, 3, 4, 5, 999999, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(af.format_stamp(F.col("t"))).first()[0] == "2024-05-01 03:04:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
