"""Coverage laws and the CSV snapshot format."""

import glob
import os

from aptfeed.operators.coverage import scan_coverage_frame, update_coverage
from aptfeed.sources import csv_files

COV_ROWS = [
    (1, "S", "X", "20060103.0", "20100101", "True"),
    (2, "S", "X", "20060103.0", "20100101", "True"),
    (3, "S", None, None, None, "False"),
    (4, "T", " ", None, "20120101.0", "False"),
]


def stored(spark):
    return spark.createDataFrame(COV_ROWS, "code int, state string, district string, min_date string, max_date string, status string")


def trades(spark, rows):
    return spark.createDataFrame([(a, b, d) for a, b, d in rows], "address_1 string, address_2 string, trade_date string")


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_scan_coverage_forms(spark):
    got = as_set(scan_coverage_frame(stored(spark)))
    assert got[0] == (1, "S", "X", 20060103, 20100101, True)
    assert got[2] == (3, "S", "", None, None, False)
    assert got[3] == (4, "T", " ", None, 20120101, False)


def test_merge_widens_siblings_and_ignores_unknown_names(spark):
    cov = scan_coverage_frame(stored(spark))
    t = trades(spark, [("S", "X", "20050101"), ("S", "X", "20080101"), ("T", " ", "20130101"), ("Q", "Q", "20000101"),
                       ("S", "", "bad")])
    got = as_set(update_coverage(cov, t))
    assert got == [
        (1, "S", "X", 20050101, 20100101, True),
        (2, "S", "X", 20050101, 20100101, True),
        (3, "S", "", None, None, False),
        (4, "T", " ", 20130101, 20130101, True),
    ]


def test_fold_is_idempotent_and_order_free(spark):
    cov = scan_coverage_frame(stored(spark))
    a = trades(spark, [("S", "X", "20050101"), ("S", "", "20070101")])
    b = trades(spark, [("S", "X", "20200101"), ("T", " ", "20010101")])
    once = as_set(update_coverage(cov, a.unionByName(b)))
    ab = update_coverage(update_coverage(cov, a), b)
    ba = update_coverage(update_coverage(cov, b), a)
    assert as_set(ab) == once == as_set(ba)
    assert as_set(update_coverage(ab, a.unionByName(b))) == once


def test_coverage_csv_has_bom_and_round_trips(spark, scratch):
    cov = scan_coverage_frame(stored(spark))
    out = os.path.join(scratch, "cov.csv")
    csv_files.write_coverage(cov, out)
    part = glob.glob(os.path.join(out, "part-*"))[0]
    with open(part, encoding="utf-8") as fh:
        text = fh.read()
    assert text.startswith("\ufeffcode,state,district,min_date,max_date,status\n")
    assert "1,S,X,20060103,20100101,True" in text and ".0" not in text
    back = scan_coverage_frame(csv_files.scan_coverage_csv(spark, out))
    assert as_set(back) == as_set(cov)


def test_region_csv_round_trip_keeps_spaces(spark, scratch):
    dim = spark.createDataFrame([(1, "S", " "), (2, "S", ""), (3, " S ", "x y")], "code int, state string, district string")
    out = os.path.join(scratch, "dim.csv")
    csv_files.write_region_dim(dim, out)
    part = glob.glob(os.path.join(out, "part-*"))[0]
    with open(part, "rb") as fh:
        assert fh.read(3) != b"\xef\xbb\xbf"
    assert as_set(csv_files.scan_region_dim(spark, out)) == as_set(dim)


def test_code_master_tsv_in_korean_code_page(spark, scratch):
    path = os.path.join(scratch, "master.txt")
    # made up for the test: a code master file in the Korean Windows code page
    lines = ["법정동코드\t법정동명\t폐지여부", "1111000000\t서울특별시 똠동\t존재", "1111100000\t서울특별시 폐동\t폐지"]
    with open(path, "wb") as fh:
        fh.write("\n".join(lines).encode("cp949"))
    from aptfeed.operators.regions import build_region_dim

    df = csv_files.scan_code_master(spark, path)
    assert [r.legal_name for r in df.collect()][0] == "서울특별시 똠동"
    assert as_set(build_region_dim(df)) == [(11110, "서울특별시", "똠동")]
