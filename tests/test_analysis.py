"""The analyses against their reference SQL, their laws, and a plain least-squares fit. All small tables are made up."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from aptfeed.analysis import complexes, estimates, feed_history, legal_names, prices, queries, revisions
from aptfeed.analysis.medians import exact_medians
from aptfeed.analysis.price_index import quality_adjusted_index
from aptfeed.analysis.typed_trades import TYPED_TRADES_SQL, typed_trades, unusable_trades
from aptfeed.schemas import TRADE_COLUMNS
from aptfeed.sources import tables as tb
from tests.compare import duckdb_rows
from tests.feed_rows import body, feed, item, regions

SQL = {"typed_trades": TYPED_TRADES_SQL} | {
    name[:-4].lower(): sql for module in (feed_history, legal_names, prices, revisions) for name, sql in vars(module).items() if name.endswith("_SQL") and not name.startswith("TYPED_TRADES")
}
TYPED = "address_1 string, address_2 string, trade_date date, area double, built_year int, floor int, price bigint"


def rounded(rows) -> list[tuple]:
    return sorted((tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in r) for r in rows), key=str)


@pytest.mark.parametrize("name", sorted(SQL))
def test_equals_reference_sql(spark, small_folder, name):
    found = getattr(queries, name)(spark, small_folder)
    columns, rows = duckdb_rows(small_folder, SQL[name])
    assert found.columns == columns
    got = found.collect()
    assert rounded(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in got) == rounded(
        tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows
    )


def trade(load: str, **other) -> tuple:
    row = dict(zip(TRADE_COLUMNS, ["A", "S", "D", "N", "1", "S D N 1", "1999", "3", "84.5", "20200105", "1000", load], strict=True)) | other
    return tuple(row.values())


def test_copies_count_as_in_the_fullest_load(spark):
    rows = [trade("1")] * 2 + [trade("2")] * 3 + [trade("0"), trade("5", apt_name=None), trade("6", apt_name=None)]
    rows += [trade("1", trade_date="20200230"), trade("1", trade_date="00000101"), trade("1", trade_amount="n/a"), trade("1", trade_amount="1" * 19)]
    rows += [trade("3", address_1=None, address_4="2", trade_date="00010101")] * 2 + [trade("4", address_1=None, address_4="2", trade_date="00010101")]
    rows += [trade("1", apt_name="B", age="　 1,999", floor=" -2\t", available_space="84.", trade_amount=" 0012 ")]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRADE_COLUMNS))
    got = [(r.apt_name, r.first_loaded, r.built_year, r.floor, r.area, r.price) for r in typed_trades(table).collect()]
    assert sorted(got, key=str) == sorted([("A", "0", 1999, 3, 84.5, 1000)] * 3 + [(None, "5", 1999, 3, 84.5, 1000), *[("A", "3", 1999, 3, 84.5, 1000)] * 2, ("B", "1", None, -2, None, 12)], key=str)
    assert sorted(r.reason for r in unusable_trades(table).collect()) == ["bad_date"] * 2 + ["bad_price"] * 2


def shuffles(df) -> int:
    """How many shuffles the plan of ``df`` writes."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_trades_are_typed_in_one_shuffle(spark, small_folder):
    assert shuffles(typed_trades(tb.apt_trades(spark, small_folder))) == 1


def test_records_shuffle_the_trades_once(spark, small_folder):
    records = prices.record_price_trades(typed_trades(tb.apt_trades(spark, small_folder)))
    records.collect()
    assert "ReusedExchange" in records._jdf.queryExecution().executedPlan().toString()


COMPLEX_TRADES = "apt_name string, address_1 string, address_2 string, address_3 string, trade_date date, area double, floor int, price bigint"


def test_records_of_complexes_with_odd_rows(spark):
    def sold(day: int, price: int | None, area: float | None = 1.0, name: str | None = "A", dong: str | None = None) -> tuple:
        return name, "S", None, dong, dt.date(2020, 1, day), area, None, price

    rows = [sold(1, 5), sold(1, 9), sold(2, None), sold(2, 9), sold(3, 10), sold(3, 12), sold(3, 12), sold(4, 11), sold(5, 99, None), sold(5, 99, 0.0), sold(6, 26, 2.0)]
    rows += [sold(1, None, dong="N"), sold(2, 1, dong="N"), sold(3, 2, dong="N"), sold(1, 1, name=None), sold(2, 2, name=None)]
    found = prices.record_price_trades(spark.createDataFrame(rows, COMPLEX_TRADES)).collect()
    got = sorted((r.address_3 or "", r.trade_date.day, r.unit_price, r.previous_record) for r in found)
    assert got == [("", 3, 10.0, 9.0), ("", 3, 12.0, 9.0), ("", 3, 12.0, 9.0), ("", 6, 13.0, 12.0), ("N", 3, 2.0, 1.0)]


def test_gaps_shuffle_trades_twice_and_without_their_unit_prices(spark, small_folder):
    gaps = prices.recent_price_gaps(typed_trades(tb.apt_trades(spark, small_folder)))
    assert shuffles(gaps) == 2
    shuffled = gaps._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning", 1)[1]
    assert "unit_price" not in shuffled and "_day" not in shuffled


def test_gaps_of_complexes_with_odd_rows(spark):
    def sold(day: dt.date, price: int | None, area: float | None = 1.0, name: str | None = "A", dong: str | None = None) -> tuple:
        return name, "S", None, dong, day, area, None, price

    first, year_later, too_late = dt.date(2020, 3, 1), dt.date(2021, 3, 1), dt.date(2022, 3, 2)
    rows = [sold(first, 4), sold(first, 4), sold(first, 10), sold(first, 7, None), sold(first, 7, 0.0), sold(year_later, 8), sold(year_later, 8), sold(too_late, 9)]
    rows += [sold(first, 0, dong="N"), sold(year_later, 3, dong="N"), sold(first, 1, name=None), sold(year_later, 1, name=None)]
    found = prices.recent_price_gaps(spark.createDataFrame(rows, COMPLEX_TRADES)).collect()
    got = sorted((r.address_3 or "", r.trade_date, r.unit_price, r.n_recent, r.typical_price, r.price_ratio) for r in found)
    assert got == [("", year_later, 8.0, 3, 4.0, 2.0)] * 2 + [("N", year_later, 3.0, 1, 0.0, None)]


def test_medians_of_large_and_small_groups(spark):
    rng = np.random.default_rng(1)
    groups = {None: [0.0, 0.0, 5.0], "one": [2.5], "even": [0.0, 1e300], "many": np.round(rng.lognormal(5, 2, 3000), 1).tolist(), "same": [7.0] * 50}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double")
    got = {r.k: (r.n, r.median) for r in exact_medians(rows, ["k"], "v").collect()}
    assert got == {k: (len(v), float(np.median(v))) for k, v in groups.items()}


def plain_index(rows) -> dict:
    """The same fit with one column for each region and month; None where another answer fits as well."""
    months = sorted({r[2].strftime("%Y%m") for r in rows})
    regions = sorted({r[:2] for r in rows}, key=str)
    x = np.zeros((len(rows), len(months) + len(regions) + 3))
    for i, r in enumerate(rows):
        x[i, months.index(r[2].strftime("%Y%m"))] = x[i, len(months) + regions.index(r[:2])] = 1
        x[i, -3:] = math.log(r[3]) - 4, (r[4] - 2000) / 10, r[5] / 10
    y = np.log([r[6] for r in rows])
    fit = np.linalg.lstsq(x, y, rcond=1e-10)[0]
    _, size, vectors = np.linalg.svd(x)
    free = vectors[np.append(size, np.zeros(len(vectors) - len(size))) < 1e-9 * size[0]]
    return {m: None if np.abs(free[:, i] - free[:, 0]).max(initial=0) > 1e-8 else 100 * math.exp(fit[i] - fit[0]) for i, m in enumerate(months)}


def sale(rng, region: str, month: int, **other) -> tuple:
    row = {"s": "S", "d": region, "day": dt.date(2020, month, int(rng.integers(1, 28))), "area": float(rng.choice([59.9, 84.5, 120.0])), "built": int(rng.integers(1980, 2020)), "floor": int(rng.integers(-1, 30)), "price": int(rng.integers(10_000, 90_000))}
    return tuple((row | other).values())


def index_rows(case: str) -> list[tuple]:
    rng = np.random.default_rng(len(case))
    rows = [sale(rng, region, m) for region, months in {"A": (1, 2, 3), "B": (3, 4), "C": (7, 8), "D": (11,)}.items() for m in months for _ in range(6)]
    if case == "one size a month":  # size can't be told from the month
        return [(*r[:3], 50.0 + r[2].month, *r[4:]) for r in rows]
    if case == "one size":
        return [(*r[:3], 84.5, *r[4:]) for r in rows]
    return rows[:1] if case == "one sale" else rows


@pytest.mark.parametrize("case", ["months apart", "one size a month", "one size", "one sale"])
def test_index_equals_a_plain_fit(spark, scratch, case):
    rows = index_rows(case)
    unused = [("S", "A", dt.date(2020, 5, 1), 0.0, 1999, 1, 5), ("S", "A", dt.date(2020, 6, 1), 50.0, None, 1, 5)]
    found = {r.month: r.price_index for r in quality_adjusted_index(spark.createDataFrame(rows + unused, TYPED), f"{scratch}/a").collect()}
    want = plain_index(rows)
    assert {m for m, v in found.items() if v is None} == {m for m, v in want.items() if v is None}
    assert all(v is None or math.isclose(v, want[m], rel_tol=1e-7) for m, v in found.items())
    dearer = [(*r[:3], r[3] * 3, *r[4:6], r[6] * 7) for r in rows]
    again = {r.month: r.price_index for r in quality_adjusted_index(spark.createDataFrame(dearer, TYPED), f"{scratch}/b").collect()}
    assert all(v is None or math.isclose(v, again[m], rel_tol=1e-7) for m, v in found.items())


def test_analyses_of_no_trades(spark, scratch, small_folder):
    none = tb.apt_trades(spark, small_folder).limit(0)
    typed = typed_trades(none)
    assert quality_adjusted_index(typed, f"{scratch}/i").count() == prices.price_trends(typed).count() == prices.record_price_trades(typed).count() == 0
    assert legal_names.match_legal_codes(none, tb.legal_codes(spark, small_folder)).count() == 0


def test_names_migrate_once(spark, small_folder):
    tables = tb.region_codes(spark, small_folder), tb.legal_codes(spark, small_folder)
    stored = tb.apt_trades(spark, small_folder)
    once = legal_names.migrate_region_names(stored, *tables)
    assert stored.exceptAll(once).count() > 0
    assert once.exceptAll(legal_names.migrate_region_names(once, *tables)).count() == 0


def test_coverage_versions_adjoin_and_widen(spark, small_folder):
    rows = queries.coverage_history(spark, small_folder).collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r.code, r.state, r.district, r.valid_from is not None, r.valid_from or 0)):
        before = last.get(r[:3])
        if before is None:
            assert r.valid_from is None
        else:
            assert r.valid_from == before.valid_to and (before.min_date is None or (r.min_date <= before.min_date and r.max_date >= before.max_date))
        last[r[:3]] = r
    assert all(r.valid_to is None for r in last.values())


def test_coverage_history_is_left_with_no_documents_to_parse(spark, small_folder, capsys):
    queries.coverage_history(spark, small_folder).explain()
    assert "MapInArrow" not in capsys.readouterr().out


def test_cancelled_records_and_their_followers(spark):
    def deal(day: int, amount: int, cancelled: str = "") -> str:
        return item(d=str(day), amount=str(amount), area="1").replace("</item>", f"{cancelled}</item>")

    gone = "<해제여부> O </해제여부>"
    items = [deal(1, 10, gone), deal(2, 10), deal(3, 30, gone), deal(3, 25, gone), deal(3, 20), deal(4, 30), deal(5, 11), deal(6, 29, gone), deal(7, 12), deal(7, 12)]
    found = revisions.cancelled_record_trades(feed(spark, [(1, 11110, "202001", 200, body(*items))]), regions(spark, [(11110, "S", "D")]))
    # The first has no record before it, the last stays under that of the fourth day.
    assert sorted((r.item_no, r.unit_price, r.previous_record, r.n_followers) for r in found.collect()) == [(3, 30.0, 10.0, 4), (4, 25.0, 10.0, 4)]


def test_revisions_lead_from_the_first_fetch_to_the_latest(spark):
    pages = [body(item(), item(), item(d="6")), body(item(), item(d="7")), body()]
    table = feed(spark, [(i, 11110, "202001", 200, p) for i, p in enumerate([*pages, "<response>"])] + [(9, 11110, "202002", 200, pages[0])])
    found = sorted((r.resp_id, r.d, r.n_before, r.n_after) for r in revisions.feed_revisions(table.union(table)).collect())
    assert found == [(1, "5", 2, 1), (1, "6", 1, 0), (1, "7", 0, 1), (2, "5", 1, 0), (2, "7", 1, 0)]


def test_estimates_are_as_good_as_plain_medians_and_blind_to_later_prices(spark):
    rng, rows = np.random.default_rng(2), []
    for i in range(6000):
        region, area = int(rng.integers(8)), float(rng.choice([40.0, 60.0, 85.0, 130.0]))
        price = int(1000 * (1 + region) * area**0.6 * np.exp(rng.normal(0, 0.2)))
        rows.append((f"r{region}" if region else None, "d", dt.date(2022, 1, 1) + dt.timedelta(days=int(rng.integers(1000))), area, None, None, price))
    rows.append(("new", "d", dt.date(2024, 2, 1), 60.0, None, None, 5))
    typed = spark.createDataFrame(rows, TYPED).selectExpr("*", "'A' AS apt_name", "'N' AS address_3")
    since = dt.date(2024, 1, 1)
    got = estimates.estimate_prices(typed, since)
    error = got.where("address_1 IS NULL OR address_1 <> 'new'").selectExpr("percentile(abs(ln(estimate / price)), 0.5)").first()[0]
    assert error < 0.15 and got.where("estimate IS NULL OR estimate <= 0").count() == 0
    changed = typed.selectExpr("* EXCEPT (price)", "IF(trade_date < '2024-01-01', price, 1L) AS price")
    assert sorted(r.estimate for r in got.collect()) == sorted(r.estimate for r in estimates.estimate_prices(changed, since).collect())
    assert {r.estimate for r in estimates.estimate_prices(typed.where("trade_date >= '2024-01-01'"), since).collect()} == {None}


def plain_complexes(listings: list[tuple]) -> dict[tuple, tuple]:
    """The first listing of each one's complex, found by merging groups one link at a time."""
    group = {x: x for x in listings}
    order = lambda x: tuple((v is not None, v or "") for v in x)

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    known = {}
    for x in listings:
        *place, lot, name = x
        if "".join((place[2] or "").split()):
            bare = "".join(c.lower() if c.isascii() else c for c in "".join((name or "").split()))
            for key in [("lot", *place, lot)] * bool("".join((lot or "").split())) + [("name", *place, bare)] * bool(bare):
                low, high = sorted((top(x), top(known.setdefault(key, x))), key=order)
                group[high] = low
    return {x: top(x)[3:] for x in listings}


def test_complexes(spark, scratch, small_folder):
    chain = [("S", "D", "N", str(i // 2), f"N {(i + 1) // 2}") for i in range(60)]
    odd = [("S", "D", "N", " ", "n59"), ("S", "D", "N", None, None), ("S", "D", "N", "", "Ｎ x"), ("S", "D", "N", "7x", None), ("S", "D", "N", "7x", "q"), ("S", "D", " ", "7x", "q"), ("S", "D", " ", "7x", "r"), ("S", "D", "N", "x", "n 3")]
    made = spark.createDataFrame(chain + odd + odd, "address_1 string, address_2 string, address_3 string, address_4 string, apt_name string")
    for number, table in enumerate((made, tb.apt_trades(spark, small_folder))):
        got = complexes.apartment_complexes(table, f"{scratch}/{number}").collect()
        assert {tuple(r)[:5]: tuple(r)[6:] for r in got} == plain_complexes([tuple(r)[:5] for r in got])
        assert sum(r.n_trades for r in got) == table.count()


def test_complexes_move_listings_equally_often_however_long_their_chains(spark, scratch):
    for length in (2, 300):
        shuffled = random.Random(5).sample(range(length), length)  # so that neighbours in the chain aren't so by their lots
        chain = [("S", "D", "N", f"{shuffled[i]}", f"N {shuffled[j]}") for i in range(length) for j in (i, (i + 1) % length)]
        made = spark.createDataFrame(chain, "address_1 string, address_2 string, address_3 string, address_4 string, apt_name string")
        got = complexes.apartment_complexes(made, f"{scratch}/{length}").collect()
        assert {(r.complex_lot, r.complex_name) for r in got} == {min(x[3:] for x in chain)}
        assert sorted(os.listdir(f"{scratch}/{length}")) == ["listings", "names"]
