"""Collection runs that carry on from one another, with a made-up feed in place of the network."""

import pytest
from pyspark.sql import functions as F

from aptfeed.plans.crawl import crawl, stored_coverage, stored_responses, stored_trades
from aptfeed.sources.feed import fetch_responses
from tests.feed_rows import body, item, regions


class MadeUpFeed:
    """One trade a month; the given months fail."""

    def __init__(self, failing: tuple[str, ...] = ()):
        self.failing = failing

    def robots_txt(self, root: str) -> None:
        return None

    def get(self, request: dict):
        month = request["deal_ymd"]
        if month in self.failing:
            return 500, None, "HTTP 500"
        return 200, body(item(y=month[:4], m=str(int(month[4:])), d="5"), item(dong=None)), None


def test_runs_carry_on(spark, scratch):
    dim = regions(spark, [(11110, "S", "D")])
    empty = spark.createDataFrame([(11110, "S", "D", "20060201.0", None, "False")], "code int, state string, district string, min_date string, max_date string, status string")
    run = lambda end, *failing: crawl(dim, f"{scratch}/state", "http://feed.example/?", end, empty, lambda r: fetch_responses(r, MadeUpFeed(failing), 2)).collect()
    assert [tuple(r) for r in run("200603", "200601")] == [(11110, "S", "D", 20060201, 20060305, True)]
    assert [tuple(r) for r in run("200604")] == [(11110, "S", "D", 20060105, 20060405, True)]
    months = lambda df, c: sorted(r[0] for r in df.select(c).collect())
    assert months(stored_responses(spark, f"{scratch}/state"), "deal_ymd") == ["200601", "200601", "200602", "200603", "200604"]
    assert months(stored_trades(spark, f"{scratch}/state"), F.substring("trade_date", 1, 6)) == ["200601", "200602", "200603", "200604"]


def test_a_run_that_was_cut_off_is_finished_without_fetching_again(spark, scratch, monkeypatch):
    dim, state = regions(spark, [(11110, "S", "D")]), f"{scratch}/state"
    stored = spark.createDataFrame([(11110, "S", "D", None, None, "False")], "code int, state string, district string, min_date string, max_date string, status string")
    asked = []

    def fetch(requests):
        asked.extend(r.deal_ymd for r in requests.collect())
        return fetch_responses(requests, MadeUpFeed(), 1)

    def broken(*_):
        raise OSError("disk full")

    with monkeypatch.context() as m:
        m.setattr("aptfeed.plans.crawl.write_coverage", broken)
        with pytest.raises(OSError):
            crawl(dim, state, "http://feed.example/?", "200602", stored, fetch)
    assert stored_coverage(spark, state) is None and asked == ["200601", "200602"]
    assert [tuple(r)[3:] for r in crawl(dim, state, "http://feed.example/?", "200603", stored, fetch).collect()] == [(20060105, 20060305, True)]
    assert asked == ["200601", "200602", "200603"] and stored_trades(spark, state).count() == 3
