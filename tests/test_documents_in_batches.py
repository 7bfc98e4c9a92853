"""Python workers get few documents at a time, however large a task is."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aptfeed.plans import responses, trades
from tests.feed_rows import body, feed, item, regions


def largest_batch(spark) -> int:
    """Bytes of the largest batch that a Python worker gets from a task of 24 texts of 1 MB each."""

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    texts = spark.range(0, 24, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    return texts.mapInArrow(sizes, "n long").agg(F.max("n")).first()[0]


@pytest.fixture
def default_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


ONE = [(1, 11110, "200601", 200, body(item()))]


def test_request_status(spark, default_batches):
    responses.request_status(feed(spark, ONE), regions(spark, [(11110, "S", "D")]), "200601")
    assert largest_batch(spark) < 6 << 20


def test_items(spark, default_batches):
    trades.extract_item_fields(feed(spark, ONE))
    assert largest_batch(spark) < 6 << 20


def test_response_outcomes(spark, default_batches):
    responses.response_outcomes(feed(spark, ONE))
    assert largest_batch(spark) < 6 << 20
