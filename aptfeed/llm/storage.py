"""Intermediate tables in the shared work folder.

Steps that several later jobs read are written there once, so that a lost
executor costs a re-read and not a re-computation. Large ones are deleted as soon
as all that follows from them has been written.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from aptfeed.session import new_run_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # the tables of this run


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand Python workers at most ``rows`` rows at a time, so that long texts fit in memory."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Do the same for the rest of the session, for functions over whole texts whose result the caller writes."""
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))


def stored(df: DataFrame, label: str, batch_rows: int = 1000) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    with small_batches(spark, batch_rows):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, when nothing is left that reads them."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column, in any case of letters."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
