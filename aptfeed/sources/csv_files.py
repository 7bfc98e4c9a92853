"""CSV sources and sinks: the code master file, the region dimension, coverage snapshots.

Region and coverage files are written exactly: no whitespace trimming, an
empty district as an empty field, dates as plain integers, and for coverage a
byte order mark before the header. Both tables are bounded by the number of
regions, so they are written as one file each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptfeed.schemas import CODE_MASTER_SCHEMA, COVERAGE_SCHEMA, REGION_SCHEMA

BOM = "\ufeff"

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}
_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
}


def scan_code_master(spark: SparkSession, path: str, encoding: str = "MS949") -> DataFrame:
    """Read a headed, tab-separated code master file in a Korean code page.

    ``MS949`` decodes every Hangul syllable; Java's ``cp949``/``EUC-KR``
    silently corrupt some. Spark only accepts such charsets with
    ``spark.sql.legacy.javaCharsets`` on, which the caller's session must set.
    """
    return (
        spark.read.schema(CODE_MASTER_SCHEMA)
        .options(**_READ_OPTIONS)
        .option("sep", "\t")
        .option("encoding", encoding)
        .csv(path)
    )


def write_region_dim(dim: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the dimension as one headed UTF-8 CSV file, no BOM."""
    (
        dim.select("code", "state", F.coalesce(F.col("district"), F.lit("")).alias("district"))
        .repartition(1)
        .write.mode("overwrite")
        .options(**_WRITE_OPTIONS)
        .csv(path)
    )


def scan_region_dim(spark: SparkSession, path: str) -> DataFrame:
    """Read a region CSV (optional BOM); an empty district reads as ``''``, one space stays."""
    df = spark.read.schema(REGION_SCHEMA).options(**_READ_OPTIONS, multiLine="true").csv(path)
    return df.select("code", F.coalesce(F.col("state"), F.lit("")).alias("state"), F.coalesce(F.col("district"), F.lit("")).alias("district"))


def write_coverage(coverage: DataFrame, path: str) -> None:
    """Write a coverage snapshot as one headed UTF-8 CSV starting with a byte order mark.

    Dates are eight digits or an empty field, status is ``True``/``False``.
    The BOM rides on the first column name, so it is written once, before the
    header. ``path`` must be a new location: a snapshot is never written over
    the one it was computed from.
    """
    status = F.when(F.col("status"), F.lit("True")).when(~F.col("status"), F.lit("False"))
    out = coverage.select(
        F.col("code").cast("int").alias(BOM + "code"),
        "state",
        F.coalesce(F.col("district"), F.lit("")).alias("district"),
        F.col("min_date").cast("int").alias("min_date"),
        F.col("max_date").cast("int").alias("max_date"),
        status.alias("status"),
    )
    out.repartition(1).write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


def scan_coverage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a coverage CSV written by ``write_coverage`` or by earlier runs.

    Fields are read as text and typed by ``scan_coverage_frame``, so both
    ``20060103`` and ``20060103.0`` become 20060103.
    """
    from pyspark.sql import types as T

    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in COVERAGE_SCHEMA.fields])
    return spark.read.schema(text_schema).options(**_READ_OPTIONS, multiLine="true").csv(path)
