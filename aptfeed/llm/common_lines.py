"""Remove lines that many sites share, such as notices, licences and menus.

A line's sites are counted with HyperLogLog sketches, which merge across tasks, so
a line that is everywhere costs no more than any other. Where a sketch comes too near the
threshold to tell, the line's sites are counted exactly.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aptfeed.llm.storage import stored

LOG_REGISTERS = 8
DOUBT = 0.2  # three standard errors of a sketch with 2^8 registers


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def common_lines(docs: DataFrame, min_sites: int, text: str = "text", site: str = "source") -> DataFrame:
    """``line``, the 64-bit hash of each trimmed line that at least ``min_sites`` sites hold."""
    lines = docs.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.explode(_lines(F.col(text))).alias("line"))
    lines = lines.select("site", F.trim("line").alias("line")).where("line <> ''").select("site", F.xxhash64("line").alias("line"))
    # A line that one site holds, as most do, needs no sketch.
    spread = lines.groupBy("line").agg(F.min(F.xxhash64("site")).alias("a"), F.max(F.xxhash64("site")).alias("b"), F.count("*").alias("n"))
    spread = stored(spread.where(f"a < b and n >= {min_sites}").select("line"), "lines")
    sketched = lines.join(spread, "line").groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS))).alias("sites")
    )
    sketched = stored(sketched.where(F.col("sites") >= min_sites * (1 - DOUBT) - 1), "lines")
    sure = F.col("sites") > min_sites * (1 + DOUBT) + 1
    counted = lines.join(sketched.where(~sure).select("line"), "line").distinct().groupBy("line").count()
    return sketched.where(sure).select("line").union(counted.where(F.col("count") >= min_sites).select("line"))


def without_common_lines(
    docs: DataFrame, min_sites: int = 5, key: str = "doc_id", text: str = "text", site: str = "source"
) -> DataFrame:
    """``docs`` without lines that at least ``min_sites`` sites hold, and with ``n_lines`` and ``n_removed``.

    Lines are compared without surrounding spaces; blank lines stay. A null text has
    no lines and stays null; a null site counts as a site; repeated and null keys are allowed.
    """
    common = stored(common_lines(docs, min_sites, text, site), "lines")
    rows = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_digest"), F.posexplode(_lines(F.col(text))).alias("_at", "_line"))
    hits = (
        rows.select("_key", "_digest", "_at", F.xxhash64(F.trim("_line")).alias("line"))
        .join(common, "line")
        .groupBy("_key", "_digest")
        .agg(F.collect_set("_at").alias("_gone"))
    )
    # What is found grows with the documents, so it is never broadcast.
    of = docs[key].eqNullSafe(hits["_key"]) & (F.xxhash64(docs[text]) == hits["_digest"])
    gone = F.coalesce("_gone", F.array().cast("array<int>"))
    lines = _lines(F.col(text))
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_gone", i)), "\n")
    return docs.join(hits.hint("merge"), of, "left").select(
        *[F.when(F.col("_gone").isNull(), docs[c]).otherwise(kept).alias(c) if c == text else docs[c] for c in docs.columns],
        F.when(docs[text].isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_removed"),
    )
