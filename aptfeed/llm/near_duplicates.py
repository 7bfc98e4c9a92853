"""Group documents whose word shingles overlap, with HyperMinHash registers.

Documents with equal shingle sets are one from the start. Of the others, bands
of registers give buckets. In a small bucket every pair is a candidate; in a large
one, all members are paired with two of them: the one with most company in all its
buckets, which is the text that the others derive from, and one drawn. Pages of one
template meet only in large buckets, so the members of these are searched again by
their full sets: all pairs that share a rare shingle are candidates, and of the others
those that would join groups and have enough in common from their rarest shared shingle
on. Candidates pass a register estimate and are then confirmed on their full sets: first
the best partner of each document, then only pairs that would join groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aptfeed.llm.components import links_to_smallest
from aptfeed.llm.shingles import band_keys, chunks, estimated_jaccard, registers, shingle_sets
from aptfeed.llm.storage import release, stored

BAND_ROWS = 4
SMALL_BUCKET = 10
SLACK = 0.14  # a candidate may fall short by this in the estimate: four standard deviations

SKETCH = "id long, n_shingles long, set_sum long, set_mix long, registers binary, bands array<long>"


def sketches(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Per document the size and two checksums of its shingle set, its registers and its bands."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks(texts):
                sets = shingle_sets(texts[a:b], width)
                found = registers(sets)
                with np.errstate(over="ignore"):
                    sums = [(int(s.sum(dtype=np.uint64).view(np.int64)), int((s * s + (s >> np.uint64(9)) * s).sum(dtype=np.uint64).view(np.int64))) for s in sets]
                yield pd.DataFrame(
                    {
                        "id": batch["id"].iloc[a:b].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "set_sum": [s[0] for s in sums],
                        "set_mix": [s[1] for s in sums],
                        "registers": [r.tobytes() for r in found],
                        "bands": list(band_keys(found, BAND_ROWS)),
                    }
                )

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    return rows.mapInPandas(sketch, SKETCH)


def _candidates(sets: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Pairs from the buckets that pass ``_alike``, and the ids in large buckets."""
    rows = sets.select("id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    rows = stored(rows.join(shared, "bucket"), "buckets")
    company = rows.groupBy("id").agg(F.sum("size").alias("company"))
    hubs = (
        rows.where(F.col("size") > SMALL_BUCKET)
        .join(company, "id")
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "id")).alias("most"), F.max(F.struct(F.xxhash64("id", "bucket"), "id")).alias("drawn"))
        .select("bucket", F.explode(F.array("most.id", "drawn.id")).alias("other"))
    )
    small = rows.where(F.col("size") <= SMALL_BUCKET)
    pairs = small.select("bucket", "id").join(small.select("bucket", F.col("id").alias("other")), "bucket").where("id < other")
    pairs = pairs.union(rows.where(F.col("size") > SMALL_BUCKET).select("bucket", "id").join(hubs, "bucket").where("id <> other"))
    pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    near = _alike(pairs, sets, least)
    crowded = stored(rows.where(F.col("size") > SMALL_BUCKET).select("id").distinct(), "crowded")
    release(rows)
    return near, crowded


def _alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs ``a < b`` whose registers' similarity, ``alike``, is at least ``least``."""

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=float)
        one, two = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (a, b))
        return pd.Series(estimated_jaccard(one, two))

    of = sets.select("id", "registers")
    both = pairs.join(of.toDF("a", "of_a"), "a").join(of.toDF("b", "of_b"), "b")
    return stored(both.select("a", "b", alike("of_a", "of_b").alias("alike")).where(F.col("alike") >= least), "candidates")


def _common_shingles(shingles: DataFrame) -> DataFrame:
    """The shingles that several sets have, those in the same sets as one class.

    A row for each class (``size``, the number of its sets, and ``members``, a hash of them) and set, with
    ``weight``, the number of shingles in the class.
    """
    rows = shingles.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    # 48 bits of each hash, so that the sum doesn't overflow.
    members = F.sum(F.shiftright(F.xxhash64("id"), 16)).alias("members")
    classes = rows.groupBy("shingle").agg(F.count("*").alias("size"), members).where("size > 1")
    return stored(rows.join(classes, "shingle").groupBy("size", "members", "id", "n").agg(F.count("*").alias("weight")), "common")


def _rare_pairs(common: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` that share a shingle of at most ``SMALL_BUCKET`` sets and are near enough in size."""
    rare = common.where(F.col("size") <= SMALL_BUCKET)
    one, two = (rare.select("size", "members", F.col("id").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    near = f"a < b and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    return one.join(two, ["size", "members"]).where(near).select("a", "b").distinct()


def _pairs_across(common: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that may be near, though no shingle of theirs is in few sets.

    Each set's shingles are taken in one order, rarest first. What comes before the first shingle
    that two sets share is in one of them only. So a pair is near only if enough comes from there on,
    and only the first shingles of each set need comparing. In each class, the sets outside its
    largest group are compared with all, so a large group isn't compared with itself.
    """
    of = ["size", "members"]
    frequent = common.where(F.col("size") > SMALL_BUCKET)
    onward = F.sum("weight").over(Window.partitionBy("id").orderBy(*(F.col(c).desc() for c in of)))
    first = frequent.withColumn("onward", onward).where(f"100 * onward >= {percent} * n")
    rows = first.join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id")).drop("component_id", "weight")
    rows = stored(rows, "frequent")
    per_group = rows.groupBy(*of, "group").agg(F.count("*").alias("sets"), F.min("n").alias("least"))
    several = per_group.groupBy(*of).agg(F.max(F.struct("sets", "group"))["group"].alias("main"), F.min("least").alias("least"), F.count("*").alias("groups"))
    apart = rows.join(several.where("groups > 1"), of).where(f"{100 + percent} * onward >= {percent} * (n + least)")
    one = apart.where("group <> main").select(*of, *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "onward", "group")])
    two = apart.select(*of, "main", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "onward", "group")])
    once = "group_a <> group_b and (group_b = main or id_a < id_b)"
    both = one.join(two, of).where(f"{once} and {100 + percent} * least(onward_a, onward_b) >= {percent} * (n_a + n_b)")
    found = stored(both.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct(), "candidates")
    release(rows)
    return found


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets reach ``similarity``."""
    percent = round(similarity * 100)

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    both = pairs.select("a", "b").join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return both.where(linked("set_a", "set_b")).select("a", "b")


def _full_sets(docs: DataFrame, ids: DataFrame, key: str, text: str, width: int) -> DataFrame:
    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks(texts):
                yield pd.DataFrame({"id": batch["id"].iloc[a:b].to_numpy(), "shingles": [s.view(np.int64) for s in shingle_sets(texts[a:b], width)]})

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    # The ids grow with the documents, so they are never broadcast.
    rows = rows.join(ids.hint("merge"), "id", "left_semi")
    return rows.mapInPandas(full, "id long, shingles array<long>")


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, similarity: float = 0.75
) -> DataFrame:
    """For each document ``id``, ``n_shingles`` and ``component_id``, the smallest id it reaches by links.

    Documents are linked if the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``similarity``. Texts without words, null ones included,
    are linked with nothing. Rows with a null key are left out. Rows that share a
    key should not occur; each gives a row, and they are taken as one document.
    """
    found = stored(sketches(docs, key, text, width), "sketches")
    same = ["n_shingles", "set_sum", "set_mix"]
    first = found.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))
    first = stored(first, "sets")
    sets = stored(found.join(first.select(F.col("first").alias("id")), "id", "left_semi").select("id", "registers", "bands"), "sets")
    sketched, found = found, stored(found.select("id", *same), "sets")
    release(sketched)

    percent = round(similarity * 100)
    near, crowded = _candidates(sets, similarity - SLACK)
    ends = near.select(F.col("a").alias("id")).union(near.select("b")).union(crowded).distinct()
    shingles = stored(_full_sets(docs, ends, key, text, width), "shingles")
    common = _common_shingles(shingles.join(crowded.hint("merge"), "id", "left_semi"))
    more = _alike(_rare_pairs(common, percent).join(near, ["a", "b"], "left_anti"), sets, similarity - SLACK)
    pairs = near.union(more)
    release(sets, crowded)
    full = shingles.dropDuplicates(["id"])
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("alike", "b")).alias("b")).union(
        pairs.groupBy("b").agg(F.max_by("a", F.struct("alike", "a")).alias("a")).select("a", "b")
    )
    links = stored(_confirmed(best.distinct(), full, similarity), "links")
    groups = links_to_smallest(links)
    apart = (
        pairs.join(best, ["a", "b"], "left_anti")
        .join(groups.toDF("a", "group_a"), "a", "left")
        .join(groups.toDF("b", "group_b"), "b", "left")
        .where("coalesce(group_a, a) <> coalesce(group_b, b)")
    )
    groups = links_to_smallest(groups.union(_confirmed(apart, full, similarity)))
    release(near, more, links)
    left = _pairs_across(common, groups, percent)
    across = stored(_confirmed(left, full, similarity), "links")
    release(common, shingles, left)
    if not across.isEmpty():
        groups = links_to_smallest(groups.union(across))
    release(across)

    of_first = first.join(groups.toDF("first", "group"), "first", "left").select(*same, F.coalesce("group", "first").alias("group"))
    return found.select("id", *same).join(of_first, same, "left").select(
        "id", "n_shingles", F.coalesce("group", "id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", **how) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest key; rows with a null key stay."""
    dropped = near_duplicate_groups(docs, key, **how).where("id <> component_id").select(F.col("id").alias("_dropped"))
    return docs.join(dropped.hint("merge"), docs[key] == dropped["_dropped"], "left_anti")
