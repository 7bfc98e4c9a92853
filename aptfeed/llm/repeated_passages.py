"""Remove passages that occur more than once, within a text or across texts.

A byte goes if it lies in any string of ``LENGTH`` bytes that also starts elsewhere.
Prefix sums of a polynomial give the hash of any stretch of text at once, so texts are
compared without their bytes.

Every string of that length has an anchor: the run of ``GRAM`` bytes in it with the
least hash. Equal strings have equal anchors at equal places, so only strings round
anchors that recur need comparing. These are halved in on as in a binary search: if all
that the strings of a range share occurs once, none of them recurs; if all that they
cover recurs, each does; else the range is divided. Spark sorts and counts the hashes, and
a hash that many texts have is summed up before it is sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.llm.mph import mix64
from aptfeed.llm.shingles import chunks
from aptfeed.llm.storage import bound_batches, release, stored

LENGTH = 400
GRAM = 128
PART = 24  # strings of a range at the second step

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_BYTES = np.random.default_rng(5).integers(1, 2**63, (2, 256)).astype(np.uint64)


class Hashes:
    """Hashes of stretches of joined texts, from two polynomials with different bases."""

    _powers: list[np.ndarray] = [np.ones((4, 1), np.uint64)]

    def __init__(self, data: np.ndarray):
        if self._powers[0].shape[1] < len(data) + 1:
            steps = np.empty((4, 2 * len(data) + 2), np.uint64)
            for row, base in enumerate((*_BASES, *(pow(b, -1, 2**64) for b in _BASES))):
                steps[row] = base
            steps[:, 0] = 1
            self._powers[0] = np.multiply.accumulate(steps, axis=1)
        self._sums = [
            np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[k][data] * self._powers[0][k, : len(data)], dtype=np.uint64)))
            for k in range(2)
        ]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each stretch ``start:end``."""
        one, two = ((s[end] - s[start]) * self._powers[0][k + 2][start] for k, s in enumerate(self._sums))
        return mix64(one, 1) ^ mix64(two, 2)

    def grams(self) -> np.ndarray:
        """The hash of each run of ``GRAM`` bytes, by one polynomial."""
        s, n = self._sums[0], len(self._sums[0]) - GRAM
        return mix64((s[GRAM:] - s[:-GRAM]) * self._powers[0][2][:n], 3)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end, and where each starts and the last ends."""
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)


def _anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """For each anchor: its text, place, the first and last start of its strings, its hash and that of all round it (0 at an end)."""
    data, ends = _joined(texts)
    width, count = LENGTH - GRAM + 1, len(data) - LENGTH + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 6
    hashes = Hashes(data)
    gram = hashes.grams()
    ranked = (gram >> np.uint64(32) << np.uint64(32)) | np.arange(len(gram), dtype=np.uint64)  # the first of equal ones
    padded = np.full(-(-len(ranked) // width) * width, 2**64 - 1, np.uint64)
    padded[: len(ranked)] = ranked
    rows = padded.reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(onward[:count], upto[width - 1 : width - 1 + count]) & np.uint64(2**32 - 1)).astype(np.int64)

    text = np.repeat(np.arange(len(texts)), np.diff(ends))[:count]
    start = np.flatnonzero(np.arange(count) + LENGTH <= ends[text + 1])  # strings within one text
    at, text = at[start], text[start]
    new = np.flatnonzero(np.diff(at, prepend=-1))
    last = start[np.append(new[1:], len(start)) - 1] if len(new) else new
    at, text, first = at[new], text[new], start[new]
    low, high = at - width + 1, at + LENGTH
    inside = (low >= ends[text]) & (high <= ends[text + 1])
    around = np.where(inside, hashes.of(np.where(inside, low, 0), np.where(inside, high, 0)), 0)
    base = ends[text]
    return text, at - base, first - base, last - base, gram[at].view(np.int64), around.view(np.int64)


def _placed(texts: list[bytes], places: list[np.ndarray]) -> tuple[Hashes, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the joined texts, their starts, and the rows of ``places`` with their text and moved to its start."""
    data, ends = _joined(texts)
    text = np.repeat(np.arange(len(texts)), [len(p) for p in places])
    return Hashes(data), ends, text, (np.concatenate(places) + ends[text][:, None]).T


def _parts(texts: list[bytes], anchors: list[np.ndarray]) -> pd.DataFrame:
    """The strings of each anchor (place, first and last start) in ranges, with the hashes of what they share and cover."""
    hashes, ends, text, (at, first, last) = _placed(texts, anchors)
    # A range is a run of PART distances from string start to anchor, so equal strings are in equal ranges.
    low, high = (at - last) // PART, (at - first) // PART
    times = high - low + 1
    number = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    at, first, last, text = (np.repeat(x, times) for x in (at, first, last, text))
    a, b = at - number * PART - PART + 1, at - number * PART  # first and last start of the range
    share = hashes.of(b, a + LENGTH) + number.astype(np.uint64)
    inside = (a >= ends[text]) & (b + LENGTH <= ends[text + 1])
    cover = np.where(inside, hashes.of(np.where(inside, a, 0), np.where(inside, b + LENGTH, 0)) + number.astype(np.uint64), 0)
    first, last = np.maximum(a, first), np.minimum(b, last)
    base = ends[text]
    return pd.DataFrame({"text": text, "first": first - base, "last": last - base, "share": share.view(np.int64), "cover": cover.view(np.int64)})


def _strings(texts: list[bytes], ranges: list[np.ndarray]) -> pd.DataFrame:
    """The place and hash of each string that starts in a range (first and last start)."""
    hashes, ends, text, (first, last) = _placed(texts, ranges)
    size = last - first + 1
    text = np.repeat(text, size)
    start = np.repeat(first, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return pd.DataFrame({"text": text, "first": start - ends[text], "string": hashes.of(start, start + LENGTH).view(np.int64)})


def _recurring(rows: DataFrame, column: str) -> DataFrame:
    """The values of a hash column that two rows or more have.

    They are a table of their own: Spark can split a frequent value in a join with
    a table, not in one with an aggregate.
    """
    return stored(rows.where(F.col(column) != 0).groupBy(column).agg(F.count("*").alias("n")).where("n > 1").select(column), "recurring")


def _with_copies(rows: DataFrame, column: str, place: str) -> DataFrame:
    """``rows`` with ``all``, true where the hash in ``column`` recurs, and ``open``.

    What recurs as a whole is settled, but may share strings with rows that are not.
    So one row of each such hash stays open, for the others to be compared with.
    """
    copies = rows.where(F.col(column) != 0).groupBy(column).agg(F.count("*").alias("n"), F.min(F.struct("row", place)).alias("one"))
    rows = rows.join(stored(copies.where("n > 1").drop("n"), "recurring"), column, "left")
    return rows.withColumn("all", F.col("one").isNotNull()).withColumn("open", ~F.col("all") | (F.struct("row", place) == F.col("one"))).drop("one")


def _read_again(texts: DataFrame, places: DataFrame, columns: list[str], make: Callable, schema: str) -> DataFrame:
    """What ``make`` finds at ``places`` in the texts of the same ``row``; only texts with places are read."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found = batch["row"].to_numpy(), batch["text"].tolist()
            for i, j in chunks(found):
                at = [np.array(list(a), np.int64).reshape(-1, len(columns)) for a in batch["places"].iloc[i:j]]
                out = make([t.encode() for t in found[i:j]], at)
                out.insert(0, "row", ids[i:j][out.pop("text")])
                yield out

    by_text = places.groupBy("row").agg(F.flatten(F.collect_set(F.array(*columns))).alias("places"))
    # The places grow with the texts, so they are never broadcast.
    return texts.join(by_text.hint("merge"), "row").mapInPandas(read, schema)


def repeated_ranges(docs: DataFrame, row: str, text: str) -> DataFrame:
    """``row`` and ``covered``: for each text with repeated passages, the bytes they cover as structs ``a``, ``b``, unmerged."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["row"].to_numpy(), batch["text"].tolist()
            for i, j in chunks(texts):
                of, at, first, last, gram, around = _anchors([t.encode() for t in texts[i:j]])
                yield pd.DataFrame({"row": ids[i:j][of], "at": at, "first": first, "last": last, "gram": gram, "around": around})

    whole = docs.select(F.col(row).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    long = whole.where(F.octet_length("text") >= LENGTH)
    anchors = stored(long.mapInPandas(find, "row long, at long, first long, last long, gram long, around long"), "anchors")
    known = stored(_with_copies(anchors.join(_recurring(anchors, "gram"), "gram"), "around", "at"), "anchors")
    release(anchors)
    parts = _read_again(long, known.where("open"), ["at", "first", "last"], _parts, "row long, first long, last long, share long, cover long")
    parts = stored(parts, "parts")
    shared = stored(_with_copies(parts.join(_recurring(parts, "share"), "share"), "cover", "first"), "parts")
    release(parts)
    strings = stored(_read_again(long, shared.where("open"), ["first", "last"], _strings, "row long, first long, string long"), "strings")
    single = strings.join(_recurring(strings, "string"), "string").select("row", "first")

    ranges = (
        known.where("all").select("row", "first", "last")
        .union(shared.where("all").select("row", "first", "last"))
        .union(single.select("row", "first", "first"))
    )
    covered = F.collect_set(F.struct(F.col("first").alias("a"), (F.col("last") + LENGTH).alias("b"))).alias("covered")
    found = stored(ranges.groupBy("row").agg(covered), "repeats")
    release(known, shared, strings)
    return found


CUT = "spans array<struct<start:long,end:long>>, kept binary"


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``repeats``: ``spans``, the removed runs as byte offsets, and ``kept``, the other bytes in UTF-8.

    It is null for a text without repeated passages, such as a null, empty or short one. Passages
    are judged on the texts as given, so all copies go. Null and repeated keys are allowed.
    """

    @F.pandas_udf(CUT)
    def cut(texts: pd.Series, covered: pd.Series) -> pd.DataFrame:
        rows = []
        for t, ranges in zip(texts, covered, strict=True):
            if t is None:
                rows.append(([], None))
                continue
            data, spans = t.encode(), []
            for a, b in sorted((r["a"], r["b"]) for r in ranges):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(b, spans[-1][1])
                else:
                    spans.append([a, b])
            edges = [0, *(x for s in spans for x in s), len(data)]
            rows.append(([{"start": a, "end": b} for a, b in spans], b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
        return pd.DataFrame(rows, columns=["spans", "kept"])

    bound_batches(docs.sparkSession)
    rows = docs.withColumn("_row", F.xxhash64(key, text))
    found = repeated_ranges(rows, "_row", text).toDF("_row", "_covered")
    joined = rows.join(found.hint("merge"), "_row", "left")
    any_ = F.col("_covered").isNotNull()
    result = cut(F.when(any_, F.col(text)), "_covered")
    return joined.withColumn("_cut", result).withColumn("repeats", F.when(any_, F.col("_cut"))).select(*docs.columns, "repeats")
