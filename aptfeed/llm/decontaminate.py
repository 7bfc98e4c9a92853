"""Find passages of benchmark questions and answers in documents.

All windows of ten consecutive benchmark words go into one Aho-Corasick
automaton, and each document is read through it once. Text and windows are
normalised alike: A-Z in lower case, and every run of ASCII characters other
than letters and digits is one space. A word of the normalised text is the word
with the same number in the original, which gives the original offsets.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aptfeed.llm.storage import bound_batches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Each byte of a text in lower case, or a space where ASCII has no letter or digit.
_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())
# Characters of windows in one automaton; a larger benchmark is read in parts of this size, each against all documents.
PART_CHARS = 50_000_000

HITS = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def words(text: str | None) -> list[bytes]:
    """The normalised words of a text, in UTF-8."""
    return (text or "").encode().translate(_PLAIN).split()


def _windows(items: pd.DataFrame, size: int) -> dict[str, list[str]]:
    """Each window as normalised text between spaces, with the ids of its items."""
    found = defaultdict(set)
    for item, text in zip(items["item"], items["text"], strict=True):
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            found[f" {b' '.join(w[i : i + size]).decode()} "].add(item)
    return {k: sorted(x for x in v if x is not None) for k, v in found.items()}


class Matcher:
    """The automaton of a set of windows; built once per worker process."""

    def __init__(self, windows: dict[str, list[str]]):
        self._found_by = ahocorasick.Automaton()
        for window, items in windows.items():
            self._found_by.add_word(window, (len(window), window.count(" ") - 1, items))
        if windows:
            self._found_by.make_automaton()

    def scan(self, text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
        """Number of words, number of words in windows, items found, and the hit runs as offsets in ``text``."""
        w = words(text)
        if not w or not len(self._found_by):
            return len(w), 0, [], []
        plain = f" {b' '.join(w).decode()} "
        items, runs, at, before = set(), [], 0, 0  # before: spaces in plain[:at]
        for end, (length, n, own) in self._found_by.iter(plain):
            items.update(own)
            before, at = before + plain.count(" ", at, end), end
            first = before - n  # the word after the window's first space
            if runs and first <= runs[-1][1]:
                runs[-1] = (min(first, runs[-1][0]), before)
                while len(runs) > 1 and runs[-1][0] <= runs[-2][1]:
                    last = runs.pop()
                    runs[-1] = (min(runs[-1][0], last[0]), last[1])
            else:
                runs.append((first, before))
        if not runs:
            return len(w), 0, [], []
        where = [m.span() for m in WORD.finditer(text)]
        return len(w), sum(b - a for a, b in runs), sorted(items), [(where[a][0], where[b - 1][1]) for a, b in runs]


def _parts(benchmark: DataFrame, item: str, text: str) -> Iterator[pd.DataFrame]:
    """The benchmark in parts that fit one automaton each."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("text is not null")
    part, size = [], 0
    for row in rows.toLocalIterator():
        if size > PART_CHARS:
            yield pd.DataFrame(part, columns=["item", "text"])
            part, size = [], 0
        part.append((row["item"], row["text"]))
        size += 10 * len(row["text"])
    yield pd.DataFrame(part, columns=["item", "text"])


def _scanner(windows: dict[str, list[str]]) -> Callable[[str], Column]:
    """A column function that scans texts for ``windows``."""

    @F.pandas_udf(HITS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(windows)
        for texts in batches:
            yield _as_hits([matcher.scan(t) for t in texts])

    return scan


def _as_hits(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(
        [(n, hit, items, [{"start": a, "end": b} for a, b in spans]) for n, hit, items, spans in rows],
        columns=["n_words", "n_hit", "items", "spans"],
    )


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", size: int = 10
) -> DataFrame:
    """``docs`` with a column ``benchmark_hits``: words, hit words, items found, and hit runs as offsets.

    A window is ``size`` consecutive words of an item; an item with fewer words,
    but not none, is one window. Windows match whole words, and may overlap. A
    null or empty text has no words and no hits. Items without an id count as
    hits but aren't listed. Nothing is shuffled. The benchmark is a small table;
    one that outgrows an automaton is read in parts, and the hits are merged.
    """
    bound_batches(docs.sparkSession)
    scans = []
    for n, part in enumerate(_parts(benchmark, item_id, item_text)):
        docs = docs.withColumn(f"_hits_{n}", _scanner(_windows(part, size))(text))
        scans.append(f"_hits_{n}")
    if len(scans) == 1:
        return docs.withColumnRenamed(scans[0], "benchmark_hits")
    return docs.withColumn("benchmark_hits", _merger()(F.array(*scans), F.col(text))).drop(*scans)


def _merger() -> Callable[[Column, Column], Column]:
    """A column function that makes one scan's hits of those of several scans of a text."""

    @F.pandas_udf(HITS)
    def merge(parts: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return _as_hits([_one_scan(scans, text) for scans, text in zip(parts, texts, strict=True)])

    return merge


def _one_scan(scans: list[dict], text: str) -> tuple:
    merged: list[list[int]] = []
    for a, b in sorted((s["start"], s["end"]) for p in scans for s in p["spans"]):
        if merged and (a <= merged[-1][1] or not WORD.search(text, merged[-1][1], a)):
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    hit = sum(len(WORD.findall(text, a, b)) for a, b in merged)
    return scans[0]["n_words"], hit, sorted({i for p in scans for i in p["items"]}), merged


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; columns as given."""
    hit = benchmark_hits(docs, benchmark)
    return hit.where("benchmark_hits.n_hit = 0").select(*docs.columns)
