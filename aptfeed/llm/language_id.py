"""Tell the language of whole texts from parts of their words.

Every run of two to four letters of a word, where a word's beginning and end count
as letters, picks a row of a table of vectors by its hash. The mean of a text's
rows goes through a linear softmax, which gives a probability for each language.
Table and softmax are trained together by stochastic gradient descent on stretches
of labelled documents. Documents that training hasn't seen then set how sharp the
probabilities are, and from which one on a language counts as sure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.llm.storage import bound_batches

UNKNOWN = "und"
TRAIN_ROWS = 600  # documents of each language that are read for training
STRETCHES = (3, 12, 60, 250)  # words of the stretches taken from each of them
BUCKET_BITS, WIDTH = 16, 16
EPOCHS = 4
SURE_AT = 0.99  # share of right answers among those that count as sure
SLICE = 1 << 18  # letters of a long text that are read at a time


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _slices(text: str) -> Iterator[str]:
    """A long text in slices that end at a space, or after twice the size where no space comes."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + SLICE, at + 2 * SLICE)
        end = end if end >= 0 else at + 2 * SLICE
        yield text[at:end]
        at = end


def subwords(text: str) -> np.ndarray:
    """The table row of each run of letters in ``text``, repeats included. Case doesn't matter."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    code = np.concatenate(([0], np.where(_letters()[code], code, 0), [0])).astype(np.uint64)
    code = code[np.append(True, (code[1:] > 0) | (code[:-1] > 0))]  # one 0 between words
    if len(code) < 3:
        return np.zeros(0, np.int64)
    run, inner, found = code, np.ones(len(code), bool), []
    for n in (2, 3, 4):
        if n > 2:
            inner = inner[:-1] & (code[n - 2 : -1] > 0)
        else:
            inner = inner[:-1]
        run = run[:-1] * np.uint64(0x100000001B3) + code[n - 1 :]
        found.append((run[inner] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int64)


@dataclass
class LanguageModel:
    """What each table row adds to each language's score, and how scores become probabilities."""

    languages: list[str]
    weight: np.ndarray
    shift: np.ndarray
    sharpness: float = 1.0
    sure_from: float = 0.0

    def scores(self, text: str) -> np.ndarray | None:
        """A score for each language; None for a text without letters."""
        total, count = np.zeros(len(self.languages)), 0
        for part in _slices(text):
            rows = subwords(part)
            total += self.weight[rows].sum(axis=0, dtype=float)
            count += len(rows)
        return total / count + self.shift if count else None

    def guess(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its probability and whether it is sure."""
        scores = self.scores(text) if text and self.languages else None
        if scores is None:
            return UNKNOWN, 0.0, False
        chance = _softmax(scores * self.sharpness)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best]), bool(chance[best] >= self.sure_from)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language(texts: list[str], languages: list[str], checks: list[bool], seed: int = 5) -> LanguageModel:
    """Train on texts and their languages. Those marked in ``checks`` only set the probabilities."""
    names = sorted(set(languages))
    number = {name: i for i, name in enumerate(names)}
    read = [(np.unique(subwords(t), return_counts=True), number[name], c) for t, name, c in zip(texts, languages, checks, strict=True)]
    read = [((rows, often / often.sum()), label, c) for (rows, often), label, c in read if len(rows)]
    train, held = [r[:2] for r in read if not r[2]], [r[:2] for r in read if r[2]]

    rng = np.random.default_rng(seed)
    table = rng.uniform(-1, 1, (1 << BUCKET_BITS, WIDTH)) / np.sqrt(WIDTH)
    layer, shift = np.zeros((WIDTH, len(names))), np.zeros(len(names))
    steps = EPOCHS * len(train)
    for step, i in enumerate(np.concatenate([rng.permutation(len(train)) for _ in range(EPOCHS)]) if train else []):
        (rows, share), label = train[i]
        mean = share @ table[rows]
        error = _softmax(mean @ layer + shift)
        error[label] -= 1
        rate = 1 - step / steps
        table[rows] -= 5 * rate * share[:, None] * (layer @ error)
        layer -= rate * np.outer(mean, error)
        shift -= 0.02 * rate * error
    model = LanguageModel(names, (table @ layer).astype(np.float32), shift)
    if held:
        scores = np.array([share @ model.weight[rows] + shift for (rows, share), _ in held])
        _calibrate(model, scores, np.array([label for _, label in held]))
    return model


def _calibrate(model: LanguageModel, scores: np.ndarray, label: np.ndarray) -> None:
    """Choose the sharpness that makes the labels likeliest, then the least probability that is right often enough."""
    at = np.arange(len(label))
    wanted = np.full(scores.shape, 1 / (len(label) + 2) / scores.shape[1])  # no language is ever certain
    wanted[at, label] += 1 - wanted.sum(axis=1)
    loss = lambda k: -(wanted * np.log(_softmax(scores * k) + 1e-300)).sum()
    model.sharpness = float(min(np.geomspace(1e-3, 1e3, 200), key=loss))
    chance = _softmax(scores * model.sharpness)
    top = chance.max(axis=1)
    order = np.argsort(-top, kind="stable")
    right = np.cumsum(chance.argmax(axis=1)[order] == label[order]) / (at + 1)
    good = np.flatnonzero(right >= SURE_AT)
    model.sure_from = float(top[order[good[-1]]]) if len(good) else 1.0


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = []
        for name, text, draw in rows.itertuples(index=False):
            words, rng = text.split(), np.random.default_rng(draw % 2**32)
            for size in STRETCHES if words else ():
                at = int(rng.integers(max(1, len(words) - size + 1)))
                found.append((name, " ".join(words[at : at + size])[: 20 * size], draw % 5 == 0))
        yield pd.DataFrame(found, columns=["language", "text", "checks"])


def train_language(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", rows: int = TRAIN_ROWS) -> LanguageModel:
    """Fit a model on up to ``rows`` documents of each language, chosen by a hash of the key.

    Of each document it reads one stretch of each of the sizes in ``STRETCHES``, so
    that the driver gets a bounded number of letters. Rows without a text, key or
    language are left out. Without any others, the model knows no language.
    """
    usable = docs.where(F.col(text).isNotNull() & F.col(key).isNotNull() & F.col(language).isNotNull())
    known = usable.select(F.col(key).alias("k"), F.col(language).alias("l"), F.xxhash64(F.col(key), F.lit("language")).alias("draw"))
    # Spark keeps only the first ``rows`` of each language in every task, before anything is shuffled.
    first = known.selectExpr("k", "l", "draw", "row_number() OVER (PARTITION BY l ORDER BY draw, k) AS n").where(f"n <= {rows}")
    chosen = first.select("k", "l", "draw").distinct()
    texts = usable.select(F.col(key).alias("k"), F.col(language).alias("l"), F.col(text).alias("t"))
    picked = texts.join(F.broadcast(chosen), ["k", "l"]).select("l", "t", "draw")
    sample = picked.mapInPandas(_stretches, "language string, text string, checks boolean").toPandas()
    sample = sample.sort_values(["language", "text"], kind="stable")
    return fit_language(sample["text"].tolist(), sample["language"].tolist(), sample["checks"].tolist())


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", to: str = "language") -> DataFrame:
    """``docs`` with a struct ``to``: ``name`` of the likeliest language, its probability ``score``, and ``sure``.

    Texts that are null or have no letter get the name ``und``, 0 and false. Whole
    texts are read. An answer that isn't sure still names a language; callers that
    rather have none check ``sure``. A column that is already called ``to`` is replaced.
    """
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("name string, score double, sure boolean")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([sent.value.guess(t) for t in texts], columns=["name", "score", "sure"])

    return docs.withColumn(to, guess(text))
