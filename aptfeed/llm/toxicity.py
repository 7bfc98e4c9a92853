"""Score texts for toxicity by their most toxic word.

Labels belong to whole texts, yet a few words make a text toxic. So training
alternates between choosing the words that explain the toxic texts and fitting a
string-kernel machine (``string_kernel``) that tells these from the words of clean
texts. A text's score is that of its highest word, as a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.llm.storage import bound_batches
from aptfeed.llm.string_kernel import SYMBOLS, SubsequenceSVM, pieces, symbols

TRAIN_ROWS = 4_000  # labelled texts that are read for training, half of them toxic if there are as many
LANDMARKS = 256
ROUNDS = 4
NO_WORD = -4.0  # the score of a text without words
# Three or more single letters with spaces between them.
_SPELLED = re.compile(r"(?<!\S)\w(?:[ ]\w){2,}(?!\S)")


def text_words(text: str | None) -> set[str]:
    """The different words of a text, those spelled out letter by letter included."""
    found = set((text or "").split())
    if text:
        found.update(m[0].replace(" ", "") for m in _SPELLED.finditer(text))
    return found


@dataclass
class ToxicityModel:
    """A word model and the logistic curve from a text's highest word score to a probability."""

    words: SubsequenceSVM
    slope: float
    shift: float
    known: dict[str, float] = field(default_factory=dict)  # word scores, kept between calls

    def score(self, texts: list[str | None], most_known: int = 250_000) -> np.ndarray:
        """Probabilities of toxicity."""
        known = self.known
        if len(known) > most_known:
            known.clear()
        found = [text_words(t) for t in texts]
        new = list(set().union(*found).difference(known)) if found else []
        parts = [pieces(w) for w in new]
        different = list(set().union(*parts))
        value = dict(zip(different, self.words.score(different).tolist(), strict=True))
        known.update((w, max(map(value.__getitem__, p), default=-np.inf)) for w, p in zip(new, parts, strict=True))
        top = np.array([max(map(known.__getitem__, w), default=NO_WORD) for w in found])
        return self.probability(top)

    def probability(self, top: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.maximum(top, NO_WORD) + self.shift)))


def _runs(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """All different runs of five letters, and the numbers of those in each piece."""
    sizes = np.fromiter(map(len, texts), np.int32, len(texts))
    count = int(sizes.sum())
    code = np.append(symbols("".join(texts)), np.zeros(4, np.int64)).astype(np.int32)
    run = np.zeros(count, np.int32)
    for k in range(5):
        run = run * SYMBOLS + code[k : k + count]
    fits = np.repeat(np.cumsum(sizes, dtype=np.int32), sizes) - np.arange(count, dtype=np.int32) >= 5
    found, number = np.unique(run[fits], return_inverse=True)
    number = number.astype(np.int32)
    return found, np.split(number, np.cumsum(np.maximum(sizes - 4, 0))[:-1])


def _first_choice(docs: list[list[int]], texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """A first score of each word: how much oftener toxic than clean texts have its most telling run of letters."""
    found, own = _runs(texts)
    count = np.zeros((2, len(found)))
    for words, label in zip(docs, toxic, strict=True):
        if words:
            count[int(label), np.unique(np.concatenate([own[w] for w in words]))] += 1
    clean, bad = count[0] / max(1, (~toxic).sum()), count[1] / max(1, toxic.sum())
    telling = (bad - clean) / np.sqrt((bad + clean) / len(toxic) + 1 / len(toxic) ** 2) * (bad > 4 * clean)
    return np.array([telling[o].max() if len(o) else 0.0 for o in own])


def fit_toxicity(texts: list[str | None], toxic: np.ndarray, seed: int = 3) -> ToxicityModel:
    """Train on texts and their labels (booleans). With one class only, every text scores that class's rate."""
    toxic = np.asarray(toxic, bool)
    number: dict[str, int] = {}
    docs = [[number.setdefault(p, len(number)) for p in sorted(set().union(*map(pieces, text_words(t))))] for t in texts]
    vocabulary = list(number)
    if not number or toxic.all() or not toxic.any():
        rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(SubsequenceSVM(np.zeros(SYMBOLS**4), 0.0), 0.0, float(np.log(rate / (1 - rate))))

    rng = np.random.default_rng(seed)
    score = _first_choice(docs, vocabulary, toxic)
    in_clean = np.bincount([w for d, t in zip(docs, toxic, strict=True) if not t for w in d], minlength=len(vocabulary))
    clean_words = np.flatnonzero(in_clean)
    model = None
    for _ in range(ROUNDS):
        best = [max(d, key=score.__getitem__) for d, t in zip(docs, toxic, strict=True) if t and d]
        bad, often = np.unique([w for w in best if not in_clean[w] and score[w] > 0], return_counts=True)
        if not len(bad):
            break
        hard = clean_words[np.argsort(-score[clean_words], kind="stable")[:3000]]
        other = np.unique(np.concatenate((hard, rng.permutation(clean_words)[:6000])))
        marks = np.concatenate((bad[np.argsort(-often, kind="stable")[: LANDMARKS // 2]], rng.permutation(hard)[: LANDMARKS // 4], rng.permutation(other)[: LANDMARKS // 4]))
        chosen = np.concatenate((bad, other))
        label = np.concatenate((np.ones(len(bad)), -np.ones(len(other))))
        weight = np.concatenate((often, np.maximum(in_clean[other], often.sum() / len(other)))).astype(float)
        model = SubsequenceSVM.fit([vocabulary[w] for w in chosen], label, weight, [vocabulary[w] for w in np.unique(marks)])
        score = model.score(vocabulary)
    if model is None:
        return fit_toxicity(texts, np.zeros(len(toxic), bool))
    top = np.array([max((score[w] for w in d), default=NO_WORD) for d in docs])
    slope, shift = _logistic(np.maximum(top, NO_WORD), toxic)
    return ToxicityModel(model, slope, shift)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton steps with a slight pull to 0."""
    a, w = np.column_stack((x, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w = w + np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), a.T @ (y - p) - 1e-2 * w)
    return float(w[0]), float(w[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit a model on up to ``rows`` labelled documents, chosen by a hash of the key.

    Rows of ``labels`` without a label or key are left out, and so are labels
    without a document. If fewer than half the rows are toxic, all of these are
    taken and clean ones fill the rest. Repeated documents don't add to the number of rows.
    """
    marked = labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull()).select(key, (F.col(toxic) > 0).alias("_toxic"))
    counts = dict(marked.groupBy("_toxic").count().collect())
    bad = min(counts.get(True, 0), max(rows // 2, rows - counts.get(False, 0)))
    draw = F.xxhash64(F.col(key), F.lit("train"))
    chosen = marked.where("_toxic").orderBy(draw, key).limit(bad).union(marked.where("not _toxic").orderBy(draw, key).limit(rows - bad))
    # At most ``rows`` labels are sent to the texts, which thus needn't be shuffled.
    sample = docs.select(key, text).join(F.broadcast(chosen), key).orderBy(key, text).limit(rows).select(text, "_toxic").toPandas()
    return fit_toxicity(sample[text].tolist(), sample["_toxic"].to_numpy(bool))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", to: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole text, from 0 to 1. Null and empty texts score as texts without words."""
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [texts.iloc[i : i + 200].tolist() for i in range(0, len(texts), 200)]
            yield pd.Series(np.concatenate([sent.value.score(p) for p in parts]) if parts else [])
        sent.value.known.clear()  # the worker lives on, with the model

    return docs.withColumn(to, score(text))
