"""Languages of made-up texts: held-out accuracy, texts without letters and long ones."""

import random

import numpy as np

from aptfeed.llm.language_id import SLICE, LanguageModel, subwords, train_language, with_language

SYLLABLES = {"xa": ["tion", "the", "and", "ing", "er"], "xb": ["keit", "und", "sch", "er", "ung"], "xc": ["мо", "ра", "ни", "то", "ла"]}


def text(language: str, words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, first: int, number: int):
    names = list(SYLLABLES)
    rows = [(i, text(names[i % 3], 3 + i % 50, i), names[i % 3]) for i in range(first, first + number)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_unseen_texts_get_their_language(spark):
    odd = spark.createDataFrame([(-1, None, "xa"), (-2, "a text", None), (None, "no key", "xb"), (-3, "", "xb"), (-4, "12 !", "xb")], "doc_id long, text string, lang string")
    model = train_language(documents(spark, 0, 300).union(odd))
    assert model.languages == sorted(SYLLABLES)
    rows = with_language(documents(spark, 1000, 300), model, to="found").collect()
    assert sum(r.found.name == r.lang for r in rows) >= 297
    assert all(0 < r.found.score <= 1 for r in rows) and sum(r.found.sure for r in rows) > 250
    got = {r.doc_id: tuple(r.language) for r in with_language(odd.dropna(subset="doc_id"), model).collect()}
    assert got[-1] == got[-3] == got[-4] == ("und", 0.0, False) and got[-2][0] in SYLLABLES


def test_without_labels_no_language_is_known(spark):
    docs = documents(spark, 0, 6)
    model = train_language(docs.limit(0))
    assert model.languages == []
    assert {tuple(r.language) for r in with_language(docs, model).collect()} == {("und", 0.0, False)}
    assert with_language(docs.limit(0), model).count() == 0


def test_long_texts_are_read_whole():
    start, end = text("xa", 100, 1), text("xb", SLICE // 4, 2)
    weight = np.zeros((1 << 16, 1), np.float32)
    weight[np.unique(subwords(end))] = 1
    model = LanguageModel(["xb"], weight, np.zeros(1))
    rows = np.concatenate((subwords(start), subwords(end)))
    assert len(end) > 2 * SLICE and np.isclose(model.scores(f"{start} {end}")[0], weight[rows].mean())
    assert len(subwords("Ab c")) == len(subwords("ab! 1 C")) == 3 + 2 + 2 + 1 + 1
