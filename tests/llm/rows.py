"""Small made-up tables for the tests, odd rows included."""

import random

DOCS = "doc_id long, text string, source string, lang string, n_chars long"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(words))


def documents(spark):
    """Null and empty texts, a null source, copies, near copies, a shared passage, a very long text and marks."""
    base, passage = sentence(1, 200), sentence(2, 120)
    near = base.split()
    near[100] = "changed"
    texts = [None, "", " ", base, base, " ".join(near), f"Äh {passage} end", f"{passage.upper()}! x", f"x {passage} y\n{passage}"]
    texts += ["two words", "A  b\n \n c ", sentence(3, 30_000), "line\nshared line\nmore", "other\n shared line "]
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "en", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def empty(spark):
    return spark.createDataFrame([], DOCS)
