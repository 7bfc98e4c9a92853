"""Find credentials in texts: by their form, and by the entropy of random-looking strings.

Only DataFrame functions are used, in one pass without a shuffle. Spark returns
the matches of a pattern without their places; these follow from the text between them.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

# A string that may be a random key: letters, digits and the signs of base 64.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
# Least entropy of a window, in bits a character, for strings of digits, of hexadecimal digits, of letters (words come near 3.9) and of all signs.
LEAST = {r"^[0-9+/_=-]+$": 3.0, r"^[0-9a-fA-F]+$": 2.9, r"^[A-Za-z+/_=-]+$": 3.9, "": 3.7}
# Strings that look random but are no secrets: those made up of sample words and runs of the alphabet or digits, addresses and paths.
_RUNS = "|".join("abcdefghijklmnopqrstuvwxyz"[:n] for n in range(26, 7, -1))
ALLOWED = (
    rf"(?i)^(?:example|sample|dummy|placeholder|your|test|api|key|secret|token|password|x{{6,}}|{_RUNS}|0?12345678(?:90?)?|[+/_=-])+$"
    r"|^//|^[a-z]+([-_/][a-z]+)+[0-9]{0,4}$"
)

SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _spans(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """The matches of a pattern in order, as structs of start, kind, end and value; offsets count code points."""
    p = F.lit(pattern)
    found = F.arrays_zip(
        F.regexp_extract_all(text, p, F.lit(0)).alias("all"),
        F.regexp_extract_all(text, p, F.lit(value_group)).alias("value"),
        F.slice(F.split(text, pattern, -1), 1, F.size(F.regexp_extract_all(text, p, F.lit(0)))).alias("gap"),
    )
    none = F.array().cast(SPAN)

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["gap"])
        end = start + F.length(m["all"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    placed = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _weight(count: Column) -> Column:
    return F.element_at(F.array(*[F.lit(0.0 if c < 2 else c * log2(c)) for c in range(WINDOW + 2)]), count + 1)


def highest_entropy(value: Column) -> Column:
    """The highest Shannon entropy of ``WINDOW`` neighbouring characters of a string of ``SIGNS``.

    The window moves by one character at a time: one count falls and one rises, and
    the sum of ``count * log2(count)`` changes by these two alone.
    """
    code = F.transform(F.split(value, ""), lambda c: F.array_position(F.array(*map(F.lit, SIGNS)), c).cast("int"))

    def slide(state: Column, step: Column) -> Column:
        counts, in_, out = state["counts"], step["into"], step["out"]
        without = F.transform(counts, lambda c, i: c - F.when(i + 1 == out, 1).otherwise(0))
        fall = F.when(out > 0, _weight(F.element_at(counts, F.greatest(out, F.lit(1)))) - _weight(F.element_at(counts, F.greatest(out, F.lit(1))) - 1)).otherwise(0.0)
        was = F.element_at(counts, in_) - F.when(in_ == out, 1).otherwise(0)
        total = state["sum"] - fall + _weight(was + 1) - _weight(was)
        full = step["n"] >= WINDOW
        return F.struct(
            F.transform(without, lambda c, i: c + F.when(i + 1 == in_, 1).otherwise(0)).alias("counts"),
            total.alias("sum"),
            F.when(full, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
        )

    start = F.struct(F.array_repeat(F.lit(0), len(SIGNS)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))
    both = F.arrays_zip(code.alias("into"), F.concat(F.array_repeat(F.lit(0), WINDOW), code).alias("out"))
    moves = F.transform(F.slice(both, 1, F.length(value)), lambda m, i: F.struct(m["into"].alias("into"), m["out"].alias("out"), (i + 1).alias("n")))
    return F.aggregate(moves, start, slide, lambda s: log2(WINDOW) - s["least"] / WINDOW)


def _random(span: Column) -> Column:
    value = span["value"]
    least = F.lit(LEAST[""])
    for form, bits in reversed([x for x in LEAST.items() if x[0]]):
        least = F.when(value.rlike(form), bits).otherwise(least)
    return ~value.rlike(ALLOWED) & (highest_entropy(value) >= least)


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: structs of ``start``, ``kind`` (place in ``KINDS``), ``end`` and ``value``, by start and kind.

    ``assign`` is a value of six characters or more given to a password, secret, token or key;
    ``access`` and ``hex`` are long identifiers of these forms; ``entropy`` is any other string
    with a window of high entropy for its kind of characters, unless it looks like a sample.
    The allow-list touches only the last kind. A null text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    assign = F.filter(_spans(whole, ASSIGN, 0, 2), lambda s: F.length(s["value"]) >= 6)
    docs = docs.withColumn("_base", F.concat(assign, _spans(whole, ACCESS, 1), _spans(whole, HEX, 2)))
    apart = lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    more = F.filter(_spans(whole, CANDIDATE, 3), lambda s: apart(s) & _random(s))
    return docs.withColumn("secrets", F.array_sort(F.concat("_base", more))).drop("_base")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")
