"""Text column expressions: name tokens, Unicode stripping, prices, addresses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property, as one regex class
# that means the same in Java regex and RE2: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space, ideographic space.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)
# The same characters as text.
UNICODE_SPACES = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# A base-10 integer as the feed writes one: optional sign, ASCII digits.
INTEGER = r"[+-]?[0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(s: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text is kept.

    ``trim`` only removes ASCII spaces, while feed text carries tabs, line
    breaks and ideographic spaces (U+3000). Null stays null.
    """
    return F.btrim(_col(s), F.lit(UNICODE_SPACES))


def stripped_match(s: Column | str, pattern: str) -> Column:
    """The part of ``pattern`` in brackets if it matches the whole text apart from Unicode whitespace round it, else ``''``.

    One search of the text does it all: Spark repeats the whole expression of a column
    wherever a filter uses that column.
    """
    return F.regexp_extract(_col(s), rf"\A{UNICODE_SPACE_CLASS}*{pattern}{UNICODE_SPACE_CLASS}*\z", 1)


def name_token(name: Column | str, idx: int) -> Column:
    """Token ``idx`` (0-based) of a name split at every single space.

    Nothing is trimmed first, so two spaces in a row give an empty token, and a
    missing token is ``''`` rather than an error.
    """
    return F.split_part(_col(name), F.lit(" "), F.lit(idx + 1))


def code_prefix(code: Column | str, n: int = 5) -> Column:
    """The first ``n`` digits of a code's decimal text as an integer.

    A shorter code is returned unchanged (``123`` stays ``123``).
    """
    return F.substring(_col(code).cast("string"), 1, n).cast("int")


def clean_amount(s: Column | str) -> Column:
    """Strip surrounding whitespace and remove every comma; the result stays text.

    Nothing checks that it is a number: ``'n/a'`` stays ``'n/a'``.
    """
    return F.replace(strip_text(s), F.lit(","), F.lit(""))


def compose_address(state: Column | str, district: Column | str, dong: Column | str, lot: Column | str) -> Column:
    """Join the four address parts with one space each, collapsing nothing.

    A one-space district gives three spaces in a row; any null part makes the
    whole address null (``concat`` semantics), so a missing lot is never hidden.
    """
    sp = F.lit(" ")
    return F.concat(_col(state), sp, _col(district), sp, _col(dong), sp, _col(lot))


def is_integer(s: Column | str) -> Column:
    """Whether text is an integer of any size, apart from Unicode whitespace round it."""
    return stripped_match(s, f"({INTEGER})") != ""


def parse_int(s: Column | str, to: str = "int") -> Column:
    """Text to an integer after stripping Unicode whitespace; null if not an integer.

    Only an optional sign and ASCII digits are accepted, so ``'1.0'``, ``'abc'``
    and ``''`` give null, as does a value that does not fit ``to``.
    """
    return stripped_match(s, f"({INTEGER})").try_cast(to)


def empty_to_null(s: Column | str) -> Column:
    """Map ``''`` to null, keeping every other value (whitespace included)."""
    c = _col(s)
    return F.when(c != F.lit(""), c)
