"""Read stored feed responses: facts about each document, its item elements, and their fields.

Each body is one XML document, which an XML parser reads once, in Python on the
executors; Spark hands it over in Arrow batches of bounded size. So nested items, items
in comments or CDATA sections, and text or a second root after the first count as XML
says. The step is narrow: no shuffle, and one row per item comes straight out of it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aptfeed.functions.text import strip_text
from aptfeed.schemas import CANCELLED_TAG, ITEM_TAGS, RAW_ITEM_COLUMNS

CONTEXT = ["resp_id", "req_code", "deal_ymd"]
FIELD_OF_TAG = {tag: i for i, (tag, _) in enumerate([*ITEM_TAGS, CANCELLED_TAG])}
FACTS = "well_formed boolean, has_items_element boolean, total_count string, n_items int"
BATCH_ITEMS = 20_000  # items that a task gathers before it hands them on
BATCH_BYTES = "4m"  # of documents that a Python worker gets at a time; with Spark's 64 MB it needs many times that
# An item's opening tag; the group is filled if the element ends there.
_OPENING = re.compile(rb"<item(?:\s+[^\s=]+\s*=\s*(?:\"[^\"]*\"|'[^']*'))*\s*(/?)>")


def _bound_batches(responses: DataFrame) -> None:
    """Hand Python workers few documents at a time, for the rest of the session, since the caller writes the result."""
    responses.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _root(body: str | None) -> ElementTree.Element | None:
    """The root element of a well-formed document, else None."""
    try:
        return ElementTree.fromstring(body) if body is not None else None
    except ElementTree.ParseError:
        return None


def _facts(bodies: pd.Series) -> pd.DataFrame:
    found = []
    for root in map(_root, bodies):
        if root is None:
            found.append((False, False, None, 0))
        else:
            items = next(root.iter("items"), None) is not None
            found.append((True, items, root.findtext("body/totalCount"), sum(1 for _ in root.iter("item"))))
    return pd.DataFrame(found, columns=["well_formed", "has_items_element", "total_count", "n_items"])


def with_document_checks(responses: DataFrame) -> DataFrame:
    """Add facts about each response's document, without shuffling.

    Adds ``ok_status`` (HTTP 200), ``well_formed`` (a body that parses as XML),
    ``has_items_element``, ``total_count`` (``totalCount`` as a bigint, null if absent or not
    a number) and ``n_items``, the item elements (0 unless the response is HTTP 200).
    """
    _bound_batches(responses)
    # Not deterministic, as far as Spark is told, so that no filter parses a document once more.
    parsed = responses.withColumn("_doc", F.pandas_udf(_facts, FACTS).asNondeterministic()("body"))
    total = strip_text("_doc.total_count")
    ok = F.coalesce(F.col("http_status") == F.lit(200), F.lit(False))
    return (
        parsed.withColumn("ok_status", ok)
        .withColumn("well_formed", F.col("_doc.well_formed"))
        .withColumn("has_items_element", F.col("_doc.has_items_element"))
        .withColumn("total_count", F.when(total.rlike(r"^[0-9]+$"), total.try_cast("bigint")))
        .withColumn("n_items", F.when(ok, F.col("_doc.n_items")).otherwise(0))
        .drop("_doc")
    )


def good_fetch(responses_checked: DataFrame) -> Column:
    """HTTP 200 with a well-formed body holding an ``items`` element, empty or not."""
    return F.col("ok_status") & F.col("has_items_element")


def item_sources(body: str) -> list[tuple[str]] | None:
    """The exact source text of each item element, in the order in which they open; None if not well-formed."""
    data = body.encode()
    found: list[tuple[int, int]] = []
    is_open: list[int] = []
    parser = expat.ParserCreate("utf-8")

    def start(tag: str, _: dict) -> None:
        if tag == "item":
            at = parser.CurrentByteIndex
            opening = _OPENING.match(data, at)
            is_open.append(len(found))
            found.append((at, opening.end() if opening[1] else 0))

    def end(tag: str) -> None:
        if tag == "item":
            at, known = found[number := is_open.pop()]
            found[number] = at, known or data.index(b">", parser.CurrentByteIndex) + 1

    parser.StartElementHandler, parser.EndElementHandler = start, end
    try:
        parser.Parse(data, True)
    except expat.ExpatError:
        return None
    return [(data[a:b].decode(),) for a, b in found]


def item_fields(body: str) -> list[list[str | None]] | None:
    """The eleven raw fields of each item element, and whether it says cancelled; None if the document isn't well-formed."""
    root = _root(body)
    if root is None:
        return None
    found = []
    for item in root.iter("item"):
        row: list[str | None] = [None] * len(FIELD_OF_TAG)
        for child in reversed(item):  # the first of repeated tags comes last, and stays
            field = FIELD_OF_TAG.get(child.tag)
            if field is not None:
                row[field] = child.text or None
        found.append(row)
    return found


def _item_rows(responses: DataFrame, keep: list[str], read: Callable, columns: list[str], mark_malformed: bool = False) -> DataFrame:
    """One row per item that ``read`` finds in an HTTP 200 body: ``keep``, ``item_no``, then ``columns``."""
    _bound_batches(responses)
    source = responses.where(F.col("http_status") == 200).select(*keep, "body")
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("item_no", T.IntegerType()), *(T.StructField(c, T.StringType()) for c in columns)])
    nothing = [None] * len(columns)

    def rows(batch: pa.RecordBatch, at: list[int], number: list[int], found: list) -> pa.RecordBatch:
        kept = [c.take(pa.array(at, pa.int32())) for c in batch.columns[:-1]]
        read_columns = [pa.array([r[i] for r in found], pa.string()) for i in range(len(columns))]
        return pa.RecordBatch.from_arrays([*kept, pa.array(number, pa.int32()), *read_columns], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, number, found = [], [], []
            for i, body in enumerate(batch.columns[-1]):
                text = body.as_py()
                items = None if text is None else read(text)
                if items is None and text is not None and mark_malformed:
                    at.append(i)
                    number.append(0)
                    found.append(nothing)
                elif items:
                    at.extend([i] * len(items))
                    number.extend(range(1, len(items) + 1))
                    found.extend(items)
                if len(found) >= BATCH_ITEMS:
                    yield rows(batch, at, number, found)
                    at, number, found = [], [], []
            yield rows(batch, at, number, found)

    return source.mapInArrow(run, schema)


def explode_items(responses: DataFrame, keep: list[str] = CONTEXT) -> DataFrame:
    """One row per item element of HTTP 200, well-formed responses, with its source text ``item_xml``.

    ``item_no`` is the 1-based position in document order. ``keep`` lists the
    response columns to carry. Identical items of one response stay separate rows.
    """
    return _item_rows(responses, keep, item_sources, ["item_xml"])


def extract_items(responses: DataFrame, keep: list[str] = CONTEXT, mark_malformed: bool = False, cancelled: bool = False) -> DataFrame:
    """Responses to item rows with their eleven raw fields, and with ``cancelled`` the field of that name.

    Each field is the text of the item's first child with that tag, entities decoded and
    whitespace kept; an absent or empty tag gives null. Rows sharing a ``resp_id`` are not
    merged here; callers pass each response once. With ``mark_malformed``, a body that isn't
    well-formed gives one row with ``item_no`` 0 and no fields.
    """
    return _item_rows(responses, keep, item_fields, [*RAW_ITEM_COLUMNS, CANCELLED_TAG[1]][: len(ITEM_TAGS) + cancelled], mark_malformed)
