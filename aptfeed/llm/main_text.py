"""Extract the main text of web pages, with templates deduced from the pages of each host.

A page is read as blocks of text, each with the path of elements round it. A block's
occurrence vector says how often each page of the host has it, and blocks with one vector
are a class. The class that all pages have is the host's template, and those that most
have are nested in it as optional parts. What is left on a page are its slots. A class is
only valid if it holds pages together that differ otherwise, so near copies of one article
aren't a template. Paths through elements that say what they are (menus, adverts, comments)
are never slots, and where a page marks its article, only slots in there count.

Only counts of blocks are merged across tasks: no host's pages are gathered anywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.llm.storage import bound_batches, free_name, release, stored

_RAW = "script|style|noscript|template|svg|iframe|object|textarea|select|button|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt td th tr pre blockquote figcaption hr".split())  # they aren't part of a path
_VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
_ASIDE_TAGS = frozenset("nav footer aside form menu dialog head".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form"
    " menu nav navbar navigation newsletter notice notices popup promo promoted related replies respond share sharing"
    " sidebar social sponsor sponsored subscribe widget contentinfo complementary search".split()
)
_MAIN = "*"  # marks an element that holds the article
_ASIDE = "!"  # marks one that holds none of it

MIN_PAGES = 3  # that have a block before it counts as template
TEMPLATE_SHARE = 0.5  # of a host's pages that have a class, or of the blocks in its paths that several pages have


def _element(tag: str, attributes: str, inside_main: bool) -> str:
    """The element's part of a path: its tag and names, marked if these say what it holds."""
    names = " ".join(" ".join(x) for x in _NAMES.findall(attributes)).lower().split() if "=" in attributes else []
    if tag in ("article", "main") and not (inside_main and _ASIDE_NAMES.intersection(names)):
        return _MAIN + tag
    words = {w for n in names for w in (n, *re.split(r"[-_]", n))} if tag not in ("html", "body") else set()
    if tag in _ASIDE_TAGS or (tag == "header" and not inside_main) or words & _ASIDE_NAMES:
        return _ASIDE + tag
    if "main" in names:
        return _MAIN + tag
    return ".".join([tag, *sorted(names)])


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """The blocks of a page in order: path and text, with references decoded and white space made single."""
    html = html or ""
    blocks, text, path, at = [], [], [], 0

    def close() -> None:
        words = unescape("".join(text)).split()
        if words:
            blocks.append(("/".join(path), " ".join(words)))
        text.clear()

    for m in _TOKEN.finditer(html):
        text.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in _INLINE:
            if tag == "br" or m[1]:
                text.append(" ")
            continue
        close()
        if tag in _TEXT_BLOCKS or tag in _VOID or m[4].endswith("/"):
            continue
        if not m[2]:
            path.append(_element(tag, m[4], any(p[0] == _MAIN for p in path)))
            continue
        for i in range(len(path) - 1, -1, -1):  # an end tag closes what was left open within
            if path[i].lstrip(_MAIN + _ASIDE).split(".")[0] == tag:
                del path[i:]
                break
    text.append(html[at:])
    close()
    return blocks


def _slots(html: str | None) -> list[tuple[str, str]]:
    """The blocks that may be main text: those outside asides.

    If there are none, an element that holds an article, or a form round the page, was taken for an aside.
    """
    blocks = page_blocks(html)
    found = [(p, t) for p, t in blocks if _ASIDE not in p]
    if not any(_MAIN in p for p, _ in found):
        inner = [(p[p.index(_MAIN) :], t) for p, t in blocks if _MAIN in p]
        found = [(p, t) for p, t in inner if _ASIDE not in p] or found
    return found or [(p, t) for p, t in ((p.replace(_ASIDE + "form", "form"), t) for p, t in blocks) if _ASIDE not in p]


def _block_hash(path: str, text: str) -> int:
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def main_text(html: str | None, fixed: frozenset[int] = frozenset()) -> str:
    """A page's main text, a line for each block; ``fixed`` has the hashes of the blocks that the host's template writes."""
    return "\n".join(t for p, t in _used(_slots(html)) if not fixed or _block_hash(p, t) not in fixed)


def _used(slots: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The slots in the marked article, or all if the page marks none."""
    return [(p, t) for p, t in slots if _MAIN in p] or slots


def _host_blocks(pages: DataFrame) -> DataFrame:
    """Each different block of each different page: ``count`` and ``chars`` there, and those of all the page's main blocks."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page, source in zip(batch["host"], batch["page"], batch["html"], strict=True):
                slots = _slots(source)
                used = _used(slots)
                whole = len(used), sum(len(t) for _, t in used)
                marked = bool(used) and _MAIN in used[0][0]
                for (path, text), count in Counter(slots).items():
                    main = not marked or _MAIN in path
                    rows.append((host, page, path, _block_hash(path, text), count, count * len(text), main, marked, *whole))
            yield pd.DataFrame(rows, columns=["host", "page", "path", "token", "count", "chars", "main", "marked", "of_count", "of_chars"])

    schema = "host string, page long, path string, token long, count long, chars long, main boolean, marked boolean, of_count long, of_chars long"
    return stored(pages.mapInPandas(read, schema).dropDuplicates(["host", "page", "token"]), "blocks")


def template_blocks(pages: DataFrame, html: str = "html") -> DataFrame:
    """``host`` and ``fixed``, the hashes of the blocks that each host's template writes.

    Copies of a page count once. A class of blocks is the template's if most pages of the host
    have it or, outside articles, if its paths hold mostly blocks that several pages have. Pages
    that such classes would leave with little of their article, or with nothing, are near copies
    of each other; a block only stays in the template if the other pages bear it out.
    """
    source = pages.select("host", F.xxhash64(html).alias("page"), F.col(html).alias("html"))
    blocks = _host_blocks(source)
    # A vector is known by its length and a sum of hashes of its entries, of 48 bits so that it doesn't overflow.
    vector = F.sum(F.shiftright(F.xxhash64("page", "count"), 16)).alias("vector")
    tokens = blocks.groupBy("host", "token").agg(F.first("path").alias("path"), F.count("*").alias("pages"), F.sum("count").alias("blocks"), vector)
    tokens = stored(tokens, "tokens")
    of_host = source.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("of_host"))
    recurring = F.sum(F.when(F.col("pages") >= MIN_PAGES, F.col("blocks")).otherwise(0))
    paths = tokens.where(~F.contains("path", F.lit(_MAIN))).groupBy("host", "path").agg(recurring.alias("recurring"), F.sum("blocks").alias("all"))
    several = tokens.where(F.col("pages") >= MIN_PAGES).join(paths, ["host", "path"], "left")
    classes = several.groupBy("host", "pages", "vector").agg(F.sum("recurring").alias("recurring"), F.sum("all").alias("all"))
    by_path = F.coalesce(F.col("recurring") >= TEMPLATE_SHARE * F.col("all"), F.lit(False))
    valid = classes.join(of_host, "host").withColumn("by_path", by_path).where(by_path | (F.col("pages") > TEMPLATE_SHARE * F.col("of_host")))
    found = stored(several.select("host", "token", "pages", "vector").join(valid, ["host", "pages", "vector"]).select("host", "token", "of_host", "by_path"), "template")

    on_pages = stored(blocks.join(found, ["host", "token"]), "template")
    of_page = on_pages.where("main").groupBy("host", "page", "marked", "of_count", "of_chars").agg(F.sum("count").alias("count"), F.sum("chars").alias("chars"))
    copies = of_page.where("count = of_count or (marked and 2 * count > of_count and 2 * chars > of_chars)").select("host", "page")
    n_copies = copies.groupBy("host").agg(F.count("*").alias("copies"))
    borne_out = on_pages.join(copies.hint("merge"), ["host", "page"], "left_anti").groupBy("host", "token", "of_host", "by_path").agg(F.count("*").alias("pages"))
    others = F.col("of_host") - F.coalesce("copies", F.lit(0))
    fixed = borne_out.join(n_copies, "host", "left").where((F.col("pages") >= MIN_PAGES) & (F.col("by_path") | (F.col("pages") > TEMPLATE_SHARE * others)))
    templates = stored(fixed.groupBy("host").agg(F.collect_list("token").alias("fixed")), "templates")
    release(blocks, tokens, found, on_pages)
    return templates


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html", to: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each whole page; null and empty pages have an empty one.

    Pages without a valid address share a template. Repeated rows and any other columns are allowed.
    """
    hosts = pages.select(F.coalesce(F.try_parse_url(F.col(url), F.lit("HOST")), F.lit("")).alias("host"), F.col(url).alias("url"), F.col(html).alias("html"))
    templates = template_blocks(hosts)

    @F.pandas_udf("string")
    def extract(sources: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([main_text(s, frozenset(() if f is None else f)) for s, f in zip(sources, fixed, strict=True)], dtype=object)

    bound_batches(pages.sparkSession)
    host, fixed = free_name(pages, "_host"), free_name(pages, "_fixed")
    rows = pages.withColumn(host, F.coalesce(F.try_parse_url(F.col(url), F.lit("HOST")), F.lit("")))
    rows = rows.join(templates.toDF(host, fixed), host, "left")
    return rows.select(*pages.columns, extract(html, fixed).alias(to))
