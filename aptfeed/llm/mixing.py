"""Mix sources to target weights, word for word.

The documents of a source, laid end to end, are packed into blocks of a fixed
number of words; those of a small source are shorter, so that it meets its target too. The mix is a row of slots in output shards, each taking one
block. For each slot a source is drawn by weight, which gives every shard
multinomial counts; draws beyond a source's quota go to the sources that fell
short, so the totals are exact. A source's slots are numbered through, and a
pseudorandom permutation of its block numbers maps each to a block. Every block
is thus taken equally often, give or take one. Blocks and slots meet in a join on the
block number.

Only DataFrame functions are used, and no source is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aptfeed.llm.storage import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
LEAST_BLOCKS = 16  # that a source is cut in, if it has as many words
SHARD_SLOTS = 4096
PARTS = 1024  # of a source, for running totals
CELLS = 4096  # of the line on which sources are drawn; more if there are more sources
# Primes of about 2^40, spread out.
STEPS = (1229291370833, 1359071113879, 1488850856921, 1618630599979, 1748410343021, 1878190086077, 2007969829133, 2137749572171)
_WIDE = "decimal(38,0)"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source; ``sizes`` has ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights``, repeating. They
    share ``share`` times all words, but none gives more than ``most`` times its
    own; what is over goes to the others by weight until none is above.

    All uncapped sources give the same per weight. Counting more and more of them
    as capped, those with the least room for their weight first, that rate rises
    up to the right number and falls after it; so the highest is the right one.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("n") % len(weights) + 1).cast("int"))
    rows = (
        sizes.withColumn("n", F.row_number().over(order) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("room", most * F.col("source_size"))
    )
    filled = Window.orderBy(F.col("room") / F.col("weight"), "n")
    everything = Window.partitionBy()
    rest = F.sum("weight").over(everything) - F.sum("weight").over(filled) + F.col("weight")
    before = F.sum("room").over(filled) - F.col("room")
    rate = (share * F.sum("source_size").over(everything) - before) / rest
    rows = rows.withColumn("rate", rate).withColumn("rate", F.max("rate").over(everything))
    target = F.least("room", F.col("rate") * F.col("weight"))
    return rows.select("source", "n", "source_size", target.alias("target"))


def _running(rows: DataFrame, group: str, part: Column, order: list, size: str) -> DataFrame:
    """``before``: the sum of ``size`` over the earlier rows of ``group``, by way of the sums of its parts."""
    rows = rows.withColumn("part", part)
    parts = rows.groupBy(group, "part").agg(F.sum(size).alias("in_part"))
    parts = parts.withColumn(
        "parts_before", F.sum("in_part").over(Window.partitionBy(group).orderBy("part")) - F.col("in_part")
    ).drop("in_part")
    inside = F.sum(size).over(Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("inside", F.coalesce(inside, F.lit(0)))
        .join(parts, [group, "part"])
        .withColumn("before", F.col("parts_before") + F.col("inside"))
        .drop("part", "inside", "parts_before")
    )


def _permuted(i: Column, n: Column, key: Column) -> Column:
    """``i`` in ``0 .. n-1`` moved by a pseudorandom one-to-one map that ``key`` chooses.

    The map is ``i * step + shift (mod n)``. It is one-to-one as the step is a
    prime above ``n``, and so shares no factor with it.
    """
    step = F.element_at(F.array(*map(F.lit, STEPS)), (F.pmod(F.xxhash64(key), F.lit(len(STEPS))) + 1).cast("int"))
    shift = F.pmod(F.xxhash64(key, F.lit(1)), n)
    return F.pmod(i.cast(_WIDE) * step.cast(_WIDE) + shift, n.cast(_WIDE)).cast("long")


def _draw_slots(sources: DataFrame, seed: int) -> DataFrame:
    """One row per slot of the mix: ``shard``, ``slot``, the source ``n`` and ``k``, its number among the source's slots.

    ``sources`` has ``n`` and ``quota``. The line from 0 to 1 is cut by quota; a
    slot's draw falls into one source's part. Cells of the line make the match an
    equality join.
    """
    spark = sources.sparkSession
    total, count = sources.agg(F.coalesce(F.sum("quota"), F.lit(0)), F.count("*")).first()
    n_cells = max(CELLS, count)
    upto = F.sum("quota").over(Window.orderBy("n"))
    line = sources.where("quota > 0").select(
        "n", "quota", ((upto - F.col("quota")) / total).alias("low"), (upto / total).alias("high")
    )
    cells = line.withColumn(
        "cell", F.explode(F.expr(f"sequence(floor(low * {n_cells}), least(floor(high * {n_cells}), {n_cells - 1}))"))
    )
    slots = spark.range(total).select(
        F.col("id").alias("slot"),
        F.floor(F.col("id") / SHARD_SLOTS).alias("shard"),
        (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / F.lit(2.0**53)).alias("u"),
    )
    drawn = (
        slots.withColumn("cell", F.floor(F.col("u") * n_cells))
        .join(cells, "cell")
        .where("u >= low and u < high")
        .select("slot", "shard", "n", "quota")
    )
    counts = drawn.groupBy("n", "shard").agg(F.count("*").alias("count"))
    counts = _running(counts, "n", F.floor(F.col("shard") / PARTS), ["shard"], "count").select("n", "shard", "before")
    here = F.row_number().over(Window.partitionBy("n", "shard").orderBy("slot")) - 1
    numbered = drawn.withColumn("here", here).join(counts, ["n", "shard"]).withColumn("k", F.col("before") + F.col("here"))
    numbered = stored(numbered.select("slot", "shard", "n", "k", "quota"), "slots")

    # Slots beyond their source's quota, numbered through, and the places that other sources have left.
    had = sources.join(numbered.groupBy("n").agg(F.count("*").alias("had")), "n", "left").na.fill(0, ["had"])
    over, under = F.greatest(F.col("had") - F.col("quota"), F.lit(0)), F.greatest(F.col("quota") - F.col("had"), F.lit(0))
    order = Window.orderBy("n")
    had = had.select("n", "had", over.alias("over"), under.alias("under"), F.sum(over).over(order).alias("o"), F.sum(under).over(order).alias("d"))
    places = had.where("under > 0").select(
        F.col("n").alias("to"), "had", F.posexplode(F.expr("sequence(d - under, d - 1)")).alias("extra", "place")
    )
    moved = (
        numbered.where("k >= quota")
        .join(had.select("n", (F.col("o") - F.col("over")).alias("first")), "n")
        .withColumn("place", F.col("first") + F.col("k") - F.col("quota"))
        .join(places, "place")
        .select("slot", "shard", F.col("to").alias("n"), (F.col("had") + F.col("extra")).alias("k"))
    )
    return numbered.where("k < quota").select("slot", "shard", "n", "k").union(moved)


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan a mix of ``docs``; returns its slots, its pieces and the sources.

    * slots: ``slot``, ``shard``, ``n`` (source number), ``round`` (how often the source has been gone through) and ``block``;
    * pieces: the part of each document in each block: ``key``, ``digest``, ``copy``, ``n``, ``size``, ``block``,
      ``first`` (word of the document) and ``length``; one row with a null block for a document without words;
    * sources: ``source``, ``n``, ``source_size``, ``target`` and ``width``, the words of its blocks.

    A null text has no words; a null source is a source. Rows that share a key
    are told apart by ``digest``, and equal rows by ``copy``. Reruns on equal
    rows give the same mix. An empty table gives three empty ones.
    """
    rows = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), F.xxhash64(source, text).alias("digest")
    )
    rows = stored(rows, "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    width = F.greatest(F.lit(1), F.least(F.lit(block_words), F.ceil(F.col("source_size") / LEAST_BLOCKS))).cast("long")
    sources = stored(source_targets(sizes, weights, share, most).withColumn("width", width), "sources")
    blocks = F.ceil(F.col("source_size") / F.col("width"))
    quotas = sources.select("n", blocks.alias("blocks"), F.round(F.col("target") / F.col("width")).cast("long").alias("quota"))

    slots = _draw_slots(quotas.select("n", "quota"), seed).join(quotas.select("n", "blocks"), "n")
    turn = F.floor(F.col("k") / F.col("blocks"))
    slots = slots.select(
        "slot", "shard", "n", turn.alias("round"), _permuted(F.col("k") % F.col("blocks"), F.col("blocks"), F.hash(F.lit(seed), "n", turn)).alias("block")
    )

    placed = rows.join(sources.select("source", "n", "width"), rows["source"].eqNullSafe(sources["source"])).drop("source")
    copy = F.row_number().over(Window.partitionBy("key", "digest").orderBy("size"))
    placed = _running(placed.withColumn("copy", copy), "n", F.pmod(F.xxhash64("key"), F.lit(PARTS)), ["key", "digest", "copy"], "size")
    reach = F.sequence(F.floor(F.col("before") / F.col("width")), F.floor((F.col("before") + F.col("size") - 1) / F.col("width")))
    start = F.greatest(F.col("block") * F.col("width") - F.col("before"), F.lit(0))
    end = F.least((F.col("block") + 1) * F.col("width") - F.col("before"), F.col("size"))
    pieces = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, reach))).select(
        "key", "digest", "copy", "n", "size", "block", start.alias("first"), (end - start).alias("length")
    )
    return slots, pieces, sources


def words_taken(slots: DataFrame, pieces: DataFrame, sources: DataFrame) -> DataFrame:
    """For each document ``key``, ``size``, ``source_size``, ``target`` and ``taken``, the words that the mix takes of it."""
    times = slots.groupBy("n", "block").agg(F.count("*").alias("times"))
    taken = F.coalesce(F.sum(F.col("length") * F.col("times")), F.lit(0)).alias("taken")
    by_doc = pieces.join(times, ["n", "block"], "left").groupBy("key", "digest", "copy", "n", "size").agg(taken)
    return by_doc.join(sources, "n").select("key", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **how) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document comes once for each round in which any of its blocks is taken, so
    up to ``most`` times. If all of its words are taken in a round, the text is as
    given; else it holds the taken words in order, with one space between them.
    Documents without words aren't taken. Other columns may have any name. Arguments are those of ``mix``.
    """
    slots, pieces, _ = mix(docs, key=key, text=text, source=source, **how)
    parts = (
        pieces.join(slots.select("n", "block", "round"), ["n", "block"])
        .groupBy("key", "digest", "copy", "size", "round")
        .agg(F.sum("length").alias("_taken"), F.array_sort(F.collect_list(F.struct("first", "length"))).alias("_parts"))
        .withColumn("_whole", F.col("_taken") == F.col("size"))
        .withColumn("_parts", F.when(~F.col("_whole"), F.col("_parts")))
    )
    of, nth, whole, taken = (free_name(docs, c) for c in ("_of", "_nth", "_whole", "_parts"))
    parts = parts.select(F.col("key").alias("_key"), F.col("digest").alias("_digest"), F.col("copy").alias("_copy"), F.col("_whole").alias(whole), F.col("_parts").alias(taken))
    rows = docs.withColumn(of, F.xxhash64(source, text))
    rows = rows.withColumn(nth, F.row_number().over(Window.partitionBy(key, of).orderBy(F.lit(0))))
    same = rows[key].eqNullSafe(parts["_key"]) & (rows[of] == parts["_digest"]) & (rows[nth] == parts["_copy"])
    # The words are an element of an array, so that they are found once and not for every part.
    words = F.array(F.regexp_extract_all(rows[text], F.lit(WORD), F.lit(0)))
    part = lambda w: lambda p: F.slice(w, (p["first"] + 1).cast("int"), p["length"].cast("int"))
    cut = F.element_at(F.transform(words, lambda w: F.array_join(F.flatten(F.transform(taken, part(w))), " ")), 1)
    mixed = F.when(F.col(whole), rows[text]).otherwise(cut).alias(text)
    return rows.join(parts, same).select(*(mixed if c == text else rows[c] for c in docs.columns))
