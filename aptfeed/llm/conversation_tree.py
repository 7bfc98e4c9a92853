"""The tree of all beginnings that conversations share.

A conversation may be given as a splice: the first turns of another one, then its
own from the same place on. Such a conversation is never put together. Each stored
turn has a fingerprint of its conversation up to there, and two fingerprints make
that of one stretch after another: ``(beginning, n more turns)`` becomes
``beginning * BASE**n + more`` modulo a prime. So the fingerprints of a splice come
from those of its two sources, by arithmetic alone.

Beginnings with one fingerprint form a node of the tree. They are compared by what
they refer to: the digest of the stored turn they end in, and the node before it.
Should two different beginnings meet in one fingerprint, all is done again with
another base.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.llm.storage import release, stored

PRIME = (1 << 127) - 1
BASES = (0x3C6EF372FE94F82BA54FF53A5F1D36F1, 0x1B873593CC9E2D51510E527FADE682D1, 0x243F6A8885A308D313198A2E03707344)
NONE = bytes(16)  # the fingerprint of no turns
DEPTHS = 10_000  # a long conversation is summed in pieces of so many turns
IDS = 1 << 16  # ids that are joined to one text before hashing
NODE = ["depth", "fingerprint"]


def _number(b: bytes) -> int:
    return int.from_bytes(b[:16], "big") % PRIME


def _fingerprinted(turns: DataFrame, base: int) -> DataFrame:
    """Number the turns of each conversation and give each the fingerprint of all up to it.

    Turns are dealt to tasks by their order, so that a long conversation spreads over
    many. Each task reports what it has of its last conversation, for the tasks after it.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, now, count, value = TaskContext.get().partitionId(), None, 0, 0
        for rows in batches:
            found = []
            for conv, content in zip(rows["conv_id"], rows["content"], strict=True):
                if conv != now:
                    now, count, value = conv, 0, 0
                count, value = count + 1, (value * base + _number(content)) % PRIME
                found.append((count, value.to_bytes(16, "big")))
            yield rows.assign(task=task, no=[f[0] for f in found], whole=[f[1] for f in found])
        if now is not None:
            yield pd.DataFrame({"conv_id": [now], "content": [None], "bytes": [0], "task": [task], "no": [count], "whole": [value.to_bytes(16, "big")]})

    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", text("role").alias("role"), text("text").alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id",
        F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("content"),
        F.octet_length("text").cast("long").alias("bytes"),
    )
    scanned = stored(rows.mapInPandas(scan, "conv_id long, content binary, bytes long, task int, no long, whole binary"), "turns")

    before, carried = None, []
    for r in sorted(scanned.where("content IS NULL").select("task", "conv_id", "no", "whole").collect()):  # one row a task at most
        if before:
            carried.append((r.task, *before))
        if before and before[0] == r.conv_id:
            whole = (_number(before[2]) * pow(base, r.no, PRIME) + _number(r.whole)) % PRIME
            before = (r.conv_id, before[1] + r.no, whole.to_bytes(16, "big"))
        else:
            before = (r.conv_id, r.no, bytes(r.whole))
    earlier = turns.sparkSession.createDataFrame(carried, "task int, conv_id long, earlier long, head binary")
    joined = scanned.where("content IS NOT NULL").join(F.broadcast(earlier), ["task", "conv_id"], "left")
    out = stored(
        joined.select(
            "conv_id",
            (F.col("no") + F.coalesce("earlier", F.lit(0))).alias("no"),
            _spliced(base)("whole", "no", F.coalesce("head", F.lit(NONE)), F.lit(NONE), "content")["fingerprint"].alias("whole"),
            "content",
            "bytes",
        ),
        "turns",
    )
    release(scanned)
    return out


def _spliced(base: int):
    """The fingerprint after ``n`` turns follow ``head`` in place of ``replaced``, and that of one turn less."""
    back = pow(base, -1, PRIME)

    @F.pandas_udf("fingerprint binary, parent binary")
    def spliced(whole: pd.Series, n: pd.Series, head: pd.Series, replaced: pd.Series, content: pd.Series) -> pd.DataFrame:
        found = []
        for w, k, h, r, c in zip(whole, n, head, replaced, content, strict=True):
            value = _number(w) if h == r else ((_number(h) - _number(r)) * pow(base, int(k), PRIME) + _number(w)) % PRIME
            found.append((value.to_bytes(16, "big"), ((value - _number(c)) * back % PRIME).to_bytes(16, "big")))
        return pd.DataFrame(found, columns=["fingerprint", "parent"])

    return spliced


def _beginnings(turns: DataFrame, splices: DataFrame, base: int) -> DataFrame:
    """Each beginning of each conversation of ``splices``, that of no turns included."""
    length = turns.groupBy("conv_id").agg(F.max("no").alias("n"))
    at = lambda names: turns.select(*(F.col(a).alias(b) for a, b in names.items()))
    plan = (
        splices.join(length.select(F.col("conv_id").alias("head_id"), F.col("n").alias("head_n")), "head_id", "left")
        .join(length, "conv_id", "left")
        .select("conv_id", "head_id", "head_turns", F.least("head_turns", F.coalesce("head_n", F.lit(0))).alias("taken"), F.coalesce("n", F.lit(0)).alias("n"))
        .withColumn("total", F.col("taken") + F.greatest(F.col("n") - F.col("head_turns"), F.lit(0)))
        .join(at({"conv_id": "head_id", "no": "taken", "whole": "head"}), ["head_id", "taken"], "left")
        .join(at({"conv_id": "conv_id", "no": "head_turns", "whole": "replaced"}), ["conv_id", "head_turns"], "left")
        .fillna({"total": 0})
    )
    plan = stored(plan, "splices")
    none = F.lit(NONE)
    first = plan.select("conv_id", "head_id", "taken", "total").join(at({"conv_id": "head_id", "no": "no", "whole": "whole", "content": "content", "bytes": "bytes"}), "head_id").where("no <= taken")
    own = plan.drop("n", "head_id").join(turns, "conv_id").where("no > head_turns")
    parts = first.select("conv_id", "total", F.col("no").alias("depth"), "whole", F.lit(0).cast("long").alias("more"), none.alias("head"), none.alias("replaced"), "content", "bytes").union(
        own.select(
            "conv_id", "total", (F.col("no") - F.col("head_turns") + F.col("taken")).alias("depth"), "whole", (F.col("no") - F.col("head_turns")).alias("more"),
            F.coalesce("head", none).alias("head"), F.coalesce("replaced", none).alias("replaced"), "content", "bytes",
        )
    )
    made = parts.withColumn("made", _spliced(base)("whole", "more", "head", "replaced", "content"))
    found = made.select("conv_id", "depth", "made.fingerprint", "made.parent", "content", "bytes", (F.col("depth") == F.col("total")).alias("last"))
    root = plan.select("conv_id", F.lit(0).cast("long"), none, F.lit(None).cast("binary"), F.lit(None).cast("binary"), F.lit(0).cast("long"), F.col("total") == 0)
    found = stored(found.union(root), "beginnings")
    release(plan)
    return found


def _below(nodes: DataFrame) -> DataFrame:
    """Add what a node and those under it with the same smallest conversation save together."""
    piece = F.floor(F.col("depth") / DEPTHS)
    up = "PARTITION BY conv_id {} ORDER BY {} DESC"
    cut = nodes.withColumn("piece", piece)
    within = cut.withColumn("own", F.expr(f"sum(saved) OVER ({up.format(', piece', 'depth')})"))
    deeper = cut.groupBy("conv_id", "piece").agg(F.sum("saved").alias("all"))
    deeper = deeper.selectExpr("conv_id", "piece", f"sum(all) OVER ({up.format('', 'piece')}) - all AS deeper")
    return within.join(deeper, ["conv_id", "piece"]).withColumn("own", F.col("own") + F.col("deeper")).drop("piece", "deeper")


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids of the conversations that end there, in ascending order.

    Ids are joined in ranges first, so that a node where very many end costs its task few rows.
    """
    ranges = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, None
        for rows in batches:
            found = []
            for depth, fingerprint, ids in rows.itertuples(index=False):
                if node == (depth, fingerprint):
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    found.append((*node, sha.hexdigest()))
                node, sha = (depth, fingerprint), hashlib.sha256(ids.encode())
            yield pd.DataFrame(found, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=[*NODE, "ends_sha256"])

    rows = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
    return rows.mapInPandas(hashed, "depth long, fingerprint binary, ends_sha256 string")


def whole_conversations(turns: DataFrame) -> DataFrame:
    """Splices that leave every conversation as it is."""
    return turns.where("conv_id IS NOT NULL").select("conv_id", F.col("conv_id").alias("head_id"), F.lit(0).cast("long").alias("head_turns")).distinct()


def conversation_tree(turns: DataFrame, splices: DataFrame | None = None, bases: tuple[int, ...] = BASES) -> DataFrame:
    """One row for each different beginning of the conversations in ``splices``.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other
    columns are ignored, and so are rows without a ``conv_id``. Turns are taken by
    ``turn``, null first, equal ones by role and text; null roles and texts count as empty.
    ``splices`` has one row for each conversation: ``conv_id``, ``head_id`` and
    ``head_turns``, the number of first turns that come from ``head_id``. A shorter or
    missing ``head_id`` gives what it has. Without ``splices``, conversations stay as they are.

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``, the turns
    of the beginning; ``parent_conv_id``, the same for one turn less; ``n_convs``, the
    conversations that begin so; ``n_children``, the different next turns; ``n_leaves``,
    the beginnings in this part of the tree that nothing continues; ``saved_bytes``, the
    bytes of text that storing this part of the tree once saves; ``ends_sha256``, the
    SHA-256 of the comma-joined ids of the conversations that end here. No conversations give no rows.
    """
    splices = whole_conversations(turns) if splices is None else splices
    for base in bases:
        numbered = _fingerprinted(turns, base)
        starts = _beginnings(numbered, splices, base)
        release(numbered)
        # Rows with equal fingerprints, but another last turn or parent, stay apart here ...
        nodes = stored(starts.groupBy(*NODE, "parent", "content", "bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "nodes")
        # ... and thus show that the base doesn't tell all beginnings apart.
        if nodes.groupBy(*NODE).count().where("count > 1").isEmpty():
            break
        release(starts, nodes)
    else:
        raise RuntimeError("different conversations have one fingerprint with every base")

    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("fingerprint")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, NODE, "left").fillna({"n_children": 0}).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
    summed = stored(_below(counted), "nodes")
    # Beginnings that a conversation shares with a smaller one lead to the nodes of its own.
    branches = summed.groupBy("conv_id").agg(F.min("depth").alias("from"), F.sum("saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    passed = starts.select("conv_id", *NODE).join(branches, "conv_id").where("depth < from AND (saved > 0 OR leaves > 0)")
    passed = passed.groupBy(*NODE).agg(F.sum("saved").alias("more"), F.sum("leaves").alias("more_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("fingerprint").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    own_leaf = branches.select("conv_id", "leaves")
    tree = (
        summed.join(parents, ["depth", "parent"], "left")
        .join(own_leaf, "conv_id")
        .join(passed, NODE, "left")
        .join(_hashed_ids(starts.where("last")), NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("own") + F.coalesce("more", F.lit(0))).alias("saved_bytes"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
    result = stored(tree, "conversation-tree")
    release(starts, nodes, summed)
    return result
