"""Link embeddings of one label whose cosine is high, by counting collisions of projections.

A random projection turns vectors into numbers that can be sorted; near vectors
come near each other in almost every one. Cells of several sorted projections give
a table's buckets, and many tables make sure that a near pair meets. In a bucket, a
window is laid round each vector in ``COUNTED`` further projections. Pairs that lie
in each other's windows often enough are verified by their cosine.

Equal vectors are one from the start. A crowded bucket is cut into blocks, and each
two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.llm.components import connected_components
from aptfeed.llm.mph import mix64
from aptfeed.llm.storage import stored

TABLES, JOINED = 32, 10  # tables, and projections whose cells make a bucket
CELL = 6.0  # width of a cell, in standard deviations of a near pair's difference
COUNTED = 24
WINDOW = 2.0  # half the width, likewise: a near pair collides in 95 of 100 projections
NEEDED = 17  # collisions that all but one in 100,000 near pairs have
BLOCK = 1024  # vectors of a bucket that meet in one task
PAIRS = 1 << 16  # that are compared at a time

HASHED = "id long, label long, size int, unit binary, keys array<long>, near binary"


def _spread(cosine: float) -> float:
    """The standard deviation of a projection's difference for two unit vectors of this cosine."""
    return float(np.sqrt(2 - 2 * cosine))


def _hashed(batches: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes = np.array([0 if v is None else len(v) for v in batch["vector"]])
        for size in np.unique(sizes[sizes > 0]):
            rows = batch[sizes == size]
            unit = np.array([np.array(v, dtype=float) for v in rows["vector"]])
            length = np.sqrt((unit * unit).sum(1))
            usable = np.isfinite(length) & (length > 0)
            rows, unit = rows[usable], unit[usable] / length[usable, None]
            if not len(rows):
                continue
            rng = np.random.default_rng(int(size))
            cells, near = rng.standard_normal((size, TABLES * JOINED)), rng.standard_normal((size, COUNTED))
            at = np.floor(np.einsum("ij,jk->ik", unit, cells) / (CELL * _spread(cosine)) + rng.random(TABLES * JOINED))
            keys = rows["label"].to_numpy(np.int64)[:, None] * 1_000_003 + np.arange(TABLES) * 1009 + size
            for k in range(JOINED):
                keys = mix64(keys.view(np.int64) + at[:, k::JOINED].astype(np.int64), k).view(np.int64)
            yield pd.DataFrame(
                {
                    "id": rows["id"],
                    "label": rows["label"],
                    "size": size,
                    "unit": [u.tobytes() for u in unit],
                    "keys": list(keys),
                    "near": [x.astype(np.float32).tobytes() for x in np.einsum("ij,jk->ik", unit, near)],
                }
            )


def _links_within(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between rows of equal ``cell``, which are next to each other: their number for each id, and a root of linked ids."""
    cell = rows["cell"].to_numpy()
    unit = [np.frombuffer(x) for x in rows["unit"]]
    width = max(map(len, unit), default=0)
    unit = np.array([u if len(u) == width else np.pad(u, (0, width - len(u))) for u in unit])
    near = np.frombuffer(b"".join(rows["near"]), np.float32).reshape(-1, COUNTED)
    keys, table = np.array(rows["keys"].tolist()), rows["table"].to_numpy()
    block, lone, copies = rows["block"].to_numpy(), rows["lone"].to_numpy(), rows["copies"].to_numpy()
    count, root, found = np.zeros(len(rows), np.int64), np.arange(len(rows)), []

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        a, b = (x[(np.abs(near[a] - near[b]) <= WINDOW * _spread(cosine)).sum(1) >= NEEDED] for x in (a, b))
        once = (keys[a] == keys[b]).argmax(1) == table[a]  # pairs that meet in several tables count in the first
        a, b = a[once], b[once]
        linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
        found.append((a[linked], b[linked]))

    some: list[np.ndarray] = []
    step, at = 1, np.arange(len(rows) - 1)
    while len(at):
        at = at[at + step < len(rows)]
        at = at[cell[at] == cell[at + step]]
        meet = at[lone[at] | (block[at] != block[at + step])]  # two blocks: only pairs across them
        some.append(np.column_stack((meet, meet + step)))
        step += 1
        if sum(map(len, some)) >= PAIRS or not len(at):
            compare(*np.concatenate(some).T)
            some = []
    if not found:
        return pd.DataFrame({"id": [], "links": [], "root": []})
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    np.add.at(count, a, copies[b])
    np.add.at(count, b, copies[a])
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            break
    ids, any_ = rows["id"].to_numpy(), count > 0
    return pd.DataFrame({"id": ids[any_], "links": count[any_], "root": ids[root[any_]]})


def similar_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98
) -> DataFrame:
    """For each row ``id``, ``n_links`` (other rows linked directly) and ``component_id`` (smallest id reached).

    Rows are linked if their labels are equal and the cosine of their vectors is at
    least ``cosine``. Vectors that are null, empty or zero, or that hold null or non-finite
    values, and rows with a null label, are linked with nothing; vectors of different length
    neither. Rows with a null key are left out.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _hashed(batches, cosine)

    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    rows = rows.where("id is not null")
    good = rows.where("label is not null and vector is not null and forall(vector, x -> x is not null)")
    hashed = stored(good.mapInPandas(read, HASHED), "vectors")
    same = ["label", "size", "unit"]
    first = stored(hashed.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")
    alone = hashed.join(first.select(F.col("first").alias("id"), "copies"), "id").select("id", "copies", "unit", "near", "keys")

    buckets = alone.select("id", F.posexplode("keys").alias("table", "key"))
    crowd = buckets.groupBy("table", "key").agg(F.count("*").alias("members")).where("members > 1")
    met = buckets.join(crowd, ["table", "key"]).withColumn("blocks", F.ceil(F.col("members") / BLOCK))
    met = met.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    # With one block there is one task; else one for each two blocks and one for each alone.
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    met = met.select("id", "table", "block", (low == high).alias("lone"), F.xxhash64("table", "key", low, high).alias("cell"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat((rest, batch), ignore_index=True)
            whole = int(np.searchsorted(rest["cell"].to_numpy(), rest["cell"].iloc[-1])) if len(rest) else 0
            if whole:
                yield _links_within(rest.iloc[:whole].reset_index(drop=True), cosine)
                rest = rest.iloc[whole:].reset_index(drop=True)
        if rest is not None and len(rest):
            yield _links_within(rest, cosine)

    links = met.join(alone, "id").repartition("cell").sortWithinPartitions("cell").mapInPandas(link, "id long, links long, root long")
    links = stored(links, "links", 4000)
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    direct = links.groupBy("id").agg(F.sum("links").alias("links"))
    of_first = (
        first.join(direct.withColumnRenamed("id", "first"), "first", "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    )
    known = hashed.select("id", *same).join(of_first, same).select("id", "n_links", "component_id")
    return rows.select("id").join(known, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
