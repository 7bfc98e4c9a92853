"""Documents as token-id files with keyed access.

``write_token_files`` sorts the documents by key into shards. A shard is one
file of raw little-endian ids of 16 or 32 bits, without separators, and one index file: a
minimal perfect hash with stored fingerprints maps each key to the place of its
documents in the shard. A manifest table names the files. ``read_documents``
finds documents by key: the manifest's key ranges give the shard, the hash the
offset, in constant time.

A task writes its files under names of its own and reports them in its result,
so a task that runs twice leaves files that no manifest names, never mixed ones.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptfeed.llm.mph import PerfectHash
from aptfeed.llm.storage import small_batches
from aptfeed.llm.tokens import word_encoder

NO_KEY = -(2**63)  # stands for a null key, which sorts first
READ_BYTES = 32 << 20  # neighbouring documents are read together up to this size
MANIFEST = "shard int, first_key long, last_key long, n_docs long, n_tokens long, id_bytes int, ids_file string, index_file string"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 2
) -> DataFrame:
    """Encode ``docs`` into a new ``folder`` on shared storage; returns the manifest.

    Documents are stored in ascending key order, each followed by ``end_id``. A
    null text is an empty one; a null key sorts first and is found under
    ``None``; rows that share a key are all kept, ordered by text. Other columns
    are ignored. An empty table gives an empty manifest.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        end = encoder.stored([end_id])
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        keys, sizes, out = [], [], None
        for batch in batches:
            if out is None:
                out = store.open_output_stream(f"{root}/{name}.ids")
            for k, t in zip(batch["k"], batch["t"], strict=True):
                ids = encoder.encode(t)
                out.write(ids)
                out.write(end)
                keys.append(k)
                sizes.append(len(ids) // encoder.width + 1)
        if out is None:
            return
        out.close()
        key_of, first = np.unique(np.array(keys, np.int64), return_index=True)
        index = PerfectHash.build(key_of)
        row = np.empty((len(key_of), 2), np.int64)  # the documents of a key: first, and one past the last
        row[index.slots(key_of)] = np.column_stack((first, np.append(first[1:], len(keys))))
        with store.open_output_stream(f"{root}/{name}.index") as f:
            f.write(index.to_bytes(rows=row, starts=np.concatenate(([0], np.cumsum(sizes)))))
        yield pd.DataFrame(
            [(shard, keys[0], keys[-1], len(keys), sum(sizes), encoder.width, f"{name}.ids", f"{name}.index")],
            columns=["shard", "first_key", "last_key", "n_docs", "n_tokens", "id_bytes", "ids_file", "index_file"],
        )

    spark = docs.sparkSession
    rows = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("k"), F.coalesce(text, F.lit("")).alias("t")
    )
    with small_batches(spark):
        rows.repartitionByRange("k").sortWithinPartitions("k", "t").mapInPandas(write, MANIFEST).write.parquet(
            os.path.join(folder, "manifest")
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shard of a folder that ``write_token_files`` filled."""
    return spark.read.schema(MANIFEST).parquet(os.path.join(folder, "manifest"))


class _Shards:
    """The shards of a folder in key order; keeps the index that was last used."""

    def __init__(self, folder: str, shards: pd.DataFrame):
        self._store, self._root = _open(folder)
        self._shards, self._at = shards, -1
        self._first = shards["first_key"].to_numpy()

    def find(self, keys: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """``keys`` ascending. Yields key, first id's place in all files, number of ids and the ids."""
        where = np.searchsorted(self._first, keys, "right") - 1
        for at in np.unique(where[where >= 0]):
            shard = self._shards.iloc[at]
            if at != self._at:
                with self._store.open_input_stream(f"{self._root}/{shard.index_file}") as f:
                    self._index, self._arrays = PerfectHash.from_bytes(f.read())
                self._at = at
            asked = keys[where == at]
            slots = self._index.slots(asked)
            found = asked[slots >= 0]
            rows, starts = self._arrays["rows"][slots[slots >= 0]], self._arrays["starts"]
            docs = np.concatenate([np.arange(a, b) for a, b in rows]) if len(rows) else np.zeros(0, np.int64)
            owners = np.repeat(found, rows[:, 1] - rows[:, 0]) if len(rows) else found
            with self._store.open_input_file(f"{self._root}/{shard.ids_file}") as f:
                i, width = 0, int(shard.id_bytes)
                while i < len(docs):
                    low = int(starts[docs[i]])
                    j = max(i + 1, int(np.searchsorted(starts[docs + 1], low + READ_BYTES // width, "right")))
                    data = f.read_at((int(starts[docs[j - 1] + 1]) - low) * width, low * width)
                    ids = np.frombuffer(data, f"<u{width}").astype("<u4")
                    for d, k in zip(docs[i:j], owners[i:j], strict=True):
                        a, b = int(starts[d]), int(starts[d + 1])
                        yield int(k), int(shard.base) + a, b - a, ids[a - low : b - low]
                    i = j


def read_documents(
    keys: DataFrame, folder: str, columns: str = "ids array<long>", make: Callable[[np.ndarray], tuple] | None = None
) -> DataFrame:
    """The stored documents whose key is in the first column of ``keys``.

    Returns ``key``, ``start`` (number of ids before the document in all
    shards), ``n_tokens`` and ``columns``, which ``make`` computes from the
    document's ids; by default these themselves. A key that isn't stored
    gives no row; one stored several times gives a row for each document.
    """
    spark = keys.sparkSession
    shards = read_manifest(spark, folder).orderBy("shard").toPandas()  # one row per file
    shards["base"] = shards["n_tokens"].cumsum() - shards["n_tokens"]
    names = [c.split()[0] for c in columns.split(", ")]
    make = make or (lambda ids: (ids.astype(np.int64),))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = _Shards(folder, shards)
        for batch in batches:
            rows = [(k, at, n, *make(ids)) for k, at, n, ids in files.find(batch["k"].to_numpy(np.int64))]
            yield pd.DataFrame(rows, columns=["k", "start", "n_tokens", *names])

    asked = keys.select(F.coalesce(F.col(keys.columns[0]).cast("long"), F.lit(NO_KEY)).alias("k")).distinct()
    found = (
        asked.repartitionByRange("k").sortWithinPartitions("k").mapInPandas(read, f"k long, start long, n_tokens long, {columns}")
    )
    return found.select(F.expr(f"nullif(k, {NO_KEY})").alias("key"), "start", "n_tokens", *names)


def ids_checksum(ids: np.ndarray) -> tuple[int]:
    """The unsigned CRC-32 of a document's ids as little-endian 32-bit integers."""
    return (zlib.crc32(ids),)
