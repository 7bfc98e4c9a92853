"""The operators with production settings, over whole stored tables.

Each function takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptfeed.llm import (
    common_lines,
    decontaminate,
    language_id,
    main_text,
    mixing,
    near_duplicates,
    repeated_passages,
    secrets,
    similar_vectors,
    token_files,
    toxicity,
)
from aptfeed.session import new_run_dir
from aptfeed.sources.tables import read_table


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, then look each one up in the files and return its place and checksum."""
    return encoded(read_table(spark, folder, "documents"))


def encoded(docs: DataFrame) -> DataFrame:
    """``docs`` in new token files, and each document's place and checksum as read back from them."""
    spark = docs.sparkSession
    files = new_run_dir(spark, "token-files")
    token_files.write_token_files(docs, files, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = token_files.read_documents(docs.select("doc_id"), files, "ids_crc32 long", token_files.ids_checksum)
    return found.withColumnRenamed("key", "doc_id")


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return mixing.words_taken(*mixing.mix(read_table(spark, folder, "documents"))).withColumnRenamed("key", "doc_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    hits = decontaminate.benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    h = F.col("benchmark_hits")
    return hits.select("doc_id", h["n_words"].alias("n_words"), h["n_hit"].alias("n_hit"), h["items"].alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumnRenamed("id", "doc_id").withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _held_out(key: str):
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model from the labels that aren't held out for measuring it."""
    return toxicity.train_toxicity(docs, labels.where(~_held_out("doc_id")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model trained on the labels that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(docs, read_table(spark, folder, "labels")), to="score")
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label, and the group of each."""
    found = similar_vectors.similar_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumnRenamed("id", "vec_id").withColumn("kept", F.col("vec_id") == F.col("component_id"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that five sources or more have."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return common_lines.without_common_lines(docs)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    text, cut = F.coalesce("text", F.lit("")), F.col("repeats")
    size = F.octet_length(text).cast("long")
    kept = F.coalesce(cut["kept"], text.cast("binary"))
    return repeated_passages.without_repeats(docs).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length(kept)).alias("n_removed"),
        F.coalesce(F.size(cut["spans"]), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    docs = secrets.with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = main_text.with_main_text(read_table(spark, folder, "pages"), to="text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _unseen(key: str):
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model trained on three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.train_language(docs.where(~_unseen("doc_id")))
    found = language_id.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _unseen("doc_id").alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score", "language.sure")
