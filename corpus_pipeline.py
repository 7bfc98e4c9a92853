"""From raw documents to a tokenised training mix, in five stages.

Each stage reads what the one before it wrote. All but the last return documents
with the columns that they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptfeed.llm import queries
from aptfeed.llm.decontaminate import without_contaminated
from aptfeed.llm.mixing import mixed_documents
from aptfeed.llm.near_duplicates import without_near_duplicates
from aptfeed.llm.storage import free_name
from aptfeed.llm.toxicity import with_toxicity
from aptfeed.session import new_run_dir
from aptfeed.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = queries.toxicity_model(docs, read_table(spark, folder, "labels"))
    toxicity = free_name(docs, "_toxicity")
    return with_toxicity(docs, model, to=toxicity).where(F.col(toxicity) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the training mix: each source in proportion to its weight, some documents twice and some in part."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as token files with a key index; returns each document's place in them."""
    return queries.encoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; the result is that of the last."""
    out, docs = new_run_dir(spark, "corpus"), read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = os.path.join(out, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
