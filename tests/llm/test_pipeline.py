"""The whole corpus pipeline on a small made-up table with odd rows."""

import os

import pytest

import corpus_pipeline
from tests.llm.rows import documents, sentence

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_stages_drop_what_they_should(spark, scratch):
    toxic = [(100 + i, f"{sentence(100 + i, 20)} vrotzik {sentence(200 + i, 20)}", "s0", "en", None) for i in range(40)]
    clean = [(200 + i, sentence(300 + i, 60), f"s{i % 3}", "en", None) for i in range(40)]
    docs = documents(spark).union(spark.createDataFrame(toxic + clean, documents(spark).schema)).selectExpr("*", "doc_id AS _toxicity")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(r[0], int(r[0] < 200)) for r in toxic + clean] + [(None, 1), (0, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, clean[0][1]), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, table = {}, docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, table, scratch).write.parquet(f"{scratch}/{name}")
        table = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r.doc_id for r in table.collect()}
        assert table.columns == docs.columns
    whole = {r.doc_id for r in docs.collect()}
    assert whole - kept["toxicity"] == {r[0] for r in toxic}
    assert kept["toxicity"] - kept["near_duplicates"] == {4, 5, 7, 8}
    assert kept["near_duplicates"] - kept["decontamination"] == {200}

    placed = corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()
    assert {r.doc_id for r in placed} <= kept["decontamination"] and len(placed) > 30
