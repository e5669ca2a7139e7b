"""The pipeline from documents to pieces, on a small table made for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from corpora import WORDS, documents, sentence


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(9)
    long, copy = sentence(rng, 120), sentence(rng, 30)
    texts = [None, "", "12 34", long, long + " end", copy, copy, copy, *(sentence(rng, 50) for _ in range(60))]
    documents(spark, texts, ["a", "b", None], ["en"]).selectExpr("doc_id", "text", "source", "lang", "length(text) AS n_chars", "size").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns or k == len(corpus_pipeline.STAGES) - 1
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    everything = set(range(len(texts)))
    assert kept[0] == everything - {0, 1, 2}
    assert kept[1] == kept[0] - {5, 6}
    assert kept[2] == kept[1] - {4}
    assert kept[3] == kept[4] <= kept[2]
    assert docs.where("n_pieces = 0").isEmpty() and len(WORDS) == len(set(WORDS))


def test_run_on_an_empty_table(spark, tmp_path):
    documents(spark, ["x"]).selectExpr("doc_id", "text", "source", "lang", "length(text) AS n_chars").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
