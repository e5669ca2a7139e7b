"""Text quality: accuracy on held-out labels, and tables without texts or labels."""

from __future__ import annotations

import os
import re

import numpy as np
from corpora import ODD_TEXTS, documents
from pyspark.sql import Window
from pyspark.sql import functions as F

from starledger.llm import quality
from starledger.llm.quality import document_quality, fit_pairs, score_quality


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).join(labels, "doc_id").where("held_out AND quality IS NOT NULL").select("quality", "predicted", "score").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    print(len(good), len(bad), good.predicted.mean(), bad.predicted.mean())
    assert len(good) > 100 and len(bad) > 50
    assert good.predicted.mean() >= 0.97 and bad.predicted.mean() <= 0.1
    assert rows.score.between(0, 1).all()


def test_weights_follow_the_preferences():
    draw = np.random.default_rng(1)
    features = draw.normal(size=(400, 3))
    good = features @ [2.0, -1.0, 0.0] + draw.logistic(size=400) > 0.5
    w = fit_pairs(features, good)
    assert w[0] > 0 > w[1] and abs(w[2]) < 0.3 and 1.5 < w[0] / -w[1] < 2.7


def test_odd_texts_and_labels(spark):
    plain, noisy = "some quiet words in a row. ", "LOUD!!! ### $$$ "
    docs = documents(spark, [*ODD_TEXTS, *(plain * k for k in range(1, 30)), *(noisy * k for k in range(1, 30)), plain * 50_000, noisy * 50_000])
    first = len(ODD_TEXTS)
    rows = [(k, 1) for k in range(first, first + 20)] + [(k, 0) for k in range(first + 29, first + 49)] + [(0, 1), (1, 0), (5, None), (6, 7), (first, 1), (-1, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in score_quality(docs, labels).collect()}
    assert len(found) == docs.count() and all(0 <= s <= 1 for s in found.values())
    assert found[0] == found[1] == 0
    assert all((found[k] >= 0.5) == (k < first + 29 or k == first + 58) for k in range(first, first + 60))
    assert len(score_quality(docs.union(docs), labels).collect()) == 2 * len(found)
    assert score_quality(docs.limit(0), labels).collect() == []


def test_every_label_counts(spark):
    """Bad texts, made up for the test, whose ids come last in the order of a hash."""
    ids = spark.range(20_040).withColumn("last", F.row_number().over(Window.orderBy(F.xxhash64("id").desc())) <= 40)
    docs = ids.select(F.col("id").alias("doc_id"), F.when(F.col("last"), "LOUD!!! ### $$$ LOUD!!!").otherwise("some quiet words in a row").alias("text"))
    labels = ids.select(F.col("id").alias("doc_id"), F.when(F.col("last"), 0).otherwise(1).alias("quality"))
    found = score_quality(docs, labels).join(labels, "doc_id").where((F.col("score") >= 0.5) != (F.col("quality") == 1))
    assert found.isEmpty()


def test_without_two_kinds_of_labels(spark):
    docs = documents(spark, ["a text", None, "another"])
    for labels, score in (([(0, 1)], 1.0), ([(2, 0)], 0.0), ([], 0.5)):
        rows = score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
        assert sorted((r["doc_id"], r["score"]) for r in rows) == [(0, score), (1, 0.0), (2, score)]


def test_finding_labels_moves_no_texts(spark, monkeypatch, capsys):
    """On tables too large for a broadcast, the join with the labels shuffles what was counted in texts, not the texts."""
    write = quality.written
    monkeypatch.setattr(quality, "written", lambda df, name: df.explain("formatted") or write(df, name))
    docs = documents(spark, ["some quiet words in a row. "] * 20 + ["LOUD!!! ### $$$ "] * 20)
    labels = docs.select("doc_id", (docs.doc_id < 20).cast("int").alias("quality"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        score_quality(docs, labels)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", capsys.readouterr().out)
    assert any("counts#" in columns for columns in moved) and not any("text#" in columns for columns in moved)
