"""Language identification: held-out accuracy, and texts without an answer."""

from __future__ import annotations

import os

from corpora import ODD_TEXTS, documents
from pyspark.sql import functions as F

from starledger.llm.languages import document_languages, identify_languages, with_language


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id")
    n, right = rows.where("held_out AND lang IS NOT NULL").agg(F.count("*"), F.sum((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert n > 100 and right / n >= 0.95


def test_languages_of_one_and_of_several_families(spark):
    known = {"en": "the house is where they live and this was what we had", "de": "das haus ist wo sie wohnen und das war was wir hatten",
             "fr": "la maison est l'endroit où ils vivent et c'était ce que nous avions", "ru": "дом это место где они живут и это то что у нас было"}
    texts = [t for t in known.values() for _ in range(6)]
    langs = [k for k in known for _ in range(6)]
    docs, asked = documents(spark, texts, langs=langs), documents(spark, [*known.values(), *ODD_TEXTS])
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(asked, docs).collect()}
    assert [found[k][0] for k in range(4)] == list(known)
    assert len(found) == 4 + len(ODD_TEXTS) and all(0 <= s <= 1 for _, s in found.values())
    for k, text in enumerate(ODD_TEXTS, 4):
        assert (found[k][0] == "und") == (not any(c.isalpha() for c in text or ""))
    for some in (["en"], ["en", "de"]):
        rows = identify_languages(asked, docs.where(F.col("lang").isin(some))).where("doc_id < 2").collect()
        assert {r["lang_pred"] for r in rows} == set(some)


def test_without_labels_or_rows(spark):
    docs = documents(spark, ["some text", None])
    assert {r["lang_pred"] for r in identify_languages(docs, docs).collect()} == {"und"}
    labelled = documents(spark, ["some text"], langs=["en"])
    assert identify_languages(docs.limit(0), labelled).collect() == []


def test_missing_languages_are_filled_in(spark):
    english, german = "the house is where they live and this was what we had", "das haus ist wo sie wohnen und das war was wir hatten"
    docs = documents(spark, [english, german] * 6 + [english, german, "12 34", None], langs=["en", "de"] * 6 + [None] * 4)
    found = with_language(docs)
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["lang"] for r in found.collect()} == {k: ("en", "de")[k % 2] for k in range(14)}
    unlabelled = with_language(documents(spark, [english, "12 34"])).collect()
    assert [(r["doc_id"], r["lang"]) for r in unlabelled] == [(0, None)]
