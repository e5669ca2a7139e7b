"""Exact copies against grouping in Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from corpora import ODD_TEXTS, documents, sentence
from pyspark.sql import functions as F

from starledger.llm import exact_copies as module
from starledger.llm.exact_copies import directory, exact_copies, without_copies


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    base = [sentence(rng, 12) for _ in range(60)]
    texts = [*ODD_TEXTS, *ODD_TEXTS, *rng.choices(base, k=150), *["very common"] * 300, "Very common", "very common ", *(sentence(rng, 9) for _ in range(100))]
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[text or ""].append(k)
    want = {k: (max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    docs = documents(spark, texts)
    assert {r[0]: tuple(r[1:]) for r in exact_copies(docs, bucket_entries=20).collect()} == want
    stay = without_copies(docs)
    assert stay.columns == docs.columns and {r["doc_id"] for r in stay.collect()} == {k for k, w in want.items() if w[2]}


def test_overfull_buckets_split(spark):
    counts = {0: 100, 1: 1, 2: 1, 9: 50}
    buckets = directory(counts, capacity=60, depth=4)
    assert len(buckets) == 16 and buckets == sorted(buckets)
    held = defaultdict(int)
    for slot, n in counts.items():
        held[buckets[slot]] += n
    assert held[buckets[0]] == 100 and buckets.count(buckets[0]) == 1 and all(n <= 60 for b, n in held.items() if b != buckets[0])


def test_no_copies_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, ["a", "b"])
    assert all(r["kept"] and r["group_size"] == 1 for r in exact_copies(docs).collect())
    assert {(r["doc_id"], r["group_size"]) for r in exact_copies(docs.union(docs)).collect()} == {(0, 2), (1, 2)}
    assert exact_copies(docs.limit(0)).collect() == []


def test_one_row_of_each_text_stays_whatever_ids_repeat(spark):
    docs = documents(spark, ["same", "same", "other", "alone"])
    renamed = docs.where("doc_id = 2").withColumn("doc_id", F.lit(0).cast("long"))
    stay = without_copies(docs.union(docs).union(renamed).union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(1).cast("long"))))
    assert stay.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in stay.collect()) == [(1, "same"), (2, "other"), (3, "alone")]
    two = docs.where("doc_id < 1").union(renamed).union(docs.where("doc_id = 1"))
    assert sorted((r["doc_id"], r["text"]) for r in without_copies(two).collect()) == [(0, "other"), (1, "same")]


def test_copies_are_dropped_by_a_list_of_ids(spark, monkeypatch):
    lists, write = {}, module.written
    monkeypatch.setattr(module, "written", lambda df, name: lists.setdefault(name, write(df, name)))
    stay = without_copies(documents(spark, ["same", "same", "other", None, ""]))
    assert sorted(r["doc_id"] for r in stay.collect()) == [1, 2, 4]
    assert [tuple(r) for r in lists["copies-dropped"].orderBy("dropped_id").collect()] == [(0,), (3,)]
