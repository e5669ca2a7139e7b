"""Source targets against step-by-step resharing, and the mix against its plan."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from corpora import ODD_TEXTS, documents, sentence

from starledger.llm.mixing import WEIGHTS, mix_plan, mixed


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reshared(sizes, share=1.5, most=2.0):
    """Targets found by resharing the excess of full sources until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[k % len(WEIGHTS)] for k, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [*ODD_TEXTS, *(sentence(rng, rng.randrange(0, 60)) for _ in range(400)), sentence(rng, 3000)]


@pytest.mark.parametrize("sources", [["a"], [None, "B", "a", "a", "a", "a", "é", ""], [f"s{k % 7 * k}" for k in range(60)]])
def test_plan(spark, texts, sources):
    docs = documents(spark, texts, sources)
    rows = mix_plan(docs, range_rows=50).collect()
    assert len(rows) == len(texts)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == size(texts[r["doc_id"]]) and 0 <= r["taken"] <= 2 * r["size"]
        assert r["taken"] == r["copies"] * r["size"] + r["part"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    target = reshared(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert sorted(rows, key=lambda r: r["doc_id"]) == mix_plan(docs.repartition(2), range_rows=70).orderBy("doc_id").collect()


def test_mix_holds_the_words_of_its_plan(spark, texts):
    docs = documents(spark, texts, ["a", "b", None])
    taken = {r["doc_id"]: r["taken"] for r in mix_plan(docs).collect()}
    out = mixed(docs)
    assert out.columns == docs.columns
    got = defaultdict(int)
    for r in out.collect():
        got[r["doc_id"]] += size(r["text"])
        assert (texts[r["doc_id"]] or "").startswith(r["text"] or "")
    assert all(got[k] == n for k, n in taken.items())


def test_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, ["one two three", "four"])
    assert mix_plan(docs.union(docs)).count() == 4
    assert mix_plan(docs.limit(0)).collect() == mixed(docs.limit(0)).collect() == []
