"""Passages that repeat across texts against a search for all shared word runs."""

from __future__ import annotations

import random
from collections import defaultdict

from corpora import ODD_TEXTS, documents, sentence

from starledger.llm.repeated_passages import repeated_passages


def brute_force(texts, least):
    words = [(t or "").lower().split() for t in texts]
    where = defaultdict(set)
    for k, w in enumerate(words):
        for at in range(len(w) - least + 1):
            where[tuple(w[at:at + least])].add(k)
    covered = set()
    for k, w in enumerate(words):
        end = start = None
        for at in range(len(w) - least + 1):
            if len(where[tuple(w[at:at + least])]) > 1:
                if end is None or at > end:
                    if end is not None:
                        covered.add((k, start, end - start))
                    start = at
                end = at + least
        if end is not None:
            covered.add((k, start, end - start))
    return covered


def test_passages_match_brute_force(spark):
    rng = random.Random(5)
    passages = [sentence(rng, n) for n in (49, 50, 51, 80, 300)]
    texts = list(ODD_TEXTS)
    for k in range(150):
        texts.append(" ".join([sentence(rng, rng.randrange(0, 60)), *rng.sample(passages, k % 3), sentence(rng, rng.randrange(5, 60))]))
    texts += [sentence(rng, 20) + " " + passages[3].upper()] * 2
    found = {tuple(r) for r in repeated_passages(documents(spark, texts)).collect()}
    assert found == brute_force(texts, 50)


def test_repeats_inside_one_text_and_an_empty_table(spark):
    rng = random.Random(6)
    passage = sentence(rng, 70)
    docs = documents(spark, [f"{passage} {sentence(rng, 9)} {passage}", sentence(rng, 200), None])
    assert repeated_passages(docs).collect() == []
    assert repeated_passages(docs.limit(0)).collect() == []


def test_every_place_of_a_passage_counts(spark):
    rng = random.Random(7)
    passage = sentence(rng, 120)
    apart = [f"{k}x{n}" for k in range(4) for n in range(30)]
    texts = [" ".join([*apart[:30], passage, *apart[30:60], passage, *apart[60:90], passage]), " ".join([*apart[90:], passage])]
    found = {tuple(r) for r in repeated_passages(documents(spark, texts)).collect()}
    assert found == {(0, 30, 120), (0, 180, 120), (0, 330, 120), (1, 30, 120)}


def test_a_passage_of_frequent_lines_counts(spark):
    rng = random.Random(10)
    for _ in range(3):
        a, b, c = sentence(rng, 18), sentence(rng, 30), sentence(rng, 18)
        whole = [f"{sentence(rng, 20)} {a} {b} {c} {sentence(rng, 20)}" for _ in range(2)]
        parts = [t for _ in range(40) for t in (f"{sentence(rng, 20)} {a} {b} {sentence(rng, 20)}", f"{sentence(rng, 20)} {b} {c} {sentence(rng, 20)}")]
        texts = [whole[0], *parts, whole[1]]
        assert {tuple(r) for r in repeated_passages(documents(spark, texts)).collect()} == brute_force(texts, 50) != set()


def test_an_id_on_a_long_and_a_short_text(spark):
    rng = random.Random(21)
    shared = sentence(rng, 60)
    docs = spark.createDataFrame([(1, sentence(rng, 300) + " " + shared), (1, sentence(rng, 55)), (2, shared)], "doc_id long, text string")
    assert sorted(map(tuple, repeated_passages(docs).collect())) == [(1, 300, 60), (2, 0, 60)]
