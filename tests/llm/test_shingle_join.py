"""Similar texts against all pairs compared in Python."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from corpora import ODD_TEXTS, WORDS, documents, sentence, smallest_reachable

from starledger.llm.shingle_join import one_of_each_group, similar_groups


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def changed(rng, text, n):
    words = text.split()
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], [rng.choice(WORDS)], [words[at], rng.choice(WORDS)]])
    return " ".join(words)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_groups_match_brute_force(spark, size, percent):
    rng = random.Random(size)
    texts = [*ODD_TEXTS, *ODD_TEXTS[3:], "few words", "Few  words", "words few"]
    for _ in range(45):
        text = sentence(rng, rng.choice([6, 15, 40, 90, 200]))
        for _ in range(5):
            texts.append(text)
            text = changed(rng, text, rng.choice([0, 1, 1, 2, 4]))
    shared = sentence(rng, 60)
    texts += [f"{shared} {sentence(rng, rng.choice([3, 4, 30]))}" for _ in range(60)]
    texts += [sentence(rng, 400) + " " + changed(rng, shared, 1) for _ in range(20)]
    sets = [shingle_set(t, size) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = smallest_reachable(range(len(texts)), links)
    docs = documents(spark, texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, size=size, percent=percent).collect()}
    assert got == {k: (len(s), want[k]) for k, s in enumerate(sets)}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(7)
    text = sentence(rng, 100)
    docs = documents(spark, [text, text + " more", sentence(rng, 100), None, None, ""])
    stay = one_of_each_group(docs)
    assert stay.columns == docs.columns and {r["doc_id"] for r in stay.collect()} == {0, 2, 3, 4, 5}
    assert similar_groups(docs.limit(0)).collect() == []
    assert similar_groups(docs.union(docs)).count() == 12


def test_different_texts_with_one_id_are_told_apart(spark):
    rng = random.Random(11)
    text, other = sentence(rng, 100), sentence(rng, 100)
    docs = spark.createDataFrame([(1, text), (5, text + " more"), (5, other), (6, other + " end"), (7, None)], "doc_id long, text string")
    assert {(r["doc_id"], r["text"]) for r in one_of_each_group(docs).collect()} == {(1, text), (5, other), (7, None)}
    assert sorted((r["doc_id"], r["component_id"]) for r in similar_groups(docs).collect()) == [(1, 1), (5, 1), (5, 5), (6, 5), (7, 7)]


def test_copies_that_only_resemble_their_original(spark):
    """Edited copies of one text, most of them unlike each other, with a passage that other texts share."""
    rng = random.Random(12)
    original, passage = sentence(rng, 200), sentence(rng, 40)
    texts = [changed(rng, original, 4) for _ in range(60)] + [original] + [passage + " " + sentence(rng, 160) for _ in range(40)]
    sets = [shingle_set(t, 5) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(range(len(texts)), links)
    assert {r["doc_id"]: r["component_id"] for r in similar_groups(documents(spark, texts)).collect()} == want
