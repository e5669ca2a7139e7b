"""Licence phrases against a brute-force search, and notices with and without changes."""

from __future__ import annotations

import random
import re

from corpora import ODD_TEXTS, documents, sentence

from starledger.llm.licences import NOTICES, PHRASES, licence_scan


def brute_force(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def test_phrases_match_brute_force(spark):
    rng = random.Random(2)
    some = ["MIT License", "mit, license", "apache-license", "General Public\nLicense", "mit", "license", "apache", "general public", "émit license", "mitlicense"]
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(some, k=rng.randrange(1, 40))) for _ in range(200)), sentence(rng, 200_000) + " MIT LICENSE"]
    rows = licence_scan(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[1:6]) == brute_force(texts[r["doc_id"]])
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_notices_need_a_key_phrase_and_most_words(spark):
    notice = {label: text for label, text, _ in reversed(NOTICES)}
    changed = notice["bsd"].replace("modification", "change")
    without_key = notice["isc"].replace("copy modify", "copy alter")
    texts = ["before " + notice["mit"].upper() + " after", changed, without_key, notice["mpl"][:40], notice["cc-by-sa"]]
    found = {r["doc_id"]: (r["labels"], r["score"]) for r in licence_scan(documents(spark, texts)).collect()}
    assert found[0] == ("mit", 1.0)
    assert found[1][0] == "bsd" and 0.9 < found[1][1] < 1
    assert found[2] == found[3] == ("", 0.0)
    assert found[4] == ("cc-by-sa", 1.0)
    assert licence_scan(documents(spark, ["x"]).limit(0)).collect() == []


def test_changed_words_do_not_hide_a_notice(spark):
    notice = next(text for label, text, _ in NOTICES if label == "bsd")
    changed = notice.replace("modification", "changes").replace("permitted", "allowed").replace("conditions", "terms")
    for others in ([], [notice] * 3):
        rows = licence_scan(documents(spark, [changed, changed, *others])).collect()
        assert {r["labels"] for r in rows} == {"bsd"} and all(r["score"] > 0.8 for r in rows)
