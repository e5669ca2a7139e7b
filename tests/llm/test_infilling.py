"""Fill-in-the-middle examples, against the same cuts made in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

from corpora import ODD_TEXTS, documents, sentence

from starledger.llm.infilling import document_infilling, fill_in_middle, restored

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, percent=50):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_and_long_texts():
    rng = random.Random(5)
    # Markers, halves of markers and characters with a meaning in patterns are made up for the test.
    special = ["has <P> inside", "ends in <", "<P", "a $1 \\ $2 b", "S> P> M> <S <M", "x y z", "no trailing\n\n", "\n\nleading", "w " * 300_000, "a" * 1_000_000, " " * 400_000]
    return ODD_TEXTS * 4 + special * 4 + [sentence(rng, rng.randrange(1, 60)) for _ in range(60)]


def test_examples_match_plain_cuts(spark):
    texts = odd_and_long_texts()
    for percent in (50, 100):
        found = fill_in_middle(documents(spark, texts), percent=percent)
        rows = {r["doc_id"]: r for r in found.withColumn("back", restored("output", "form")).collect()}
        assert len(rows) == len(texts)
        for k, text in enumerate(texts):
            assert tuple(rows[k])[1:6] == expected(k, text, percent)
            assert rows[k]["back"] == (text or "")
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}


def test_digests_of_a_table_with_repeated_ids_and_without_rows(spark, tmp_path):
    docs = documents(spark, ["one two three four"] * 9)
    docs.union(docs).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_infilling(spark, str(tmp_path)).collect()
    assert len(rows) == 18 and len(set(rows)) == 9
    assert {r["restored_sha256"] for r in rows} == {hashlib.sha256(b"one two three four").hexdigest()}
    assert fill_in_middle(docs.limit(0)).collect() == []
    unnamed = fill_in_middle(docs.selectExpr("CAST(NULL AS long) AS doc_id", "text")).collect()
    assert len(unnamed) == 9 and len(set(unnamed)) == 1
