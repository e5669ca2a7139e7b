"""Merkle manifests, against trees built in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib

from corpora import ODD_TEXTS, documents, sentence
from pyspark.sql import functions as F

from starledger.llm.merkle import document_manifest, folded, manifest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """Root, and of each leaf the (left, right) digests beside its path."""
    proofs, above, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, at in enumerate(above):
            start = at - at % 3
            proofs[k].append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 3])))
            above[k] = at // 3
        nodes = [sha("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    """(leaf, subroot, root, proof) of each (id, source, leaf), in their sorted order."""
    groups = {}
    for i, source, leaf in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0], r[2])):
        groups.setdefault(source, []).append((i, leaf))
    trees = {source: tree([leaf for _, leaf in group]) for source, group in groups.items()}
    root, tops = tree([subroot for subroot, _ in trees.values()])
    return [(i, leaf, trees[source][0], root, trees[source][1][k] + top)
            for (source, group), top in zip(groups.items(), tops) for k, (i, leaf) in enumerate(group)]


def found(rows):
    return sorted((r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(x) for x in r["proof"]]) for r in rows.collect())


def test_proofs_match_plain_trees(spark):
    sizes = {None: 4, "": 1, "a": 700, "b": 81, "c": 82, "é": 3, "z": 243, "Z": 244}
    rows = [(s, n) for s, count in sizes.items() for n in range(count)]
    random.Random(3).shuffle(rows)
    docs = spark.createDataFrame([(k, s, f"text {n}") for k, (s, n) in enumerate(rows)], "doc_id long, source string, text string").repartition(7)
    digest = row_digest([F.col(c) for c in ("doc_id", "source", "text")])
    want = expected([(k, s, leaf_of((k, s, f"text {n}"))) for k, (s, n) in enumerate(rows)])
    proofs = manifest(docs, digest, "source", "doc_id")
    assert found(proofs) == sorted(want)
    assert proofs.where(folded(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()


def test_repeated_rows_and_few_rows(spark):
    digest = row_digest([F.col("doc_id"), F.col("text")])
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (1, "b", "x"), (2, "b", None)]
    for some in (rows, rows[:1]):
        docs = spark.createDataFrame(some, "doc_id long, source string, text string")
        assert found(manifest(docs, digest, "source", "doc_id")) == sorted(expected([(i, s, leaf_of((i, t))) for i, s, t in some]))
    assert manifest(docs.limit(0), digest, "source", "doc_id").collect() == []


def test_only_changed_documents_fail(spark, tmp_path):
    rng = random.Random(8)
    texts = [*ODD_TEXTS, *(sentence(rng, 5) + "\n" * (k % 2) + "end" for k in range(90)), "line\n" * 100_000]
    documents(spark, texts, ["a", "b", None, "a"], ["en", None]).selectExpr("doc_id", "text", "source", "lang", "length(text) AS n_chars", "size", "part").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in document_manifest(spark, str(tmp_path)).collect()}
    want = expected([(k, ["a", "b", None, "a"][k % 4], leaf_of((k, ["a", "b", None, "a"][k % 4], ["en", None][k % 2], None if t is None else len(t), t))) for k, t in enumerate(texts)])
    assert len(rows) == len(texts)
    for k, leaf, subroot, root, proof in want:
        row = rows[k]
        assert (row["leaf"], row["subroot"], row["root"]) == (leaf, subroot, root)
        assert row["proof_sha256"] == sha("".join(a + b for a, b in proof))
        assert row["verified"] == (zlib.crc32(str(k).encode()) % 2 == 1 or "\n" not in (texts[k] or ""))
        assert row["verified"] == (row["folded_root"] == root)
