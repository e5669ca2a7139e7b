"""Piece encoding: the model's own segmentation without dropout, and exact round trips with it."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from corpora import ODD_TEXTS, documents, sentence

from starledger.llm.piece_dropout import Pieces, decode, document_pieces, encode, encode_batches


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    odd = ["▁ marks a space", "two  spaces   and\n\nlines\t\r\n", "\x00\x01 control", " ", "  ", "\n", "ﬁ ① é é Å"]
    english = "The quick brown foxes weren't jumping over 1,234 lazy dogs; they had been reconsidering everything. "
    return [*ODD_TEXTS, *odd, english * 300, sentence(rng, 3000)]


def test_no_dropout_equals_the_model(spark, path, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r["doc_id"]: r["pieces"] for r in encode(documents(spark, texts), path, dropout=0.0).collect()}
    for k, text in enumerate(texts):
        if "▁" not in (text or ""):
            assert got[k] == model.encode(text or ""), repr(text)[:60]


def test_dropout_round_trip(spark, path, texts):
    docs = documents(spark, texts)
    first, again, other = (encode(docs, path, dropout=0.2, seed=s) for s in (1, 1, 2))
    assert {r["doc_id"]: r["text"] for r in decode(first, path).collect()} == {k: t or "" for k, t in enumerate(texts)}
    first, again, other = ({r["doc_id"]: r["pieces"] for r in x.collect()} for x in (first, again, other))
    plain = {r["doc_id"]: r["pieces"] for r in encode(docs, path, dropout=0.0).collect()}
    long = len(texts) - 2
    assert first == again and first[long] != other[long] and len(first[long]) > len(plain[long])


def test_an_empty_table_gives_no_rows(spark, path):
    docs = documents(spark, ["x"]).limit(0)
    assert encode(docs, path).collect() == decode(encode(docs, path), path).collect() == []


def test_long_units_merge_like_short_ones(path):
    pieces = Pieces(path)
    units = [" internationalisation", " 12345,é日本▁😀", " \n", " " * 9, "thethethethethe" * 4]
    keys = np.arange(5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for skipped in (0, 1 << 29, 1 << 31):
        ids, sizes = pieces.merge([u.encode() for u in units], keys, skipped)
        for unit, key, got in zip(units, keys.tolist(), np.split(ids, np.cumsum(sizes)[:-1])):
            symbols = pieces.symbols[[ord(c) for c in unit]].tolist()
            assert got.tolist() == pieces.spell(np.array(pieces.merge_long(symbols, key, skipped)))[0].tolist()


def test_every_place_and_every_repeated_row_has_its_own_draws(spark, path):
    docs = documents(spark, ["internationalisation\n" * 3000, "the same reconsidered sentence " * 20])
    rows = encode(docs.union(docs), path).collect()
    assert len({(r["doc_id"], tuple(r["pieces"])) for r in rows}) == 4
    line = Pieces(path).text
    ids = next(r["pieces"] for r in rows if r["doc_id"] == 0)
    ends = [k for k, x in enumerate(ids) if line(np.array([ids[0], x])).endswith("\n")]
    assert len({tuple(ids[a + 1:b]) for a, b in zip(ends, ends[1:])}) > 20


def test_places_without_skipped_merges_share_one_result(path):
    pieces, rng = Pieces(path), np.random.default_rng(3)
    units = [b" reconsidering", b" the", b"\n", "é日本".encode(), b" " + b"ab" * 50]
    which, keys = rng.integers(0, 5, 500), rng.integers(0, 1 << 63, 500).astype(np.uint64)
    flat, sizes, result = pieces.merge_each(units, which, keys, 1 << 29)
    shared = np.split(flat, np.cumsum(sizes)[:-1])
    ids, sizes = pieces.merge([units[k] for k in which], keys, 1 << 29)
    assert [shared[k].tolist() for k in result] == [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]


def test_every_document_is_decoded_and_compared(spark, path, texts, tmp_path):
    documents(spark, texts).select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: (r["decoded_sha256"], r["restored"]) for r in document_pieces(spark, str(tmp_path)).collect()}
    assert rows == {k: (hashlib.sha256((t or "").encode()).hexdigest(), True) for k, t in enumerate(texts)}
    pieces, ids = Pieces(path), np.array(encode(documents(spark, ["some words"]), path).first()["pieces"])
    assert pieces.compare(ids, b"some words", 0, 10)[1]
    assert not any(pieces.compare(ids, other, 0, len(other))[1] for other in (b"some word", b"some words.", b"same words"))


def test_many_texts_take_little_memory_at_a_time(path):
    rng = random.Random(5)
    texts = [sentence(rng, 300) for _ in range(2650)]
    batch = pa.record_batch({"id": range(2650), "text": texts, "draw": range(2650)})
    next(encode_batches(iter([batch.slice(0, 1)]), path, 1 << 28, False))
    tracemalloc.start()
    try:
        assert sum(out.num_rows for out in encode_batches(iter([batch]), path, 1 << 28, False)) == 2650
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(map(len, texts)) > 4_000_000 and most < 80_000_000, most
