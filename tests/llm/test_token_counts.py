"""Token counts against the tokenizer library on whole texts."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from corpora import ODD_TEXTS, documents, sentence
from tokenizers import Tokenizer

from starledger.llm.token_counts import pieces, token_counts


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    long = "".join(rng.choice(["don't ", "  ", "\n", "\n\n ", "x_y ", "42", "Ünï ", "<|endoftext|>", "...", " ", " é́ "]) for _ in range(60_000))
    return [*ODD_TEXTS, "a <|endoftext|> b", long, sentence(rng, 90_000)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library_on_whole_texts(spark, texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    model = Tokenizer.from_file(path)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(documents(spark, texts), path, batch_bytes=4096).collect()}
    assert got == {k: (len((t or "").encode()), len(model.encode(t or "", add_special_tokens=False))) for k, t in enumerate(texts)}


def test_counts_equal_sentencepiece(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts(documents(spark, texts), path).collect()}
    assert got == {k: len(model.encode(t or "")) for k, t in enumerate(texts)}


def test_parts_add_up_to_the_text():
    text = "one two\nthree  four " * 50
    assert "".join(pieces(text, 20)) == text and len(list(pieces(text, 20))) > 10


def test_an_empty_table_gives_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert token_counts(documents(spark, ["x"]).limit(0), path).collect() == []
