"""Token counts of whole texts, for a public tokenizer's file.

Texts go to the tokenizer's own library in batches of about equal bytes; only the
lengths return to Spark. Texts are cut where a byte-level tokenizer always starts a new
token, so the parts' counts add up to the whole text's count: long texts into pieces that
fit a batch, and a batch into words, each of which is encoded once.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.shared import by_bytes, documents, text_or_empty, tidy

#: A space or line feed after a letter, digit or ASCII sign begins a new token in byte-level tokenizers.
SAFE_CUT = re.compile(r"(?<=[\w!-~])(?=[ \n])")
#: Characters of words whose counts a task remembers.
REMEMBERED = 1 << 23


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether long texts may be cut at SAFE_CUT."""
    path = os.path.expandvars(path)
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)], False
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec.get("pre_tokenizer") or {}
    cuts = (
        spec.get("normalizer") is None
        and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in spec["added_tokens"])
    )
    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()

    def lengths(texts: list[str]) -> list[int]:
        return [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]

    return by_word(model, lengths) if cuts else lengths, cuts


def by_word(model, lengths: Callable[[list[str]], list[int]]) -> Callable[[list[str]], list[int]]:
    """``lengths``, but each word is encoded once and its count remembered.

    Words between two places like SAFE_CUT can be joined in any order: a batch's new words are
    encoded as one text, and the bytes of its tokens tell where each word ends.
    """
    added = {str(t.content) for t in model.get_added_tokens_decoder().values()}
    token_bytes = np.zeros(model.get_vocab_size() + 1, np.int64)
    for token, k in model.get_vocab().items():
        # A byte-level vocabulary writes each byte as one character.
        token_bytes[k] = len(token.encode() if token in added else token)
    known: dict[str, int] = {}
    held = 0

    def count(texts: list[str]) -> list[int]:
        nonlocal held
        if held > REMEMBERED:
            known.clear()
            held = 0
        words = [SAFE_CUT.split(text) for text in texts]
        ends = lengths([some[0] + some[-1] if len(some) > 1 else some[0] for some in words])
        words = [some[1:-1] for some in words]
        new = list(set().union(*words).difference(known))
        if new:
            text = "".join(new)
            held += len(text)
            upto = np.cumsum(token_bytes[model.encode_batch_fast([text], add_special_tokens=False)[0].ids])
            tokens = np.searchsorted(upto, np.cumsum([len(word.encode()) for word in new])) + 1
            known.update(zip(new, np.diff(tokens, prepend=0).tolist()))
        return [n + sum(map(known.__getitem__, some)) for n, some in zip(ends, words)]

    return count


def pieces(text: str, size: int) -> Iterator[str]:
    """Cut ``text`` into parts of at least ``size`` characters (but the last) at safe places."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 batch_bytes: int = 1 << 18) -> DataFrame:
    """UTF-8 bytes and tokens of every text: ``id_col``, ``n_bytes``, ``n_tokens``.

    ``tokenizer`` is the path of a ``tokenizers`` .json file or a ``sentencepiece`` .model
    file as the executors see it; environment variables in it are resolved there. No
    begin, end or added special tokens are counted; special strings inside a text are
    treated as the library does by default. Null texts count as empty (0 bytes, 0 tokens).
    Repeated rows are counted each; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, may_cut = _counter(tokenizer)
        for whole in batches:
            for batch in by_bytes(whole, "text", 16 * batch_bytes):
                totals, waiting, owners, held = np.zeros(batch.num_rows, np.int64), [], [], 0
                for row, text in enumerate(batch.column(1)):
                    text = text.as_py()
                    for piece in pieces(text, batch_bytes // 4) if may_cut else (text,):
                        waiting.append(piece)
                        owners.append(row)
                        held += len(piece)
                        if held >= batch_bytes:
                            np.add.at(totals, owners, lengths(waiting))
                            waiting, owners, held = [], [], 0
                if waiting:
                    np.add.at(totals, owners, lengths(waiting))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(totals)], ["id", "n_bytes", "n_tokens"])

    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(tidy(count), f"id {kind.simpleString()}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary, and whether they exceed a context of ``limit``."""
    counts = token_counts(documents(spark, folder), "$TOKENIZER_DIR/byte_bpe_50k.json")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
