"""SentencePiece BPE encoding with seeded merge-dropout, and decoding without loss.

Encoding merges symbols in order of score from an agenda, as the model's own encoder does, but a
keyed hash skips some candidate merges. So a text gets one of many segmentations, the same one
whenever it is encoded with the same seed; without dropout it gets the model's own.

No piece has a space after another character or holds a line feed, so texts fall into short
units that are merged apart. Every place of a unit has draws of its own. The different units of a
batch are merged once without dropout; where a place's draws skip none of these merges, that is
its result too, and only the others are merged anew. Units are merged side by side: each has an
agenda of its own, and in every step numpy takes the first merge of all agendas. A long unit has a
heap as its agenda instead.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.shared import by_bytes, documents, text_buffer, text_or_empty, tidy
from starledger.llm.words import WordScanner, mix

SPACE = "▁"
MASK = (1 << 64) - 1
#: Bits of a symbol's number: a piece's id, or beyond those, a character that is no piece.
SYMBOL = 21
#: Units of more characters are merged one at a time.
LONG = 64
#: Characters merged side by side.
CHARS = 1 << 18
NEVER = 1 << 30
#: Bytes of text encoded at a time; a longer text is encoded alone.
PORTION = 1 << 20


def _merge_place(a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A number for the merge of a unit's characters from ``a`` to ``b`` with those from ``b`` to ``stop``."""
    return (a * 0x9E3779B1 + b * 0x85EBCA77 + stop).astype(np.uint64)


def _skips(keys: np.ndarray, places: np.ndarray, skipped: int) -> np.ndarray:
    return ((keys ^ places) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32) < skipped


class Pieces:
    """The pieces of a BPE model file with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=os.path.expandvars(path))
        ids = range(model.get_piece_size())
        normal = [k for k in ids if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        ids_of = {model.id_to_piece(k): k for k in normal}
        byte = {int(model.id_to_piece(k)[3:-1], 16): k for k in ids if model.is_byte(k)}
        if len(byte) != 256 or any(SPACE in p.lstrip(SPACE) or "\n" in p for p in ids_of):
            raise ValueError("the model needs byte fallback and pieces that begin at spaces and lines")
        self.size, self.byte = len(ids), np.array([byte[x] for x in range(256)])
        self.raw = [b""] * len(ids)
        for piece, k in ids_of.items():
            self.raw[k] = piece.replace(SPACE, " ").encode()
        for value, k in byte.items():
            self.raw[k] = bytes([value])
        # Symbols of all characters. A text's own "▁" is not the piece that stands for a space.
        self.symbols = np.arange(self.size, self.size + 0x110000)
        for piece, k in ids_of.items():
            if len(piece) == 1:
                self.symbols[32 if piece == SPACE else ord(piece)] = k
        self.ranked = np.array(sorted(normal, key=lambda k: -model.get_score(k)))
        self.pairs = {}
        for rank, k in enumerate(self.ranked.tolist()):
            piece = model.id_to_piece(k)
            for cut in range(1, len(piece)):
                left, right = (ids_of.get(x, int(self.symbols[ord(x)]) if len(x) == 1 else None) for x in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    self.pairs[left << SYMBOL | right] = rank
        self.known = np.array(sorted(self.pairs))
        self.ranks = np.array([self.pairs[x] for x in self.known.tolist()])

    def merge(self, units: list[bytes], keys: np.ndarray, skipped: int, made: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units, end to end, and the number of each unit's ids.

        A candidate merge is skipped if its hash under the unit's key is below ``skipped`` (of 2 ** 32).
        To ``made`` are added pairs of arrays: units, and the places of merges made in them (long units: none).
        """
        ids, sizes, ends = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], np.cumsum([0, *map(len, units)])
        start = 0
        while start < len(units):
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + CHARS, side="right")) - 1)
            data = b"".join(units[start:end])
            heads = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
            n = np.add.reduceat(heads, ends[start:end] - ends[start], dtype=np.int64)
            symbols = self.symbols[np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)]
            first = np.cumsum(n) - n
            for k in np.flatnonzero(n > LONG):
                span = slice(first[k], first[k] + n[k])
                symbols[span] = self.merge_long(symbols[span].tolist(), int(keys[start + k]), skipped)
            merges = self._merge_short(symbols, first, n, keys[start:end], skipped, made is not None)
            if made is not None:
                made += [(unit + start, places) for unit, places in merges]
            out, lengths = self.spell(symbols)
            ids.append(out)
            sizes.append(np.add.reduceat(lengths, first))
            start = end
        return np.concatenate(ids), np.concatenate(sizes)

    def _merge_short(self, symbols: np.ndarray, first: np.ndarray, n: np.ndarray, keys: np.ndarray, skipped: int, tell: bool) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge in place: a merged symbol stands at its first character, and -1 at its others. Returns the merges if asked to ``tell``."""
        unit = np.flatnonzero((n > 1) & (n <= LONG))
        count = n[unit]
        owner = np.repeat(unit, count)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        symbol, stop = symbols[first[owner] + at], at + 1
        symbols[first[owner] + at] = -1

        def ranks(a: np.ndarray) -> np.ndarray:
            """Ranks of the candidates that begin at ``a``, or NEVER."""
            b = a + 1
            pair = symbol[a] << SYMBOL | symbol[b]
            found = np.minimum(np.searchsorted(self.known, pair), len(self.known) - 1)
            good = (self.known[found] == pair) & (owner[a] == owner[b])
            if skipped:
                good &= ~_skips(keys[owner[a]], _merge_place(at[a], at[b], stop[b]), skipped)
            return np.where(good, self.ranks[found], NEVER)

        merges = []
        agenda = np.append(ranks(np.arange(len(owner) - 1)), NEVER) if len(owner) else at
        while len(owner):
            best = np.minimum.reduceat(agenda << 32 | np.arange(len(owner)), np.cumsum(count) - count)
            more = best >> 32 < NEVER
            a = (best & 0xFFFFFFFF)[more]
            if tell:
                merges.append((owner[a], _merge_place(at[a], at[a + 1], stop[a + 1])))
            symbol[a], stop[a] = self.ranked[best[more] >> 32], stop[a + 1]
            stays = np.repeat(more, count)
            symbols[(first[owner] + at)[~stays]] = symbol[~stays]
            stays[a + 1] = False
            a = (np.cumsum(stays) - 1)[a]
            owner, at, stop, symbol, agenda = (x[stays] for x in (owner, at, stop, symbol, agenda))
            count = count[more] - 1
            agenda[a] = NEVER
            changed = np.concatenate([a[a > 0] - 1, a[a < len(owner) - 1]])
            agenda[changed] = ranks(changed)
        return merges

    def merge_each(self, units: list[bytes], which: np.ndarray, keys: np.ndarray, skipped: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge unit ``which[k]`` under ``keys[k]``, for every k: ids of some results, the number of each one's ids, and the result of every k."""
        made, result = [], which.copy()
        flat, sizes = self.merge(units, np.zeros(len(units), np.uint64), 0, made)
        if not skipped:
            return flat, sizes, result
        owner, places = (np.concatenate([np.zeros(0, kind), *x]) for kind, x in zip((np.int64, np.uint64), zip(*made) if made else ((), ())))
        places = places[np.argsort(owner, kind="stable")]
        count = np.bincount(owner, minlength=len(units))
        begin = np.cumsum(count) - count
        long = np.array([len(u) > LONG for u in units], bool)
        ids, lengths, done = [flat], [sizes], len(units)
        for start in range(0, len(which), CHARS):
            unit, key = which[start:start + CHARS], keys[start:start + CHARS]
            n = count[unit]
            at = np.repeat(np.arange(len(unit)), n)
            anew = long[unit]
            anew[at[_skips(key[at], places[np.arange(len(at)) + np.repeat(begin[unit] - np.cumsum(n) + n, n)], skipped)]] = True
            anew = np.flatnonzero(anew)
            flat, sizes = self.merge([units[k] for k in unit[anew].tolist()], key[anew], skipped)
            result[start + anew] = done + np.arange(len(anew))
            ids.append(flat)
            lengths.append(sizes)
            done += len(anew)
        return np.concatenate(ids), np.concatenate(lengths), result

    def merge_long(self, symbols: list[int], key: int, skipped: int) -> list[int]:
        """The same for one unit, in time that grows little faster than its length."""
        n, agenda = len(symbols), []
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def propose(a: int, b: int) -> None:
            if a >= 0 and b < n and (rank := self.pairs.get(symbols[a] << SYMBOL | symbols[b])) is not None:
                if ((key ^ (a * 0x9E3779B1 + b * 0x85EBCA77 + after[b])) * 0xD6E8FEB86659FD93 & MASK) >> 32 >= skipped:
                    heapq.heappush(agenda, (rank, a, b, symbols[a], symbols[b]))

        for k in range(n - 1):
            propose(k, k + 1)
        while agenda:
            rank, a, b, left, right = heapq.heappop(agenda)
            if after[a] != b or symbols[a] != left or symbols[b] != right:
                continue
            symbols[a], symbols[b] = int(self.ranked[rank]), -1
            after[a] = after[b]
            if after[b] < n:
                before[after[b]] = a
            propose(before[a], a)
            propose(a, after[a])
        return symbols

    def spell(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols, with the bytes of characters that are no piece, and how many each gives."""
        char = symbols - self.size
        lengths = np.where(char < 0, symbols >= 0, 1 + (char >= 0x80) + (char >= 0x800) + (char >= 0x10000))
        ids = np.repeat(symbols, lengths)
        spelt = np.flatnonzero(ids >= self.size)
        if len(spelt):
            left = (np.repeat(np.cumsum(lengths), lengths) - 1 - np.arange(len(ids)))[spelt]
            size, bits = np.repeat(lengths, lengths)[spelt], (ids[spelt] - self.size) >> (6 * left)
            ids[spelt] = self.byte[np.where(left == size - 1, np.array([0, 0, 0xC0, 0xE0, 0xF0])[size] | bits, 0x80 | bits & 0x3F)]
        return ids.astype(np.int32), lengths

    def parts(self, ids: np.ndarray) -> Iterator[bytes]:
        """The bytes of ids' text, part by part; the space that encoding put before the first word is taken off."""
        for start in range(0, len(ids), CHARS):
            part = b"".join(map(self.raw.__getitem__, ids[start:start + CHARS].tolist()))
            yield part if start else part[1:]

    def text(self, ids: np.ndarray) -> str:
        return b"".join(self.parts(ids)).decode()

    def compare(self, ids: np.ndarray, data: bytes, start: int, end: int) -> tuple[str, bool]:
        """SHA-256 of the text of ids, and whether it is ``data`` from ``start`` to ``end``."""
        digest, same = hashlib.sha256(), True
        for part in self.parts(ids):
            digest.update(part)
            same &= data.startswith(part, start, end)
            start += len(part)
        return digest.hexdigest(), same and start == end


@functools.lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def _units(raw: np.ndarray, bounds: np.ndarray, scanner: WordScanner) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of all units (and the end), and a hash of each: a unit is spaces and what follows, or begins at a line feed."""
    starts = (raw == 32) | (raw == 10)
    starts[1:] &= (raw[1:] == 10) | (raw[:-1] != 32)
    starts[bounds[bounds < len(raw)]] = True
    starts = np.flatnonzero(starts)
    return np.append(starts, len(raw)), scanner.hash_spans(raw, starts, np.append(starts[1:], len(raw)))


def encode_batches(batches: Iterator[pa.RecordBatch], model: str, skipped: int, decoded: bool) -> Iterator[pa.RecordBatch]:
    """Encode rows of id, text and draw. Texts are taken in portions, since all places of one take many times its size in memory."""
    pieces, scanner = _pieces(model), WordScanner(np.ones(256, bool))
    for whole in batches:
        for batch in by_bytes(whole, "text", PORTION):
            raw, bounds = text_buffer(batch.column(1))
            data = raw.tobytes()
            starts, keys = _units(raw, bounds, scanner)
            first = np.searchsorted(starts[:-1], bounds)
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            begins = np.zeros(len(keys), np.uint64)
            begins[first[:-1][np.diff(first) > 0]] = 1
            with np.errstate(over="ignore"):
                place = (np.arange(len(keys)) - first[row]).astype(np.uint64)
                draws = mix(mix(batch.column(2).to_numpy().view(np.uint64))[row] + place)
            _, at, which = np.unique(mix(keys + begins), return_index=True, return_inverse=True)
            units = [b" " * new + data[start:end] for new, start, end in zip(begins[at].tolist(), starts[at].tolist(), starts[at + 1].tolist())]
            flat, sizes, which = pieces.merge_each(units, which, draws, skipped)
            n = sizes[which]
            ends = np.concatenate([[0], np.cumsum(n)])
            taken = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], n)
            flat, cuts = flat[taken], ends[first]
            columns = [batch.column(0), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(flat))]
            if decoded:
                found = [pieces.compare(flat[cuts[k]:cuts[k + 1]], data, int(bounds[k]), int(bounds[k + 1])) for k in range(batch.num_rows)]
                columns += [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "pieces", "decoded_sha256", "restored"][:len(columns)])


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", dropout: float = 0.1, seed: int = 17,
           decoded: bool = False) -> DataFrame:
    """Encode every text: ``id_col`` and ``pieces``, the ids of a SentencePiece BPE model.

    ``model`` is the .model file's path as the executors see it; environment variables in it are
    resolved there. Each candidate merge is skipped with probability ``dropout``, by a hash of
    ``seed``, the row's id, the unit's place in the text and the merge's place in the unit. Rows
    that repeat an id are numbered, and the number is hashed too, so each has a segmentation of
    its own. Null and empty texts have no pieces. Other columns are ignored. If ``decoded``, all
    pieces are decoded again: ``decoded_sha256`` (lower-case hex of the UTF-8 text) and ``restored``,
    whether that is the row's whole text (null: empty).
    """
    skipped = int(dropout * (1 << 32))

    rows, number = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")), F.lit(1)
    if skipped and not rows.groupBy("id").count().where("count > 1").isEmpty():
        number = F.row_number().over(Window.partitionBy("id").orderBy(F.xxhash64("text")))
    rows = rows.withColumn("number", number).select("id", "text", F.xxhash64(F.lit(seed), "id", "number").alias("draw"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, pieces array<int>" + ", decoded_sha256 string, restored boolean" * decoded
    return rows.mapInArrow(tidy(lambda batches: encode_batches(batches, model, skipped, decoded)), schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: str, id_col: str = "doc_id") -> DataFrame:
    """Texts of encoded rows: ``id_col``, ``text``. Rows without pieces give empty texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([pieces.text(x.values.to_numpy()) if x.is_valid else "" for x in batch.column(1)], pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), "pieces")
    return rows.mapInArrow(tidy(run), f"id {encoded.schema[id_col].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def encode_documents(docs: DataFrame, decoded: bool = False) -> DataFrame:
    """Documents as pieces of the 32k BPE vocabulary, with a tenth of the merges skipped."""
    return encode(docs, "$TOKENIZER_DIR/piece_bpe_32k.model", decoded=decoded).withColumn("n_pieces", F.size("pieces"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces, and whether decoding them gives the whole text back."""
    return encode_documents(documents(spark, folder), decoded=True)
