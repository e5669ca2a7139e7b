"""Exact Jaccard similarity join of texts on word shingles, through an index of count vectors.

The shingles of a text are hashed into groups; the number in each group makes the text a
point. Texts as similar as asked differ in few shingles, so if the groups are cut into more
blocks than that, their points agree in a whole block. The index therefore has one tree level
of blocks, with all points that agree in a block in one leaf. Points of a leaf are compared
through the bound that an overlap is at most the sum of the smaller counts, and pairs that
pass are verified on their full shingle sets. No similar pair is missed.

Identical sets are joined first. In a leaf every text is compared with the leaf's smallest
id. Where this leaves a leaf in several components, its texts are compared with those that share
one of their rarest shingles, so that a passage common to very many texts makes no pairs. Of texts
that share such a shingle, all are first compared with the one that has most in common with others,
as the original of many edited copies has. This joins large groups of near copies with few pairs,
and only texts still apart are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.components import components
from starledger.llm.shared import by_bytes, documents, repeated, row_key, scratch, text_buffer, text_or_empty, tidy, written
from starledger.llm.words import NOT_SPACE, WordScanner, mix, shingles

#: Shingle hashes have 51 bits, so that a row number fits above them for sorting.
BITS = 51
ROWS = 1 << (64 - BITS)
#: Length of the count vectors that bound overlaps.
GROUPS = 64
#: Bits of the filter that tells which texts are read again (2 MB).
FILTER = 1 << 24
#: Hash bins in which shingles are counted.
BINS = 1 << 18


def shingle_sets(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order, and the number of each text's first one (one more entry at the end).

    A text with fewer than ``size`` words has its whole sequence as its only shingle.
    """
    n = np.diff(first)
    rows = np.repeat(np.arange(len(n)), n)
    starts = np.flatnonzero(np.arange(len(rows)) + size <= first[1:][rows])
    rows, values = rows[starts], shingles(hashes, size)[starts]
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        rows = np.concatenate([rows, short])
        values = np.concatenate([values, *(shingles(hashes[first[r]:first[r + 1]], n[r]) for r in short)])
    keys = np.sort((rows.astype(np.uint64) << np.uint64(BITS)) | (values >> np.uint64(64 - BITS)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys & np.uint64((1 << BITS) - 1), np.searchsorted(keys, np.arange(len(n) + 1, dtype=np.uint64) << np.uint64(BITS))


class Blocks:
    """How many blocks the groups are cut into, for texts of each size.

    Sizes fall into bands. For a pair whose larger set lies in a band, the two sets differ in at
    most ``differences`` shingles, so of ``blocks`` blocks at least one agrees. A set takes part in
    its own band, and in the next if a partner could lie there.
    """

    def __init__(self, percent: int, widen: float = 1.5, most: int = 1 << 40):
        self.percent = percent
        lows = [1]
        while lows[-1] < most:
            lows.append(max(lows[-1] + 1, int(lows[-1] * widen)))
        self.lows = np.array(lows)
        self.tops = np.append(self.lows[1:] - 1, most * 2)
        self.differences = self.unlike(2 * self.tops)
        self.blocks = self.differences + 2 + self.differences // 64

    def unlike(self, sizes: np.ndarray) -> np.ndarray:
        """Most shingles in which two similar sets of this total size can differ."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def bands(self, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = np.searchsorted(self.lows, n, side="right") - 1
        return own, 100 * n >= self.percent * self.lows[own + 1]

    def leaves(self, values: np.ndarray, first: np.ndarray, rows: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaf keys of the sets ``rows`` in their ``band``, and the row of each key."""
        n = first[rows + 1] - first[rows]
        count = self.blocks[band].astype(np.uint64)
        owner = np.repeat(np.arange(len(rows)), n)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[rows], n)
        scaled = (values[at] >> np.uint64(BITS - 32)) * count[owner]
        block = scaled >> np.uint64(32)
        with np.errstate(over="ignore"):
            group = mix((scaled & np.uint64(0xFFFFFFFF)) + np.uint64(1))
            start = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (block[1:] != block[:-1])])) if len(owner) else np.zeros(0, np.int64)
            sums = np.add.reduceat(group, start) if len(start) else np.zeros(0, np.uint64)
            names = (band.astype(np.uint64)[owner[start]] << np.uint64(40)) + block[start]
            keys, owners = [mix(sums + mix(names))], [rows[owner[start]]]
            # Empty blocks matter only to sets that could agree with a partner in nothing else.
            empty = self.blocks[band] - np.bincount(owner[start], minlength=len(rows))
            largest = np.minimum(100 * n // self.percent, self.tops[band])
            for k in np.flatnonzero(empty >= self.blocks[band] - self.unlike(n + largest)):
                free = np.setdiff1d(np.arange(self.blocks[band[k]]), block[start][owner[start] == k].astype(np.int64))
                keys.append(mix(mix((np.uint64(band[k]) << np.uint64(40)) + free.astype(np.uint64))))
                owners.append(np.full(len(free), rows[k]))
        return np.concatenate(keys), np.concatenate(owners)


def _runs(batches: Iterator[pa.RecordBatch], limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS - 1):
            yield from by_bytes(whole.slice(start, ROWS - 1), "text", limit)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def index_entries(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """For each text its set's size ``n``, a hash of the set, and its leaves.

    A set has no leaves if only an identical one can be similar, or if an identical one of the same batch has them.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, blocks = WordScanner(NOT_SPACE), Blocks(percent)
        for batch in _runs(batches):
            hashes, _, words = scanner.scan(*text_buffer(batch.column(1)))
            values, first = shingle_sets(hashes, words, size)
            n = np.diff(first)
            whole, full = np.zeros(len(n), np.uint64), np.flatnonzero(n)
            if len(full):
                whole[full] = np.add.reduceat(mix(values + np.uint64(7)), first[full])
            own, reaches = blocks.bands(np.maximum(n, 1))
            found = []
            single = full[np.unique(whole[full], return_index=True)[1]]
            for rows, band in ((single, own[single]), (single[reaches[single]], own[single[reaches[single]]] + 1)):
                differ = blocks.differences[band] > 0
                found.append(blocks.leaves(values, first, rows[differ], band[differ]))
            keys, owners = (np.concatenate(x) for x in zip(*found))
            keys = keys[np.argsort(owners, kind="stable")]
            ends = np.concatenate([[0], np.cumsum(np.bincount(owners.astype(np.int64), minlength=len(n)))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(whole.view(np.int64)), _lists(keys.view(np.int64), ends)], ["id", "n", "whole", "leaves"])

    return texts.mapInArrow(tidy(make), f"id {texts.schema['id'].dataType.simpleString()}, n long, whole long, leaves array<long>")


def _candidate_sets(texts: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Shingle sets and count vectors of the texts with given ids (and of a few others).

    The ids become a bit filter of fixed size, so that texts are chosen where they are read.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER)) + 1
    bits = np.zeros(FILTER, bool)
    for row in ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():
        part = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        bits[(row["part"] - 1) * len(part):row["part"] * len(part)] = part
    packed = np.packbits(bits)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).view(bool)
        for batch in batches:
            yield batch.filter(pa.array(wanted[batch.column(2).to_numpy() - 1]))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(NOT_SPACE)
        for batch in _runs(chosen(batches)):
            hashes, _, words = scanner.scan(*text_buffer(batch.column(1)))
            values, first = shingle_sets(hashes, words, size)
            n = np.diff(first)
            group = np.repeat(np.arange(len(n)), n) * GROUPS + (values & np.uint64(GROUPS - 1)).astype(np.int64)
            counts = np.bincount(group, minlength=len(n) * GROUPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), _lists(counts, np.arange(len(n) + 1) * GROUPS), _lists(values.view(np.int64), first)], ["id", "n", "counts", "shingles"])

    return texts.withColumn("place", place).mapInArrow(tidy(make), f"id {texts.schema['id'].dataType.simpleString()}, n long, counts array<int>, shingles array<long>")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar: bounded by their count vectors, then verified."""
    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    def enough(overlap: str) -> str:
        return f"{100 + percent} * {overlap} >= {percent} * (n_a + n_b)"

    bound = "aggregate(zip_with(counts_a, counts_b, (x, y) -> least(x, y)), 0L, (s, x) -> s + x)"
    near = pairs.join(side("a", "n", "counts"), "a").join(side("b", "n", "counts"), "b").where(enough(bound)).select("a", "b", "n_a", "n_b")
    near = written(near, "shingle-pairs")
    return near.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b").where(enough("size(array_intersect(shingles_a, shingles_b))")).select("a", "b")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each text, so many that similar texts have one in common.

    Shingles are ordered from rare to common, by the counts of their hash bins among all these
    sets. A similar pair shares one of the first shingles of both, as many as the sets may differ
    in and one more; any order that is the same for all texts keeps this true. ``left`` is what is left
    of a text's ``n`` shingles from this one on. Nearly all that no other text has among
    its own are left out; ``common`` is the share of a text's shingles that stay.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BINS, np.int64)
        for batch in batches:
            totals += np.bincount(batch.column(0).flatten().to_numpy() % BINS, minlength=BINS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bin", "n"])

    counted = sets.select("shingles").mapInArrow(tidy(tally), "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    spread = np.zeros(BINS, np.int64)
    spread[counted["bin"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                values, n = batch.column(1).flatten().to_numpy(), np.diff(batch.column(1).offsets.to_numpy())
                row, texts = np.repeat(np.arange(len(n)), n), spread[values % BINS]
                order = np.lexsort((values, texts, row))
                place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                early = (place <= (n - -(-percent * n // 100))[row]) & (texts[order] > 1)
                size = n[row[early]].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(values[order[early]]), batch.column(0).take(pa.array(row[early])), pa.array(size), pa.array(size - place[early])], ["shingle", "id", "n", "left"])

    rare = written(sets.select("id", "shingles").mapInArrow(tidy(rarest), f"shingle long, id {sets.schema['id'].dataType.simpleString()}, n long, left long"), "shingle-rare")
    shared = written(repeated(rare), "shingle-shared")
    common = shared.groupBy("id").agg((F.count("*") / F.max("n")).alias("common"))
    return written(shared.join(common, "id"), "shingle-shared")


def _rare_pairs(rare: DataFrame, placed: DataFrame, percent: int, leads: bool) -> DataFrame:
    """Pairs of texts with a common rare shingle, in different components (``id``, ``component``), that may be similar.

    At the first shingle that they share, what is left of either set must still allow the overlap.
    With ``leads``, each shingle's texts are paired only with the one that has most in common with others.
    """
    rows = rare.join(placed, "id")
    other = F.struct(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("left").alias("left_b"), F.col("component").alias("with"))
    groups = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max_by(other, F.struct("common", "id")).alias("other")).where("low <> high")
    if leads:
        pairs = rows.join(groups.select("shingle", "other"), "shingle").where("component <> other.with")
    else:
        rows = rows.join(groups.select("shingle"), "shingle", "left_semi")
        pairs = rows.join(rows.select("shingle", other.alias("other")), "shingle").where("component < other.with")
    pairs = pairs.select("id", "n", "left", "other.*").where(f"{100 + percent} * least(left, left_b) >= {percent} * (n + n_b)")
    return pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` / 100.

    A text's set holds its distinct shingles of ``size`` words (runs of anything but ASCII white
    space, A-Z taken as a-z), compared by 51-bit hashes; a shorter text is one shingle. Returns one
    row per input row: ``id_col``, ``n_shingles`` and ``component_id``, the smallest id reachable by
    links. Texts that are null or without words link with nothing. Different texts with the same id are
    documents of their own; rows equal in id and text count as one. Other columns are ignored.
    """
    key = row_key(docs, id_col, text_col)
    texts = docs.select(key.alias("id"), text_or_empty(text_col).alias("text"))
    with scratch(docs.sparkSession) as kept:
        found = kept(_groups(texts, size, percent), "shingle-groups")
    if texts.schema["id"].dataType != docs.schema[id_col].dataType:
        found = found.withColumns({"id": F.col("id.id"), "component_id": F.col("component_id.id")})
    return found.withColumnRenamed("id", id_col)


def _groups(texts: DataFrame, size: int, percent: int) -> DataFrame:
    # The leaves are many times the rest, so they are made anew for their shuffle instead of being stored.
    indexed = index_entries(texts, size, percent)
    entries = written(indexed.drop("leaves"), "shingle-entries")
    first = entries.where("n > 0").groupBy("n", "whole").agg(F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    classes = written(entries.select("id", "n", "whole").join(written(first, "shingle-copies"), ["n", "whole"], "left").select("id", "n", F.coalesce("first", "id").alias("first")), "shingle-classes")
    # Every leaf entry stands for its set, under the smallest id that has it.
    leaves = repeated(indexed.select(F.explode("leaves").alias("leaf"), "id")).join(classes.select("id", "first"), "id").select("leaf", F.col("first").alias("id")).distinct()
    leaves = written(leaves, "shingle-leaves")
    sets = written(_candidate_sets(texts, leaves.select("id"), size), "shingle-sets")
    lead = leaves.groupBy("leaf").agg(F.min("id").alias("a"))
    tested = written(leaves.join(lead, "leaf").where("id <> a").select("a", F.col("id").alias("b")).distinct(), "shingle-leads")
    links = written(similar(tested, sets, percent), "shingle-links")
    found = components(links)

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))

    split = placed(leaves).groupBy("leaf").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("leaf")
    unsure = written(leaves.join(split, "leaf", "left_semi").select("id").distinct(), "shingle-unsure")
    rare = _rare_shingles(sets, percent)
    for leads in (True, False):
        pairs = written(_rare_pairs(rare, placed(unsure), percent, leads).join(tested, ["a", "b"], "left_anti"), "shingle-leads")
        more = written(similar(pairs, sets, percent), "shingle-links")
        tested = tested.union(pairs)
        if not more.isEmpty():
            links = links.union(more)
            found = components(links)
    return (
        classes.join(found.withColumnRenamed("id", "first"), "first", "left")
        .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
    )


def document_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(documents(spark, folder), size=4, percent=85)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones (five words, 0.8), with its own columns.

    Rows equal in id and text stay or go together; different texts with the same id are told apart.
    """
    rows = docs.select(row_key(docs).alias("key"), "text", F.struct(*docs.columns).alias("doc"))
    dropped = written(similar_groups(rows, "key").where("key <> component_id").select("key"), "similar-dropped")
    return rows.join(dropped, "key", "left_anti").select("doc.*")
