"""Exact copies among texts, found by 64-bit keys and decided by whole texts.

One small entry (id, key, SHA-256) per text is written, and keys are counted. Those that occur more
than once are listed in files, which an extendible-hash directory lays out: it starts with one
bucket and doubles until no bucket holds more than a set number of keys, and each bucket is one
sorted run. Only texts with a listed key are read again. They are grouped by key and whole text,
after equal texts were merged where they were read, so different texts under one key have groups
of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.shared import documents, text_or_empty, written

#: The directory never has more than 2 ** DEPTH slots.
DEPTH = 12


def directory(counts: dict[int, int], capacity: int, depth: int = DEPTH) -> list[int]:
    """Bucket of each of the 2 ** depth slots, for the entries counted in each slot.

    A bucket is a run of slots that share leading bits. Overfull buckets are split in two
    until they fit or hold a single slot.
    """
    buckets, waiting = [], [(0, 1 << depth)]
    while waiting:
        start, size = waiting.pop()
        if size > 1 and sum(counts.get(s, 0) for s in range(start, start + size)) > capacity:
            waiting += [(start + size // 2, size // 2), (start, size // 2)]
        else:
            buckets.append(size)
    return [k for k, size in enumerate(buckets) for _ in range(size)]


def _slot() -> Column:
    return F.shiftrightunsigned("key", 64 - DEPTH).cast("int")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_entries: int = 1_000_000) -> DataFrame:
    """Group identical texts; of each group the row with the largest id stays.

    Returns one row per input row: ``id_col``, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex of the UTF-8 text). Null
    texts count as empty. Rows that repeat an id count as rows of their own. Other columns
    are ignored.
    """
    text = text_or_empty(text_col)
    entries = written(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("sha")), "copy-entries")
    keys = entries.groupBy("key").agg(F.count("*").alias("n"))
    slots = keys.groupBy(_slot().alias("slot")).agg(F.count("*").alias("n"), F.sum((F.col("n") > 1).cast("int")).alias("repeated")).collect()
    if not any(row["repeated"] for row in slots):
        return _result(entries.withColumns({"keep": F.col("id"), "size": F.lit(1).cast("long")}), id_col)
    buckets = directory({row["slot"]: row["n"] for row in slots}, bucket_entries)
    bucket = F.split(F.lit(",".join(map(str, buckets))), ",")[_slot()].cast("int")
    repeated = written(
        keys.where("n > 1").select("key", bucket.alias("bucket")).repartition(max(buckets) + 1, "bucket").sortWithinPartitions("bucket", "key").select("key"),
        "copy-index",
    )
    # Equal texts meet in one group after they were merged where they were read; grouping compares their bytes.
    chains = (
        docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
        .join(repeated, "key", "left_semi")
        .groupBy("key", "text").agg(F.max("id").alias("keep"), F.count("*").alias("size"))
        .select("key", F.sha2("text", 256).alias("sha"), "keep", "size")
    )
    found = entries.join(written(chains, "copy-chains"), ["key", "sha"], "left")
    return _result(found.withColumns({"keep": F.coalesce("keep", "id"), "size": F.coalesce("size", F.lit(1))}), id_col)


def _result(found: DataFrame, id_col: str) -> DataFrame:
    return found.select(
        F.col("id").alias(id_col), F.col("keep").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("id") == F.col("keep")).alias("kept"), F.col("sha").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical documents, and the one of each group that stays."""
    return exact_copies(documents(spark, folder))


def without_copies(docs: DataFrame) -> DataFrame:
    """One row for each different text, with its own columns: that of the largest id, and one of its rows if they repeat the id."""
    groups = exact_copies(docs)
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        # A list of ids alone is short enough for a broadcast far longer, and then no text is moved.
        dropped = written(groups.where("NOT kept").select(F.col("doc_id").alias("dropped_id")), "copies-dropped")
        return docs.join(dropped, F.col("doc_id") == F.col("dropped_id"), "left_anti")
    found = groups.where("group_size > 1").groupBy(F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha"))
    copies = written(found.agg(F.max("kept").alias("kept"), F.count("*").alias("n")), "copies-found")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), F.sha2(text_or_empty("text"), 256).alias("sha"))
    single = rows.join(copies.where("NOT kept OR n > 1"), ["id", "sha"], "left_anti").select("doc.*")
    again = copies.where("kept AND n > 1")
    if again.isEmpty():
        return single
    one = rows.join(again, ["id", "sha"], "left_semi").groupBy("id", "sha").agg(F.max_by("doc", F.xxhash64("doc")).alias("doc"))
    return single.union(one.select("doc.*"))
