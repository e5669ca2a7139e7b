"""Mixing sources to target weights: how many words of each document a training mix takes.

Each document gets a random sort key, a hash of its id. Within each source, documents are
taken in key order until the source's target is spent; a target above the source's size
takes whole passes (epochs) first. The cut is found from sums: keys fall into ranges, the
ranges' word sums are added up per source, and only the one range that holds the cut is
sorted. So no source is gathered in one task, and texts never move.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.shared import documents, text_or_empty, written

#: Sources in code-point order take these weights in turn.
WEIGHTS = (5, 2, 1)


def word_count(text: str) -> Column:
    """Number of runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source_key``, ``source_size`` -> the same with ``target``.

    ``share`` of all words is dealt out by weight. A target stops at ``most`` times its
    source's size and the excess goes to the others by weight, until none is above: with the
    sources in order of size per weight, those up to some place are full and the rest divide
    what is left. One row per source, so the windows here are over a small table.
    """
    turn = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    cap, total = F.col("cap"), F.sum("source_size").over(Window.partitionBy())
    upto = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    ranked = sources.select("source_key", "source_size", F.array(*map(F.lit, weights))[turn].cast("double").alias("weight"),
                            (F.lit(float(most)) * F.col("source_size")).alias("cap"), (F.lit(float(share)) * total).alias("all"))
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    after = upto.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("all") - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    open_level = F.max(F.when(F.col("level") * F.col("weight") < cap, F.col("level"))).over(Window.partitionBy())
    return ranked.withColumn("level", level).select(
        "source_key", "source_size", F.least(cap, F.coalesce(open_level * F.col("weight"), cap)).alias("target"))


def _place(id_col: str, source_col: str, seed: int) -> list[Column]:
    """A row's source, null last in order, and its random sort key."""
    source = F.when(F.col(source_col).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source_col)))
    return [source.alias("source_key"), F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1).alias("key"), F.col(id_col).alias("id")]


def _budgets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float, range_rows: int | None) -> DataFrame:
    """One row per source: its target, whole ``passes``, and the row at which a last pass ends (``cut``) after ``cut_part`` words."""
    rows = sizes.count()
    ranges = max(1, -(-rows // (range_rows or max(1, math.isqrt(rows)))))
    sizes = sizes.withColumn("range", F.floor(F.col("key") / F.lit(2.0 ** 63) * ranges))
    sums = written(sizes.groupBy("source_key", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    targets = source_targets(sums.groupBy("source_key").agg(F.sum("words").alias("source_size")), weights, share, most)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    plan = written(targets.withColumn("passes", passes).withColumn("rest", budget - F.col("passes") * F.col("source_size")), "mix-targets")
    running = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut_range = written(
        sums.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .join(plan.select("source_key", "rest"), "source_key")
        .where("before <= rest AND rest < before + words")
        .select("source_key", "range", (F.col("rest") - F.col("before")).alias("rest")),
        "mix-cuts",
    )
    earlier = Window.partitionBy("source_key").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        sizes.join(cut_range, ["source_key", "range"])
        .withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .where("before <= rest AND rest < before + size")
        .select("source_key", F.struct("key", "id").alias("cut"), (F.col("rest") - F.col("before")).alias("cut_part"))
    )
    return written(plan.join(cuts, "source_key", "left"), "mix-plan")


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 17,
             range_rows: int | None = None) -> DataFrame:
    """Words of each document that the mix takes.

    Returns one row per input row: ``id_col``, ``source_col``, ``size`` (words; null text: 0),
    ``source_size``, ``target`` (of its source), ``taken`` (words taken, repeats counted),
    ``copies`` (whole passes over the source) and ``part`` (further words, from the text's start;
    above 0 and below ``size`` only where a source's budget ends). A null source is a source of its
    own, last in order. Rows that repeat an id are taken alike. Reruns agree. Other columns
    are ignored. A range of keys holds about ``range_rows`` rows, by default as many as there are
    ranges, so that a source's ranges and the rows around its cut
    both grow only with the square root of the table.
    """
    sizes = written(docs.select(*_place(id_col, source_col, seed), word_count(text_col).alias("size")), "mix-sizes")
    part = F.when(_before_cut(), F.col("size")).when(_at_cut(), F.col("cut_part")).otherwise(F.lit(0))
    return sizes.join(_budgets(sizes, weights, share, most, range_rows), "source_key").withColumn("part", part).select(
        F.col("id").alias(id_col), F.expr("CASE WHEN source_key <> '1' THEN substr(source_key, 2) END").alias(source_col),
        "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("part")).alias("taken"),
        F.col("passes").alias("copies"), "part")


def _before_cut() -> Column:
    return F.coalesce(F.struct("key", "id") < F.col("cut"), F.lit(False))


def _at_cut() -> Column:
    return F.coalesce(F.struct("key", "id") == F.col("cut"), F.lit(False))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space kept."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), n.cast("int")), "")


def mixed(docs: DataFrame, text_col: str = "text", weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
          seed: int = 17, range_rows: int | None = None) -> DataFrame:
    """The mix itself: the rows of ``docs`` (with ``doc_id`` and ``source``), as often as the mix takes them.

    The text at which a source's budget ends is cut after its last word taken. Each row is decided
    by its source's budget alone, where it is read.
    """
    sizes = written(docs.select(*_place("doc_id", "source", seed), word_count(text_col).alias("size")), "mix-sizes")
    plan = _budgets(sizes, weights, share, most, range_rows).select("source_key", "passes", "cut", "cut_part")
    place = F.struct(*_place("doc_id", "source", seed))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), place.alias("at")).select("doc", "at.*").join(plan, "source_key")
    whole = F.array_repeat(F.lit(-1).cast("long"), (F.col("passes") + _before_cut().cast("long")).cast("int"))
    taken = F.concat(whole, F.when(_at_cut() & (F.col("cut_part") > 0), F.array("cut_part")).otherwise(F.array().cast("array<long>")))
    rows = rows.select("doc", F.explode(taken).alias("part")).select("doc.*", F.col("part").alias("__part"))
    text = F.when(F.col("__part") < 0, F.col(text_col)).otherwise(first_words(F.col(text_col), F.col("__part")))
    return rows.withColumn(text_col, text).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The share of every document in a mix of all sources by weight."""
    return mix_plan(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "copies", "part")
