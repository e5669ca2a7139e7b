"""Passages that repeat across texts, found with a sparse suffix array.

In every window of consecutive words, the run with the smallest hash is selected. Two texts that
share a passage of the asked length select the same run in it, so suffixes matter only where the
window at their beginning selects a run that occurs again. Those suffixes are range-sorted by a
hash of that run and one of the whole window; neighbours of different texts that agree in both
share a passage, whatever else the texts hold. Windows that overlap are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.shared import by_bytes, documents, repeated, text_buffer, text_or_empty, tidy, written
from starledger.llm.words import NOT_SPACE, WordScanner, shingles

#: Words of the run that a window selects.
RUN = 16


def choices(hashes: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows of ``least`` words, and the place that each selects; shorter texts have none."""
    if len(hashes) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(np.arange(len(hashes)) + least <= first[1:][row])
    return starts, starts + np.lib.stride_tricks.sliding_window_view(shingles(hashes, RUN), least - RUN + 1)[starts].argmin(1)


def _suffixes(texts: DataFrame, least: int) -> DataFrame:
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(NOT_SPACE)
        for whole in batches:
            for batch in by_bytes(whole, "text", 1 << 20):
                hashes, _, first = scanner.scan(*text_buffer(batch.column(1)))
                places = np.unique(choices(hashes, first, least)[1])
                runs = shingles(hashes, RUN)[places]
                row = np.searchsorted(first, places, side="right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), batch.column(0).take(pa.array(row)), pa.array(places - first[row])], ["run", "id", "place"])

    return texts.mapInArrow(tidy(select), f"run long, id {texts.schema['id'].dataType.simpleString()}, place long")


def _windows(texts: DataFrame, least: int) -> DataFrame:
    """Every window of ``least`` words that selects one of its text's ``places``: the run there, a hash of the window, and its first word."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(NOT_SPACE)
        for whole in batches:
            for batch in by_bytes(whole, "text", 1 << 20):
                hashes, _, first = scanner.scan(*text_buffer(batch.column(1)))
                places, wanted = batch.column(2), np.zeros(len(hashes), bool)
                row, places = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy())), places.flatten().to_numpy()
                # Places of another text with the same id may lie beyond the end of this one.
                inside = places < np.diff(first)[row]
                wanted[(places + first[row])[inside]] = True
                starts, chosen = choices(hashes, first, least)
                starts, chosen = starts[wanted[chosen]], chosen[wanted[chosen]]
                row = np.searchsorted(first, starts, side="right") - 1
                runs, windows = (shingles(hashes, size)[at].view(np.int64) for size, at in ((RUN, chosen), (least, starts)))
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(windows), batch.column(0).take(pa.array(row)), pa.array(starts - first[row])], ["run", "window", "id", "start"])

    return texts.mapInArrow(tidy(add), f"run long, window long, id {texts.schema['id'].dataType.simpleString()}, start long")


def _in_two_texts(rows: DataFrame) -> DataFrame:
    """The windows that stand in two different texts.

    Windows are range-sorted, so those of one content are neighbours, over several tasks if they
    are many. What a task cannot decide alone, at its first and last content, is decided after.
    """
    order = ["run", "window", "id", "start"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, proven, begins = None, None, True

        def marked(table: pa.Table, undecided: np.ndarray) -> list[pa.RecordBatch]:
            return table.append_column("undecided", pa.array(undecided)).combine_chunks().to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
            run, window, ids = table.column(0).to_numpy(), table.column(1).to_numpy(), np.asarray(table.column(2).to_pandas())
            edge = np.concatenate([[True], (run[1:] != run[:-1]) | (window[1:] != window[:-1])])
            starts = np.flatnonzero(edge)
            two = np.logical_or.reduceat(~edge & np.concatenate([[False], ids[1:] != ids[:-1]]), starts)
            two[0] |= proven == (run[0], window[0])
            undecided = np.zeros(len(starts), bool)
            undecided[0] = begins and not two[0]
            end = len(run) if two[-1] else starts[-1]
            size = np.diff(np.append(starts, len(run)))
            stays = np.repeat(two | undecided, size)[:end]
            yield from marked(table.slice(0, end).filter(pa.array(stays)), np.repeat(undecided, size)[:end][stays])
            held, proven, begins = table.slice(end), (run[-1], window[-1]) if two[-1] else None, begins and len(starts) == 1
        if held:
            yield from marked(held, np.ones(held.num_rows, bool))

    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = written(ordered.mapInArrow(tidy(compare), f"run long, window long, id {rows.schema['id'].dataType.simpleString()}, start long, undecided boolean"), "suffix-matches")
    undecided, content = found.where("undecided"), ["run", "window"]
    shared = found.join(F.broadcast(undecided.select(content).distinct()), content).groupBy(content).agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return found.where("NOT undecided").select(order).union(undecided.join(F.broadcast(shared), content, "left_semi").select(order))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50) -> DataFrame:
    """Passages of at least ``least`` words (more than 16) that another text holds too.

    Returns one row per passage: ``id_col``, ``start_word`` (words counted from 0) and ``n_words``.
    Words are runs of anything but ASCII white space, A-Z taken as a-z. Overlapping passages of a
    text are joined, also if they repeat in different texts. Texts without such a passage, null,
    empty and shorter texts have no row. Ids should be unique; rows that repeat an id count as one
    text. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    kept = repeated(written(_suffixes(texts, least), "suffixes"))
    places = written(kept.groupBy("id").agg(F.collect_set("place").alias("places")), "suffix-places")
    windows = written(_windows(texts.join(places, "id"), least), "suffix-windows")
    spans = _in_two_texts(windows).select("id", "start", (F.col("start") + least).alias("end"))
    earlier = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))).withColumn("part", F.sum("new").over(earlier))
    return spans.groupBy("id", "part").agg(F.min("start").alias("start"), F.max("end").alias("end")).select(
        F.col("id").alias(id_col), F.col("start").alias("start_word"), (F.col("end") - F.col("start")).alias("n_words"))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents hold."""
    return repeated_passages(documents(spark, folder))
