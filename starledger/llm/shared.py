"""Helpers of the corpus operators: written intermediate tables, and Arrow batches cut by bytes."""

from __future__ import annotations

import contextlib
import contextvars
import ctypes
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.sources.storage import shared_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


#: Folders that ``written`` has made for the operator that is running.
_made: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("made", default=None)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the session's shared storage and read it back.

    Later steps then restart from these files if an executor is lost, and Spark
    knows the table's real size when it plans joins with it.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/starledger/{name}-{uuid.uuid4().hex[:12]}"
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables that ``written`` makes within this block, except those written by the function it gives."""
    made: list[str] = []
    token = _made.set(made)

    def kept(df: DataFrame, name: str) -> DataFrame:
        found = written(df, name)
        made.pop()
        return found

    try:
        yield kept
    finally:
        _made.reset(token)
        for path in made:
            at = spark._jvm.org.apache.hadoop.fs.Path(path)
            at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)


def row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """What tells different documents apart: the id, or if rows repeat an id, the id with a hash of the text."""
    if docs.groupBy(id_col).count().where("count > 1").isEmpty():
        return F.col(id_col)
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("text"))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and each row's first byte (one more entry at the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=column.offset + len(column) + 1)[column.offset:]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def by_bytes(batch: pa.RecordBatch, text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of at most ``limit`` text bytes; a longer text stands alone."""
    if not batch.num_rows:
        return
    _, bounds = text_buffer(batch.column(batch.schema.get_field_index(text)))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(run: Batches) -> Batches:
    """``run``, but the memory that it freed goes back to the system when a task ends.

    Spark keeps Python workers for later tasks, so what they hold on to adds up beside the executor.
    """
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return tidied


def repeated(rows: DataFrame) -> DataFrame:
    """The rows whose first column, a long, has the same value in another row, and a few more.

    Rows are range-sorted by all columns, which also spreads a value of very many rows over tasks;
    each row is compared with its neighbours. The first and last row of a task always stay.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, like_before = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch])
            key = table.column(0).to_numpy()
            same = key[1:] == key[:-1]
            before = np.concatenate([[like_before], same])
            last = len(key) - 1
            yield from table.slice(0, last).filter(pa.array(before[:-1] | same)).to_batches()
            held, like_before = table.slice(last).combine_chunks().to_batches()[0], before[-1]
        if held is not None:
            yield held

    return rows.repartitionByRange(*rows.columns).sortWithinPartitions(*rows.columns).mapInArrow(keep, rows.schema)
