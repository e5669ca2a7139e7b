"""Late rows, corrections, emptied extracts, part files and infinite amounts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from starledger.functions import rules as R
from starledger.operators.keys import sequence_key
from starledger.plans import jobs
from starledger.sources.raw import RAW_SCHEMAS
from starledger.sources.storage import Warehouse, read_silver
from starledger.streaming.transactions import run_until_caught_up, transaction_stream

DAY = dt.date(2025, 10, 30)


def new_warehouse():
    return Warehouse(tempfile.mkdtemp(prefix="starledger-wh-"))


def merge(spark, rows, wh):
    batches = spark.createDataFrame(rows, "id long, value string, month int, day int, at int")
    merged = jobs.merge_batches(spark, batches, wh.state("table"), "id", "day", ["at"], "month")
    return {(r["id"], r["value"]) for r in merged.collect()}


def test_late_rows_corrections_and_older_batches_are_merged(spark):
    wh = new_warehouse()
    assert merge(spark, [(1, "a", 1, 5, 1), (2, "b", 1, 5, 2), (2, "c", 1, 5, 3)], wh) == {(1, "a"), (2, "c")}
    assert merge(spark, [(3, "late", 1, 5, 1)], wh) == {(1, "a"), (2, "c"), (3, "late")}
    assert merge(spark, [(1, "corrected", 1, 5, 1)], wh) == {(1, "corrected"), (2, "c"), (3, "late")}
    assert merge(spark, [(1, "old", 1, 4, 9), (4, "d", 2, 4, 1)], wh) == {(1, "corrected"), (2, "c"), (3, "late"), (4, "d")}


def test_a_rerun_with_an_empty_extract_clears_its_own_date(spark):
    wh, full, empty = new_warehouse(), tempfile.mkdtemp(), tempfile.mkdtemp()
    schema = RAW_SCHEMAS["bank_channels"]
    row = tuple(7 if f.name == "channel_id" else None for f in schema.fields)
    spark.createDataFrame([row], schema).write.parquet(f"{full}/bank_channels.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{empty}/bank_channels.parquet")
    other = DAY + dt.timedelta(days=1)
    jobs.load_silver(spark, full, wh, "channel", DAY)
    jobs.load_silver(spark, full, wh, "channel", other)
    assert jobs.load_silver(spark, empty, wh, "channel", DAY).count() == 0
    assert read_silver(spark, wh.silver("channel"), other).count() == 1


def test_streams_read_folders_of_part_files(spark):
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    schema = RAW_SCHEMAS["bank_transactions"]
    rows = [tuple(k if f.name == "transaction_id" else None for f in schema.fields) for k in range(20)]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/bank_transactions.parquet")
    stream = transaction_stream(spark, folder).select("transaction_id")
    for _ in range(2):
        run_until_caught_up(stream.writeStream.format("parquet").option("checkpointLocation", f"{out}/log").option("path", f"{out}/data"))
        assert spark.read.parquet(f"{out}/data").count() == 20


def test_sequence_numbers_do_not_repeat(spark):
    rows = spark.range(180_900).select(F.xxhash64("id").alias("key"), F.rand(3).alias("other"))
    found = sequence_key(rows, ["key"], "n", partitions=20).agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(found) == (180_900, 1, 180_900)


def test_infinite_amounts_become_null(spark):
    rows = spark.createDataFrame([(float("inf"),), (float("-inf"),), (float("nan"),), (None,), (2.5,)], "amount double")
    assert [r[0] for r in rows.select(R.as_double("amount")).collect()] == [None, None, None, None, 2.5]
