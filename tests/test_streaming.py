"""Streaming queries, stopped and restarted mid-way, against their batch equivalents."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import rows_of
from support import RAW_TABLES, data_dir
from starledger.functions.money import cents, from_cents, sum_cents
from starledger.plans import marts, silver
from starledger.plans.star import SilverTables, Star
from starledger.sources.raw import read_raw
from starledger.sources.storage import Warehouse
from starledger.streaming import transactions as streams


@pytest.fixture(scope="module")
def arrivals():
    """A folder of the sf0.01 tables whose transactions arrive as three files, the latest
    loads first and the earliest last; only the first file is present until ``release`` is called."""
    source = data_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="starledger-stream-")
    for t in RAW_TABLES:
        if t != "bank_transactions":
            shutil.copy(os.path.join(source, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    table = pq.read_table(os.path.join(source, "bank_transactions.parquet"))
    n = table.num_rows
    parts = [table.slice(2 * (n // 3)), table.slice(n // 3, n // 3), table.slice(0, n // 3)]
    pq.write_table(parts[0], os.path.join(folder, "bank_transactions-1.parquet"))

    def release():
        for i, part in enumerate(parts[1:], start=2):
            pq.write_table(part, os.path.join(folder, f"bank_transactions-{i}.parquet"))

    return folder, release, source


@pytest.fixture(scope="module")
def results(spark, arrivals):
    """Run every streaming query on the first file, restart them after the rest arrive."""
    folder, release, _ = arrivals
    wh = Warehouse(tempfile.mkdtemp(prefix="starledger-wh-"))
    star = Star.from_raw(spark, arrivals[2])
    runs = {
        "ingest": lambda: streams.ingest_transactions(spark, folder, wh),
        "alerts": lambda: streams.fraud_alerts(spark, folder, wh),
        "hourly": lambda: streams.hourly_channel_volume(spark, folder, wh),
        "customers": lambda: streams.customer_totals(spark, folder, wh),
        "daily": lambda: streams.daily_summary(spark, folder, wh, star),
    }
    first = {name: run().count() for name, run in runs.items()}
    release()
    final = {name: run() for name, run in runs.items()}
    return first, final


def test_first_run_saw_only_the_first_file(results, spark, arrivals):
    first, final = results
    assert 0 < first["ingest"] < final["ingest"].count()


def test_ingest_equals_batch_silver(results, spark, arrivals):
    _, final = results
    batch = SilverTables.from_raw(spark, arrivals[2]).fact.drop("process_timestamp")
    got = final["ingest"].drop("process_timestamp")
    assert rows_of(got.collect(), 9) == rows_of(batch.select(*got.columns).collect(), 9)


def test_alerts_once_per_fraud_transaction(results, spark, arrivals):
    _, final = results
    raw = read_raw(spark, arrivals[2], "bank_transactions").where(F.col("fraud_flag"))
    expected = raw.select("transaction_id").distinct().count()
    alerts = final["alerts"]
    assert alerts.count() == expected == alerts.select("transaction_id").distinct().count()


def test_hourly_channel_volume_equals_batch(results, spark, arrivals):
    _, final = results
    raw = read_raw(spark, arrivals[2], "bank_transactions")
    on_time = raw.where(F.col("loaded_at") <= F.col("transaction_ts") + F.expr("INTERVAL 24 HOURS"))
    unique = on_time.dropDuplicates(["transaction_id"])
    amount = silver.R.positive_or_null("transaction_amount")
    batch = unique.groupBy("channel_id", F.window("transaction_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("transaction_count"), from_cents(sum_cents(cents(amount))).alias("total_amount"),
    ).select("channel_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "transaction_count", "total_amount")
    assert rows_of(final["hourly"].collect(), 6) == rows_of(batch.collect(), 6)


def test_a_batch_that_runs_again_counts_once(spark):
    """As after a failure between a batch's writes and its commit. The rows are made up for the test."""
    path = tempfile.mkdtemp(prefix="starledger-hours-")
    batches = [[(1, 7, 9, 100), (2, 7, 9, None), (1, 7, 9, 100)], [(3, 7, 9, 50), (2, 7, 9, None), (4, None, 10, 5)]]
    for batch_id in (0, 0, 1, 1):
        rows = [(i, channel, dt.datetime(2024, 1, 5, hour), cents) for i, channel, hour, cents in batches[batch_id]]
        streams.hour_counter(path)(spark.createDataFrame(rows, "transaction_id long, channel_id long, hour timestamp, cents long"), batch_id)
    found = {(r["channel_id"], r["hour"].hour): (r["n"], r["cents"]) for r in spark.read.parquet(f"{path}/hours").collect()}
    assert found == {(7, 9): (3, 150), (None, 10): (1, 5)}


def test_customer_totals_equal_batch(results, spark, arrivals):
    _, final = results
    raw = read_raw(spark, arrivals[2], "bank_transactions").where(F.col("customer_id").isNotNull())
    amount = silver.R.positive_or_null("transaction_amount")
    batch = raw.dropDuplicates(["transaction_id"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"), from_cents(sum_cents(cents(amount))).alias("total_amount"),
        F.max("transaction_ts").alias("last_transaction_ts"))
    assert rows_of(final["customers"].collect(), 6) == rows_of(batch.collect(), 6)


def test_daily_summary_equals_batch_mart(results, spark, arrivals):
    _, final = results
    batch = marts.daily_summary(Star.from_raw(spark, arrivals[2]))
    got = final["daily"].select(*batch.columns)
    assert rows_of(got.collect(), 6) == rows_of(batch.collect(), 6)


def test_late_rows_exist_in_the_input(spark, arrivals):
    raw = read_raw(spark, arrivals[2], "bank_transactions")
    late = raw.where(F.col("loaded_at") > F.col("transaction_ts") + F.expr("INTERVAL 24 HOURS")).count()
    assert late > 0 and dt.date(2019, 1, 1) <= raw.agg(F.min("transaction_date")).first()[0]
