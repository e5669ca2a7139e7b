"""Jobs that write: partitioned loads, reruns, appends, snapshots, upserts, publishing and refreshes."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from support import data_dir
from starledger.plans import jobs, marts
from starledger.plans import model as M
from starledger.plans.star import Star
from starledger.sources.raw import read_raw
from starledger.sources.storage import Warehouse, read_silver, read_table

D1 = M.DEFAULT_PROCESS_DATE
D2 = dt.date(2025, 10, 31)


@pytest.fixture()
def wh():
    return Warehouse(tempfile.mkdtemp(prefix="starledger-wh-"))


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def test_rerun_keeps_other_dates_and_replaces_its_own(spark, folder, wh):
    raw_rows = read_raw(spark, folder, "bank_transactions").count()
    for date in (D1, D2, D2):
        jobs.load_silver(spark, folder, wh, "fact", date)
    back = read_table(spark, wh.silver("fact"))
    counts = {r["process_date"]: r["count"] for r in back.groupBy("process_date").count().collect()}
    assert counts == {D1: raw_rows, D2: raw_rows}


def test_append_keeps_earlier_loads(spark, folder, wh):
    raw_rows = read_raw(spark, folder, "bank_customers").count()
    for date in (D1, D1, D2):
        jobs.load_silver(spark, folder, wh, "customer", date, mode="append")
    back = read_table(spark, wh.silver("customer"))
    counts = {r["process_date"]: r["count"] for r in back.groupBy("process_date").count().collect()}
    assert counts == {D1: 2 * raw_rows, D2: raw_rows}


def test_snapshot_reads_only_its_partition(spark, folder, wh):
    jobs.load_silver(spark, folder, wh, "fact", D1)
    jobs.load_silver(spark, folder, wh, "fact", D2)
    snap = read_silver(spark, wh.silver("fact"), D2)
    plan = snap._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "process_day" in plan
    assert snap.where(F.col("process_date") != F.lit(D2)).count() == 0
    assert snap.count() == read_raw(spark, folder, "bank_transactions").count()


def test_load_writes_audit_and_archive(spark, folder, wh):
    jobs.load_silver(spark, folder, wh, "account", D1)
    audits = jobs.read_audits(spark, wh, D1).collect()
    assert [(a["table_name"], a["layer"]) for a in audits] == [("account", "bronze")]
    archived = spark.read.parquet(f"{wh.archive('account')}/process_date={D1.isoformat()}")
    raw = read_raw(spark, folder, "bank_accounts")
    assert archived.count() == raw.count()
    nulls = {c for c in raw.columns if raw.where(F.col(c).isNull()).count() > 0}
    assert set(archived.columns) == nulls


def test_upsert_is_one_row_per_id_and_resumes(spark, folder, wh):
    raw = read_raw(spark, folder, "bank_transactions")
    distinct_ids = raw.select("transaction_id").distinct().count()
    partial = jobs.upsert_transactions(spark, folder, wh, max_batches=50)
    assert partial.count() == partial.select("transaction_id").distinct().count()
    full = jobs.upsert_transactions(spark, folder, wh)
    assert full.count() == distinct_ids
    again = jobs.upsert_transactions(spark, folder, wh)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, full.collect()))


def test_upsert_matches_one_shot_merge(spark, folder):
    stepwise = Warehouse(tempfile.mkdtemp(prefix="starledger-wh-"))
    for _ in range(4):
        jobs.upsert_transactions(spark, folder, stepwise, max_batches=700)
    stepped = jobs.upsert_transactions(spark, folder, stepwise)
    oneshot = jobs.upsert_transactions(spark, folder, Warehouse(tempfile.mkdtemp(prefix="starledger-wh-")))
    assert sorted(stepped.collect(), key=lambda r: r["transaction_id"]) == \
        sorted(oneshot.collect(), key=lambda r: r["transaction_id"])


def test_customer_versions_keep_the_latest(spark):
    # Two made-up versions of customer 7; the later row in the extract must win.
    folder = tempfile.mkdtemp(prefix="starledger-raw-")
    from starledger.sources.raw import RAW_SCHEMAS

    schema = RAW_SCHEMAS["bank_customers"]
    base = {f.name: None for f in schema.fields}
    rows = [
        {**base, "customer_id": 7, "first_name": "asha", "customer_status": "Active", "email_address": "a@x.io"},
        {**base, "customer_id": 8, "first_name": "ravi", "customer_status": "Active"},
        {**base, "customer_id": 7, "first_name": "asha", "customer_status": "Suspended", "email_address": "b@x.io"},
    ]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/bank_customers.parquet")
    wh = Warehouse(tempfile.mkdtemp(prefix="starledger-wh-"))
    current = {r["customer_id"]: r for r in jobs.merge_customer_versions(spark, folder, wh).collect()}
    assert set(current) == {7, 8}
    assert current[7]["customer_status"] == "Suspended" and current[7]["email_address"] == "b@x.io"


def test_publish_and_refresh_are_idempotent(spark, folder, wh):
    first = {r["mart_name"]: r["row_count"] for r in jobs.refresh_all(spark, folder, wh).collect()}
    second = {r["mart_name"]: r["row_count"] for r in jobs.refresh_all(spark, folder, wh).collect()}
    assert first == second and len(first) == 9
    star = Star.from_raw(spark, folder)
    expected = {name: build(star).count() for name, build in marts.MARTS.items()}
    assert first == expected
    for table in M.TABLE_ORDER:
        gold = read_table(spark, wh.gold(table))
        silver = read_table(spark, wh.silver(table))
        assert gold.count() == silver.count() == read_raw(spark, folder, M.RAW_TABLES[table]).count()
    trail = jobs.read_audits(spark, wh, D1)
    assert trail.count() == 24
    assert trail.select("table_name", "layer").distinct().count() == 24


def test_upsert_rewrites_only_touched_months(spark, folder, wh):
    import glob
    import os

    jobs.upsert_transactions(spark, folder, wh, max_batches=1500)
    data = os.path.join(wh.state("transactions_by_id"), "data")

    def files():
        return {os.path.basename(os.path.dirname(f)): os.path.basename(f)
                for f in glob.glob(f"{data}/*/*.parquet")}

    before = files()
    jobs.upsert_transactions(spark, folder, wh, max_batches=30)
    after = files()
    unchanged = [p for p in before if p in after and before[p] == after[p]]
    rewritten = [p for p in before if p in after and before[p] != after[p]]
    assert unchanged and rewritten
