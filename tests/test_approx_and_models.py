"""Approximate queries against exact answers, and the fraud model's ranking quality."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from support import data_dir
from starledger.plans import runs, silver
from starledger.sources.raw import read_raw


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_daily_unique_customers_within_tolerance(spark, folder):
    approx = runs.approx_daily_unique_customers(spark, folder)
    fact = read_raw(spark, folder, "bank_transactions")
    exact = fact.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers"))
    joined = approx.join(exact, approx.transaction_date.eqNullSafe(exact.transaction_date))
    assert joined.count() == exact.count() == approx.count()
    for r in joined.collect():
        assert r["transaction_rows"] == r["rows"]
        assert abs(r["approx_customers"] - r["customers"]) <= 0.05 * r["customers"]


def test_quantiles_rank_error(spark, folder):
    approx = {r["channel_id"]: r for r in runs.approx_amount_quantiles_by_channel(spark, folder).collect()}
    fact = silver.clean_transactions(read_raw(spark, folder, "bank_transactions"))
    amounts = {}
    for r in fact.where(F.col("transaction_amount").isNotNull()).select("channel_id", "transaction_amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    assert set(approx) == set(amounts)
    for channel, values in amounts.items():
        values.sort()
        n = len(values)
        row = approx[channel]
        assert row["amount_rows"] == n
        for q, col in [(0.5, "p50_amount"), (0.9, "p90_amount"), (0.99, "p99_amount")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, f"{col} is not a value of channel {channel}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_customers(spark, folder):
    fact = read_raw(spark, folder, "bank_transactions")
    n = fact.count()
    exact = {r[0]: r[1] for r in fact.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").count().collect()}
    got = {r["customer_id"]: r for r in runs.approx_heavy_customers(spark, folder).collect()}
    for customer, rows in exact.items():
        if rows >= 0.01 * n:
            assert customer in got
        if rows < 0.009 * n:
            assert customer not in got
    for customer, r in got.items():
        assert abs(r["approx_rows"] - exact[customer]) <= 0.001 * n
        assert r["share"] == pytest.approx(r["approx_rows"] / n)


def test_approx_regional_summary_within_tolerance(spark, folder):
    exact = {(r["region"], r["year"], r["quarter"], r["month_name"]): r
             for r in runs.regional_summary(spark, folder).collect()}
    approx = {(r["region"], r["year"], r["quarter"], r["month_name"]): r
              for r in runs.approx_regional_summary(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, r in approx.items():
        e = exact[key]
        for c in ("total_transactions", "total_volume", "avg_transaction", "total_fees"):
            assert r[c] == e[c]
        for c in ("active_branches", "unique_customers"):
            assert abs(r[c] - e[c]) <= 0.05 * e[c]


def test_fraud_model_ranks_test_transactions(spark):
    # sf0.1 is the smallest folder whose 2025 rows hold 100 or more frauds.
    report = runs.fraud_model_training(spark, data_dir("sf0.1")).first()
    assert report["train_rows"] > 0 and report["test_rows"] > 0
    assert report["test_auc"] >= 0.62
    folder = data_dir("sf0.01")
    scores = runs.fraud_model_scoring(spark, folder)
    ids = read_raw(spark, folder, "bank_transactions").select("transaction_id").distinct().count()
    assert scores.count() == ids == scores.select("transaction_id").distinct().count()
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
