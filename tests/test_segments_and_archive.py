"""Customer segments and the null-column archive against brute-force answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import data_dir
from starledger.plans import model as M
from starledger.plans import runs
from starledger.plans.star import Star, wide_transactions
from starledger.sources.raw import read_raw


def test_segments_cover_each_customer_once_with_exact_features(spark):
    folder = data_dir("odd")
    segments = runs.customer_segmentation(spark, folder)
    rows = {r["customer_id"]: r for r in segments.collect()}
    assert len(rows) == segments.count()
    assert {r["segment"] for r in rows.values()} <= set(range(5))
    wide = wide_transactions(Star.from_raw(spark, folder)).where(F.col("customer_id").isNotNull())
    brute = wide.groupBy("customer_id").agg(
        F.count("transaction_id").alias("transactions"),
        F.sum("transaction_amount").alias("lifetime_value"),
        F.count_distinct("product_id").alias("products_used"),
        F.count_distinct("transaction_date").alias("active_days"),
    ).collect()
    assert {r["customer_id"] for r in brute} == set(rows)
    for b in brute:
        r = rows[b["customer_id"]]
        assert r["transactions"] == b["transactions"]
        assert r["products_used"] == b["products_used"] and r["active_days"] == b["active_days"]
        assert r["lifetime_value"] == pytest.approx(b["lifetime_value"] or 0.0, abs=1e-6)


def test_null_column_archive_lists_exactly_the_null_columns(spark):
    folder = data_dir("odd")
    report = {r["table_name"]: r for r in runs.null_column_archive(spark, folder).collect()}
    assert set(report) == {M.RAW_TABLES[t] for t in M.ARCHIVED_TABLES}
    for t in M.ARCHIVED_TABLES:
        raw = read_raw(spark, folder, M.RAW_TABLES[t])
        nulls = [c for c in raw.columns if raw.where(F.col(c).isNull()).count() > 0]
        row = report[M.RAW_TABLES[t]]
        assert row["archived_columns"] == ", ".join(nulls) and row["column_count"] == len(nulls)
        assert row["archived_rows"] == (raw.count() if nulls else 0)
