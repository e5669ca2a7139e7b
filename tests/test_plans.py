"""Physical plans: the properties the design relies on at scale."""

from __future__ import annotations

import dataclasses

import pytest

from support import data_dir
from starledger.operators.joins import JoinOptions
from starledger.plans import marts, runs
from starledger.plans.star import Star


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark):
    return Star.from_raw(spark, data_dir("sf0.01"))


@pytest.mark.parametrize("name", list(marts.MARTS))
def test_marts_stay_in_the_jvm(star, name):
    plan = plan_of(marts.MARTS[name](star))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan, "small dimensions must be broadcast"


@pytest.mark.parametrize("name", list(marts.MARTS))
def test_distinct_counts_do_not_copy_the_fact(star, name):
    assert "Expand" not in plan_of(marts.MARTS[name](star))


def test_daily_summary_joins_only_the_calendar(star):
    plan = plan_of(marts.daily_summary(star))
    assert plan.count("BroadcastHashJoin") == 1
    assert "bank_customers" not in plan and "bank_accounts" not in plan


def test_fact_scan_reads_only_needed_columns(star):
    plan = plan_of(marts.daily_summary(star))
    fact_scan = [line for line in plan.splitlines() if "bank_transactions" in line][0]
    assert "loaded_at" not in fact_scan and "balance_after" not in fact_scan


def test_fraud_filter_runs_before_the_joins(star):
    plan = plan_of(marts.fraud_summary(star))
    lines = plan.splitlines()
    scan = max(i for i, line in enumerate(lines) if "bank_transactions" in line)
    fraud_filter = [i for i, line in enumerate(lines) if "- Filter" in line and "fraud_flag" in line]
    joins = [i for i, line in enumerate(lines) if "BroadcastHashJoin [" in line and i < scan]
    assert fraud_filter and fraud_filter[-1] == scan - 1, "the filter must sit directly on the fact scan"
    assert joins and all(i < fraud_filter[-1] for i in joins), "every join must run on filtered rows"


def test_large_lookups_are_salted(spark):
    star = Star.from_raw(spark, data_dir("sf0.01"), options=JoinOptions(broadcast_rows=100, hot_share=0.05))
    plan = plan_of(star.joined(["customer", "calendar"])[0])
    assert "_lookup_salt" in plan and "_salt" in plan


def test_rows_joined_to_many_customers_are_not_shuffled_again(spark):
    star = Star.from_raw(spark, data_dir("sf0.01"), options=JoinOptions(broadcast_rows=100, hot_share=0.0001))
    # Of the lookups, only the customers are too many for a broadcast.
    star = dataclasses.replace(star, calendar=star.calendar.where("full_date BETWEEN '2025-08-01' AND '2025-09-30'"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = plan_of(marts.customer_behavior(star))
    finally:
        spark.conf.set(threshold, before)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert "_lookup_salt" in plan and not [line for line in shuffles if "age_group" in line]


def test_products_of_a_customer_are_counted_in_one_row(star):
    plan = plan_of(marts.customer_lifetime_value(star))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert shuffles and not [line for line in shuffles if "product_id" in line]


def test_snapshot_prunes_partitions(spark):
    df = runs.read_silver_snapshot(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(process_year" in plan
