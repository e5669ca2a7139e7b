"""Marts kept current load by load, against marts built at once from all transactions loaded so far."""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools

import pytest
from pyspark.sql import DataFrame

from compare import rows_of
from support import data_dir
from starledger.plans import increments, marts, silver
from starledger.plans.increments import add_load, incremental_mart_refresh, loads_by_arrival
from starledger.plans.star import Star
from starledger.sources.raw import RAW_SCHEMAS, read_raw
from starledger.sources.storage import mart_sets, read_mart, warehouse_for


def test_marts_after_each_load(spark):
    folder = data_dir("odd")
    star = Star.from_raw(spark, folder)
    loads = loads_by_arrival(read_raw(spark, folder, "bank_transactions"), dt.date(2025, 9, 1))
    assert list(loads) == ["history", "2025-09", "2025-10"]
    wh = warehouse_for(spark, "test-increments")

    def check(*loaded):
        fact = silver.clean_transactions(functools.reduce(DataFrame.unionByName, [loads[name] for name in loaded]))
        so_far = Star(**{name: star.dimension(name) for name in ("customer", "account", "branch", "product", "channel", "employee", "calendar")}, fact=fact)
        for name, build in marts.MARTS.items():
            assert rows_of(read_mart(spark, wh, name).collect(), 9) == rows_of(build(so_far).collect(), 9), name

    add_load(spark, wh, star, "2025-10", loads["2025-10"])
    check("2025-10")
    for name in ("history", "2025-10"):
        add_load(spark, wh, star, name, loads[name])
    check("history", "2025-10")


def test_last_load_agrees_with_reconciliation(spark):
    folder = data_dir("sf0.01")
    rows = incremental_mart_refresh(spark, folder).collect()
    assert [name for name in dict.fromkeys(r["load_name"] for r in rows)] == ["history", "2025-07", "2025-08", "2025-09", "2025-10"]
    last = {(r["mart_name"], r["transactions"], r["amount_total"]) for r in rows if r["load_name"] == "2025-10"}
    assert last == set(map(tuple, marts.mart_reconciliation(Star.from_raw(spark, folder)).collect()))


@pytest.fixture
def two_months(spark):
    """A small star, made up for the test, and raw transactions of January and February 2024."""
    def table(columns, *rows):
        return spark.createDataFrame(rows, columns).coalesce(1)

    def transaction(number, customer, month, amount):
        day = dt.date(2024, month, 5)
        return {"transaction_id": number, "customer_id": customer, "account_id": 1, "branch_id": 1, "product_id": 1, "channel_id": 1, "employee_id": 1,
                "transaction_date": day, "transaction_amount": amount, "fee_amount": 1.0, "risk_score": 10.0, "fraud_flag": True}

    def raw(*rows):
        return spark.createDataFrame([transaction(*row) for row in rows], RAW_SCHEMAS["bank_transactions"]).coalesce(1)

    star = Star(
        fact=silver.clean_transactions(raw()),
        customer=table("customer_id int, full_name string, age_group string, income_segment string, state string",
                       (1, "Ann", "Young", "Low", "Kerala"), (2, "Bob", "Senior", "High", "Goa"), (2, "Bob", "Senior", "High", "Goa")),
        account=table("account_id int, account_type string, account_status string", (1, "Savings", "Active"), (1, "Savings", "Active")),
        branch=table("branch_id int, branch_name string, region string, zone string, city string", (1, "Main", "North", "Z1", "Delhi")),
        product=table("product_id int, product_name string, product_category string, product_subcategory string", (1, "Card", "Cards", "Debit")),
        channel=table("channel_id int, channel_name string, channel_type string, channel_category string", (1, "ATM", "Machine", "Physical")),
        employee=table("employee_id int, full_name string, department string", (1, "Eve", "Retail")),
        calendar=table("time_id int, full_date date, day_name string, month_name string, quarter int, year int, fiscal_year int, "
                       "is_weekend string, is_holiday string, business_day string, holiday_name string",
                       (1, dt.date(2024, 1, 5), "Friday", "January", 1, 2024, 2023, "N", "N", "Y", "None"),
                       (2, dt.date(2024, 2, 5), "Monday", "February", 1, 2024, 2023, "N", "N", "Y", "None")),
    )
    return star, {"first": raw((1, 1, 1, 10.0), (2, 2, 1, 20.0), (3, 1, 2, 5.0)), "second": raw((4, 2, 2, 40.0)), "third": raw((5, 1, 2, 7.0), (6, 2, 1, 3.0))}


def _agrees(spark, wh, star, arrived):
    cleansed = silver.clean_transactions(functools.reduce(DataFrame.unionByName, arrived))
    fact = spark.createDataFrame(cleansed.collect(), cleansed.schema).coalesce(1)
    for name, build in marts.MARTS.items():
        assert rows_of(read_mart(spark, wh, name).collect(), 9) == rows_of(build(dataclasses.replace(star, fact=fact)).collect(), 9), name


def test_later_loads_build_only_what_they_change(spark, two_months, monkeypatch):
    star, loads = two_months
    wh, read = warehouse_for(spark, "test-increments"), []
    build = marts.MARTS["daily_summary"]
    add_load(spark, wh, star, "first", loads["first"])
    monkeypatch.setitem(marts.MARTS, "daily_summary", lambda rows: read.append(rows.fact) or build(rows))
    add_load(spark, wh, star, "second", loads["second"])
    assert {r["month_name"] for r in read[0].select("month_name").collect()} == {"February"}
    monkeypatch.undo()
    _agrees(spark, wh, star, [loads["first"], loads["second"]])


def test_load_after_a_failed_one(spark, two_months, monkeypatch):
    star, loads = two_months
    wh = warehouse_for(spark, "test-increments")
    first = add_load(spark, wh, star, "first", loads["first"])
    with monkeypatch.context() as patched:
        patched.setattr(increments, "publish_marts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            add_load(spark, wh, star, "third", loads["third"])
    assert mart_sets(spark, wh) == [first]
    add_load(spark, wh, star, "second", loads["second"])
    _agrees(spark, wh, star, loads.values())
