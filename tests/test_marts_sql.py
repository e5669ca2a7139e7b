"""Marts, wide fact and silver tables against independent DuckDB SQL over the raw tables.

The SQL performs the real left joins (repeating rows for repeated keys),
so these tests also check the weighted aggregation the marts use.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from support import data_dir, duck
from starledger.plans import marts, silver
from starledger.plans.star import SilverTables, Star, WIDE_TRANSACTIONS_SQL, wide_transactions

MART_SQL = {
    "daily_summary": marts.DAILY_SUMMARY_SQL,
    "branch_performance": marts.BRANCH_PERFORMANCE_SQL,
    "product_analysis": marts.PRODUCT_ANALYSIS_SQL,
    "customer_behavior": marts.CUSTOMER_BEHAVIOR_SQL,
    "employee_performance": marts.EMPLOYEE_PERFORMANCE_SQL,
    "regional_summary": marts.REGIONAL_SUMMARY_SQL,
    "fraud_summary": marts.FRAUD_SUMMARY_SQL,
    "time_patterns": marts.TIME_PATTERNS_SQL,
    "customer_lifetime_value": marts.CUSTOMER_LIFETIME_VALUE_SQL,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def star(spark, folder):
    return Star.from_raw(spark, folder)


@pytest.mark.parametrize("name", list(MART_SQL))
def test_mart_matches_sql(star, folder, name):
    assert_same_rows(marts.MARTS[name](star), duck(folder).sql(MART_SQL[name]))


def test_fiscal_year_summary(star, folder):
    assert_same_rows(marts.fiscal_year_regional_summary(star), duck(folder).sql(marts.FISCAL_YEAR_REGIONAL_SUMMARY_SQL))


def test_high_value_risky(star, folder):
    assert_same_rows(marts.high_value_risky_transactions(star),
                     duck(folder).sql(marts.HIGH_VALUE_RISKY_TRANSACTIONS_SQL))


def test_reconciliation(star, folder):
    assert_same_rows(marts.mart_reconciliation(star), duck(folder).sql(marts.MART_RECONCILIATION_SQL))


def test_rows_lost_to_empty_columns(star, folder):
    assert_same_rows(marts.incomplete_rows(star), duck(folder).sql(marts.INCOMPLETE_ROWS_SQL))


def test_wide_transactions(star, folder):
    df = wide_transactions(star).drop("transaction_hour")
    assert_same_rows(df, duck(folder).sql(WIDE_TRANSACTIONS_SQL))


SILVER_SQL = {
    "fact": silver.SILVER_TRANSACTIONS_SQL,
    "customer": silver.SILVER_CUSTOMERS_SQL,
    "account": silver.SILVER_ACCOUNTS_SQL,
    "employee": silver.SILVER_EMPLOYEES_SQL,
    "branch": silver.SILVER_BRANCHES_SQL,
    "product": silver.SILVER_PRODUCTS_SQL,
    "channel": silver.SILVER_CHANNELS_SQL,
    "time": silver.SILVER_CALENDAR_SQL,
}


@pytest.mark.parametrize("table", list(SILVER_SQL))
def test_silver_matches_sql(spark, folder, table):
    df = SilverTables.from_raw(spark, folder).table(table)
    stamps = ["process_date", "process_timestamp", "process_year", "process_month", "process_day",
              "inserted_by", "source_system"]
    assert_same_rows(df.drop(*stamps), duck(folder).sql(SILVER_SQL[table]))
