"""Marts of a small star, made up for the test, with results worked out by hand.

Customer 2 is listed twice, so transaction 12 counts twice; branch 9 isn't listed at all.
"""

from __future__ import annotations

import datetime as dt

import pytest

from starledger.plans import marts
from starledger.plans.star import Star

SATURDAY, MONDAY = dt.date(2024, 1, 6), dt.date(2024, 2, 5)


@pytest.fixture(scope="module")
def star(spark):
    def table(columns, *rows):
        return spark.createDataFrame(rows, columns)

    return Star(
        fact=table("transaction_id int, customer_id int, account_id int, branch_id int, product_id int, channel_id int, employee_id int, "
                   "transaction_date date, transaction_amount double, fee_amount double, risk_score double, fraud_flag string",
                   (11, 1, 1, 1, 1, 1, 1, SATURDAY, 100.10, 1.0, 10.0, "N"),
                   (12, 2, 1, 1, 1, 1, 1, SATURDAY, 50.0, 0.5, 20.0, "Y"),
                   (13, 1, 1, 1, 1, 1, 1, MONDAY, 30.45, 0.0, 30.0, "N"),
                   (14, 1, 1, 9, 1, 1, 1, SATURDAY, 5.0, 1.0, 40.0, "N")),
        customer=table("customer_id int, full_name string, age_group string, income_segment string, state string",
                       (1, "Ann", "Young", "Low", "Kerala"), (2, "Bob", "Senior", "High", "Goa"), (2, "Bob", "Senior", "High", "Goa")),
        account=table("account_id int, account_type string, account_status string", (1, "Savings", "Active")),
        branch=table("branch_id int, branch_name string, region string, zone string, city string", (1, "Main", "North", "Z1", "Delhi")),
        product=table("product_id int, product_name string, product_category string, product_subcategory string", (1, "Card", "Cards", "Debit")),
        channel=table("channel_id int, channel_name string, channel_type string, channel_category string", (1, "ATM", "Machine", "Physical")),
        employee=table("employee_id int, full_name string, department string", (1, "Eve", "Retail")),
        calendar=table("time_id int, full_date date, day_name string, month_name string, quarter int, year int, fiscal_year int, "
                       "is_weekend string, is_holiday string, business_day string, holiday_name string",
                       (1, SATURDAY, "Saturday", "January", 1, 2024, 2023, "Y", "N", "N", "None"),
                       (2, MONDAY, "Monday", "February", 1, 2024, 2023, "N", "N", "Y", "None")),
    )


EXPECTED = {
    "daily_summary": [
        (SATURDAY, 2024, "January", "Saturday", "Y", "N", "N", 4, 2, 205.10, 51.28, 3.0, 202.10, 2, 22.5),
        (MONDAY, 2024, "February", "Monday", "N", "N", "Y", 1, 1, 30.45, 30.45, 0.0, 30.45, 0, 30.0)],
    # February has no fees, so no ratio of amounts to fees, and is dropped.
    "branch_performance": [
        (1, "Main", "North", "Z1", "Delhi", 2024, "January", 3, 2, 200.10, 66.70, 2.0, 10005.0, 16.67, 2, 33.35)],
    "product_analysis": [
        (1, "Card", "Cards", "Debit", 2024, "January", 4, 2, 205.10, 51.275, 3.0, 5.0, 100.10, 22.5),
        (1, "Card", "Cards", "Debit", 2024, "February", 1, 1, 30.45, 30.45, 0.0, 30.45, 30.45, 30.0)],
    "customer_behavior": [
        (1, "Ann", "Young", "Low", "Kerala", 2024, 10.0, 1, 100.10, 100.10, 1, 1, 1, 1.0, 10.0, SATURDAY, "Bronze"),
        (2, "Bob", "Senior", "High", "Goa", 2024, 20.0, 2, 100.0, 50.0, 1, 1, 1, 1.0, 20.0, SATURDAY, "Bronze"),
        (1, "Ann", "Young", "Low", "Kerala", 2024, 30.0, 1, 30.45, 30.45, 1, 1, 1, 0.0, 30.0, MONDAY, "Bronze"),
        (1, "Ann", "Young", "Low", "Kerala", 2024, 40.0, 1, 5.0, 5.0, 1, 1, 1, 1.0, 40.0, SATURDAY, "Bronze")],
    "employee_performance": [
        (1, "Eve", "Retail", "Main", 2024, "January", 200.10, 50 / 3, 2),
        (1, "Eve", "Retail", "Main", 2024, "February", 30.45, 30.0, 0)],
    "regional_summary": [
        ("North", 2024, 1, "January", 3, 1, 2, 200.10, 66.70, 2.0),
        ("North", 2024, 1, "February", 1, 1, 1, 30.45, 30.45, 0.0)],
    "fraud_summary": [(SATURDAY, "ATM", "Cards", "North", 2024, "January", 2, 100.0, 20.0, 1, 1)],
    "time_patterns": [
        (7, "Saturday", "Y", "N", "January", 2024, "None", 4, 205.10, 51.28, 2),
        (2, "Monday", "N", "N", "February", 2024, "None", 1, 30.45, 30.45, 1)],
    # Customer 2 was active on one day only: no monthly value, so dropped.
    "customer_lifetime_value": [
        (1, "Ann", 3, 135.55, 45.18, 30, SATURDAY, MONDAY, 1, 2.0, 135.55, "Standard")],
}


@pytest.mark.parametrize("name", list(marts.MARTS))
def test_mart(star, name):
    found = sorted(map(tuple, marts.MARTS[name](star).collect()), key=str)
    wanted = sorted(EXPECTED[name], key=str)
    assert len(found) == len(wanted)
    for row, expected in zip(found, wanted):
        assert [v if isinstance(v, float) else None for v in row] == pytest.approx([v if isinstance(v, float) else None for v in expected])
        assert [v for v in row if not isinstance(v, float)] == [v for v in expected if not isinstance(v, float)]
