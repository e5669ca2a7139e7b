"""Properties of the cleansing and the marts on generated rows."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import rows_of
from support import data_dir
from starledger.plans import marts, silver
from starledger.plans import model as M
from starledger.plans.star import Star
from starledger.sources.raw import RAW_SCHEMAS

money = st.one_of(st.none(), st.just(float("nan")),
                  st.floats(min_value=-1e7, max_value=1e7, allow_nan=False, allow_infinity=False))
text = st.one_of(st.none(), st.sampled_from(
    ["Active", "active", " Active", "Closed", "Dormant", "Frozen", "SAV", "sav", "CUR", "FD", "RD", "Savings",
     "Y", "N", "y", "", "Premium", "Student", "2020-02-30", "2021-13-01", " 2020-01-05", "05/01/2020"]))


@st.composite
def account_rows(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for i in range(n):
        rows.append((
            draw(st.one_of(st.none(), st.integers(min_value=-5, max_value=2**40))), str(i),
            draw(st.one_of(st.none(), st.integers(min_value=-1, max_value=100))), 1,
            draw(text), draw(text), draw(text), draw(text), draw(text),
            draw(money), draw(money), draw(money), draw(money), draw(money), draw(text),
            draw(text), draw(text), draw(text),
        ))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=account_rows())
def test_account_cleansing_keeps_rows_and_domains(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["bank_accounts"])
    out = silver.clean_accounts(raw).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r["account_subtype"] in M.ACCOUNT_SUBTYPES
        assert r["account_status"] in M.ACCOUNT_STATUSES
        assert r["online_banking_enabled"] in M.YES_NO
        assert r["currency_code"] is not None
        assert r["current_balance"] >= 0 and not math.isnan(r["current_balance"])
        assert 0 <= r["available_balance"] <= r["current_balance"]
        assert 0 <= r["interest_rate"] <= 50
        for c in ("maturity_date", "closing_date", "dormancy_date"):
            assert r[c] is None or r[c] == "unknown" or len(r[c]) == 10
        if r["account_type"] == "Savings":
            assert r["minimum_balance"] == 1000.0


def test_marts_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    star = Star.from_raw(spark, folder)
    spread = Star(
        fact=star.fact.repartition(13, "customer_id"), customer=star.customer, account=star.account,
        branch=star.branch, product=star.product, channel=star.channel, employee=star.employee,
        calendar=star.calendar, options=star.options,
    )
    for build in (marts.daily_summary, marts.customer_lifetime_value, marts.branch_performance):
        assert rows_of(build(spread).collect(), 9) == rows_of(build(star).collect(), 9)


def test_daily_counts_add_up_to_weighted_transactions(spark):
    folder = data_dir("odd")
    star = Star.from_raw(spark, folder)
    total = marts.daily_summary(star).agg({"total_transactions": "sum"}).first()[0]
    from starledger.plans.star import wide_transactions

    assert total == wide_transactions(star).where("transaction_id IS NOT NULL").count()
