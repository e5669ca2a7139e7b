"""Cleansing and calendar rules on hand-built values, including invalid, null and boundary ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starledger.functions import dates as D
from starledger.functions import rules as R
from starledger.plans import model as M


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, values, dtype, rule):
    df = one_column(spark, values, dtype)
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_cast_key(spark):
    assert apply(spark, ["42", "x", "3000000000", None], "string", R.cast_key) == [42, None, None, None]


def test_business_code(spark):
    got = apply(spark, [7, 1234567, None], "int", lambda c: R.business_code(c, "CUST"))
    assert got == ["CUST000007", "CUST1234567", None]


def test_text_rules(spark):
    assert apply(spark, [" o'neil mary-ANN ", None], "string", R.proper_case) == ["O'neil Mary-ann", None]
    assert apply(spark, [" 12  mg   road "], "string", R.normalize_address) == ["12 MG ROAD"]
    df = spark.createDataFrame([(None, "Kumar", "Rao"), ("", "Kumar", "Rao")], "a string, b string, c string")
    assert [r[0] for r in df.select(R.join_names("a", "b", "c")).collect()] == ["Kumar Rao", " Kumar Rao"]


def test_in_domain_is_exact(spark):
    got = apply(spark, ["Closed", "closed", " Closed", None], "string",
                lambda c: R.in_domain(c, M.ACCOUNT_STATUSES, "Active"))
    assert got == ["Closed", "Active", "Active", "Active"]


def test_patterns(spark):
    email = apply(spark, ["a@b.co", "a@b", "a@b.co\n"], "string", lambda c: R.matching(c, M.EMAIL_PATTERN))
    assert email == ["a@b.co", None, None]
    phone = apply(spark, ["+919876543210", "+916876543210"], "string", lambda c: R.matching(c, M.PHONE_PATTERN))
    assert phone == ["+919876543210", None]
    postal = apply(spark, ["400001", "40001", "400 001"], "string", lambda c: R.matching(c, M.POSTAL_CODE_PATTERN))
    assert postal == ["400001", None, None]


def test_money_rules(spark):
    values = [-5.0, None, 0.0, 0.004, float("nan"), 1.005]
    assert apply(spark, values, "double", R.amount_or_zero) == [-5.0, 0.0, 0.0, 0.0, 0.0, 1.01]
    assert apply(spark, values, "double", R.non_negative) == [0.0, 0.0, 0.0, 0.0, 0.0, 1.01]
    assert apply(spark, values, "double", R.positive_or_null) == [None, None, None, 0.0, None, 1.01]


def test_in_range_and_bounded(spark):
    risk = apply(spark, [0.0, 10.0, -0.01, 10.001, None, float("nan")], "double",
                 lambda c: R.in_range(c, 0, 10, 5.0))
    assert risk == [0.0, 10.0, 5.0, 5.0, 5.0, 5.0]
    df = spark.createDataFrame([(40.0,), (150.0,), (-1.0,), (None,)], "v double")
    got = [r[0] for r in df.select(R.bounded_by("v", F.lit(100.0))).collect()]
    assert got == [40.0, 100.0, 100.0, 100.0]


def test_recode_then_override(spark):
    df = spark.createDataFrame([("SAV", 50.0), ("FD", 50.0), ("sav", None)], "t string, m double")
    t = R.recode("t", M.ACCOUNT_TYPE_CODES)
    rows = df.select(t.alias("t"), R.override_by("m", t, M.MINIMUM_BALANCE_BY_TYPE).alias("m")).collect()
    assert [tuple(r) for r in rows] == [("Savings", 1000.0), ("Fixed Deposit", 50.0), ("sav", None)]


def test_prefix(spark):
    got = apply(spark, ["123", "RBI/123", "rbi/1", None], "string", lambda c: R.ensure_prefix(c, "RBI/"))
    assert got == ["RBI/123", "RBI/123", "RBI/rbi/1", None]


def test_dates(spark):
    values = ["2020-02-29", "2020-02-30", " 2020-01-05", "05/01/2020", "0000-00-00", "2020-13-01", None]
    assert apply(spark, values, "string", R.parse_iso_date) == [
        dt.date(2020, 2, 29), None, None, None, None, None, None]
    assert apply(spark, values, "string", R.date_or_label) == [
        "2020-02-29", None, "2020-01-05", None, None, None, "unknown"]


def test_yes_no(spark):
    assert apply(spark, [True, False, None], "boolean", R.yes_no) == ["Y", "N", None]
    assert apply(spark, ["true", "maybe"], "string", R.yes_no) == ["Y", None]


def test_bands(spark):
    age = apply(spark, [24, 25, 59, 60, None], "int", lambda c: R.band_below(c, M.AGE_CUTS, M.AGE_GROUPS))
    assert age == ["Young Adult", "Adult", "Middle Aged", "Senior Citizen", "Senior Citizen"]
    tier = apply(spark, [100000.0, 99999.99, 10000.0, None], "double",
                 lambda c: R.band_at_least(c, M.LIFETIME_TIER_CUTS, M.LIFETIME_TIERS))
    assert tier == ["VIP", "Premium", "Gold", "Standard"]


@pytest.mark.parametrize("day,fiscal,weekend,holiday,business", [
    (dt.date(2024, 3, 31), 2023, "Y", "N", "N"),
    (dt.date(2024, 4, 1), 2024, "N", "N", "Y"),
    (dt.date(2024, 1, 26), 2023, "N", "Y", "N"),
    (dt.date(2024, 1, 27), 2023, "Y", "N", "N"),
    (None, None, "N", "N", "Y"),
])
def test_calendar(spark, day, fiscal, weekend, holiday, business):
    df = spark.createDataFrame([(day,)], "d date")
    w = D.is_weekend("d")
    h = D.is_fixed_holiday("d", M.FIXED_HOLIDAYS)
    row = df.select(D.fiscal_year("d"), w, h, D.business_day(w, h)).first()
    assert tuple(row) == (fiscal, weekend, holiday, business)


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        local = spark.createDataFrame([("2024-01-01T23:30:00Z",)], "s string").select(
            F.to_timestamp("s").alias("ts"))
        assert local.select(D.utc_date("ts")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert df.count() == 1
