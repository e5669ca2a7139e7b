"""Generic operators: salted lookups, heavy keys, sequence keys, latest-per-key, audits."""

from __future__ import annotations

import pytest

from compare import rows_of
from support import data_dir
from starledger.operators.joins import SALT, JoinOptions, heavy_keys, left_lookup
from starledger.operators.keys import latest_per_key, sequence_key
from starledger.plans import marts
from starledger.plans.star import Star


@pytest.mark.parametrize("name", ["daily_summary", "customer_behavior", "employee_performance", "fraud_summary"])
def test_salted_shuffle_lookups_equal_broadcast(spark, name):
    folder = data_dir("odd")
    broadcast = Star.from_raw(spark, folder)
    salted = Star.from_raw(spark, folder, options=JoinOptions(broadcast_rows=0, hot_share=0.005))
    plan = salted.joined(["customer", "branch"])[0]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or "_lookup_salt" in plan
    want = marts.MARTS[name](broadcast)
    got = marts.MARTS[name](salted)
    assert rows_of(got.collect(), 9) == rows_of(want.collect(), 9)


def test_salted_lookup_spreads_hot_and_null_keys(spark):
    # Made-up fact: key 1 is hot, key null is frequent, key 2 is listed twice in the lookup.
    fact = spark.createDataFrame(
        [(i, 1 if i % 3 else (None if i % 2 else 2)) for i in range(3000)], "transaction_id long, k long")
    table = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d")], "key int, name string")
    plain = left_lookup(fact, table, "k", "key", broadcast=True)
    total, hot = heavy_keys(fact, ["k"], 0.1)
    assert None in hot["k"] and 1 in hot["k"]
    salts = {k: 4 for k in hot["k"]}
    salted = left_lookup(fact, table, "k", "key", broadcast=False, salts=salts)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    assert total == 3000


def test_kept_salt_splits_no_group(spark):
    # Made-up fact: one hot key and the null key, each with a few scores, zero in both signs among them.
    scores = [0.0, -0.0, 1.5, 2.5, None, float("nan")]
    fact = spark.createDataFrame([(i, None if i % 4 == 0 else 1, scores[i % 6]) for i in range(600)], "id long, k long, score double")
    table = spark.createDataFrame([(1, "a"), (1, "b")], "key long, name string")
    rows = left_lookup(fact, table, "k", "key", broadcast=False, salts={1: 5, None: 3}, salt_column="score", keep_salt=True)
    group = ["k", "name", "score"]
    assert rows.select(SALT).distinct().count() > 1
    assert rows.groupBy(*group, SALT).count().count() == rows.groupBy(*group).count().count()
    assert rows.count() == 150 + 2 * 450


def test_sequence_key_matches_row_number(spark):
    df = spark.createDataFrame([(d % 97, d) for d in range(500)] + [(5, 999)], "day int, v int")
    numbered = sequence_key(df, ["day"], "seq", partitions=7)
    rows = numbered.select("seq", "day").orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, 502))
    days = [r["day"] for r in rows]
    assert days == sorted(days)


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [(1, "old", 1), (1, "new", 2), (None, "x", 1), (None, "y", 3), (2, "only", 0)], "k int, v string, o int")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["o"]).collect()}
    assert got == {1: "new", None: "y", 2: "only"}
