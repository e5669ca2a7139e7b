"""Reports on activity over time, against SQL that compares all pairs of rows, and their operators on made-up events."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from compare import assert_same_rows
from support import data_dir, duck
from starledger.operators.timelines import as_of_join, trailing_totals
from starledger.plans import activity

CASES = {
    "spending_by_customer_profile": activity.SPENDING_BY_CUSTOMER_PROFILE_SQL,
    "split_payment_alerts": activity.SPLIT_PAYMENT_ALERTS_SQL,
    "account_statements": activity.ACCOUNT_STATEMENTS_SQL,
    "customer_retention": activity.CUSTOMER_RETENTION_SQL,
    "product_affinity": activity.PRODUCT_AFFINITY_SQL,
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_report_matches_sql(spark, folder_name, name):
    folder = data_dir(folder_name)
    found = getattr(activity, name)(spark, folder)
    assert not found.isEmpty()
    assert_same_rows(found, duck(folder).sql(CASES[name]))


def moment(hours):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)


def test_versions_in_force(spark):
    draw = random.Random(4)
    events = [(k, draw.choice([None, 1, 1, 1, 2, 3]), moment(draw.randrange(5000))) for k in range(600)]
    versions = [(draw.choice([None, 1, 2]), moment(draw.randrange(5000)), k) for k in range(60)]
    versions += [(1, moment(24 * 90), 98), (1, moment(24 * 90), 99)]
    events.append((600, 1, moment(24 * 90)))

    def version_of(key, at):
        known = [(t, v) for k, t, v in versions if k == key and k is not None and t <= at]
        return max(known)[1] if known else None

    found = as_of_join(spark.createDataFrame(events, "id int, key int, at timestamp"), spark.createDataFrame(versions, "key int, since timestamp, version int"),
                       "key", "at", "since", ["version"], slice_days=3)
    assert found.columns == ["id", "key", "at", "version"]
    assert sorted(map(tuple, found.collect())) == [(*e, version_of(*e[1:])) for e in events]


def test_trailing_totals(spark):
    draw = random.Random(5)
    events = [(k, draw.choice([1, 1, 2]), moment(draw.randrange(400)), draw.randrange(100)) for k in range(500)]

    def within(event):
        period = [(t, a) for _, key, t, a in events if key == event[1] and dt.timedelta(0) <= event[2] - t < dt.timedelta(hours=24)]
        return min(t for t, _ in period), len(period), sum(a for _, a in period)

    table = spark.createDataFrame(events, "id int, key int, at timestamp, amount long")
    for periods in (1, 7):
        found = trailing_totals(table, "key", "at", "amount", 24 * 3600, periods)
        assert sorted(map(tuple, found.collect())) == [(*e, *within(e)) for e in events]
