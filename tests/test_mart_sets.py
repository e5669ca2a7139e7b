"""Marts are replaced as one set: readers see a complete one, also after a write that failed."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from support import data_dir
from starledger.plans import marts, runs
from starledger.sources.storage import Warehouse, mart_sets, publish_marts, read_mart


def test_a_failed_set_is_never_read(spark):
    wh = Warehouse(tempfile.mkdtemp(prefix="starledger-wh-"))
    with pytest.raises(FileNotFoundError):
        read_mart(spark, wh, "a")

    def numbers(n):
        return spark.range(n, numPartitions=4).toDF("n")

    publish_marts(spark, wh, {"a": numbers(3), "b": numbers(5)})
    broken = numbers(9).withColumn("n", F.when(F.col("n") > 6, F.raise_error(F.lit("full")).cast("long")).otherwise(F.col("n")))
    for _ in range(2):
        with pytest.raises(Exception, match="full"):
            publish_marts(spark, wh, {"a": numbers(8), "b": broken})
        assert (read_mart(spark, wh, "a").count(), read_mart(spark, wh, "b").count()) == (3, 5)
    publish_marts(spark, wh, {"a": numbers(8), "b": numbers(9)})
    assert (read_mart(spark, wh, "a").count(), read_mart(spark, wh, "b").count()) == (8, 9)
    assert len(mart_sets(spark, wh)) == 2 and len(mart_sets(spark, wh, complete=False)) == 4
    assert len(os.listdir(wh.marts())) == 4


@pytest.mark.parametrize("name", list(marts.MART_ORDER))
def test_marts_come_back_in_order(spark, name):
    column, descending = marts.MART_ORDER[name]
    values = [r[column] for r in getattr(runs, name)(spark, data_dir("sf0.01")).collect()]
    assert len(values) > 3 and values == sorted(values, reverse=descending)
