"""CSV files keep every value: texts made up to be hard to write, and the whole job from extracts as CSV."""

from __future__ import annotations

import dataclasses
import datetime as dt
import glob
import math
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import rows_of
from support import data_dir
from starledger.plans import jobs
from starledger.plans import model as M
from starledger.sources.csv_files import WRITING
from starledger.sources.raw import RAW_SCHEMAS, read_raw
from starledger.sources.storage import Warehouse, read_silver, read_table

HARD_TEXTS = [None, "", " ", "  padded\t", "a,b", 'say "hi"', '"', '""', "\\", "ends in \\", '\\"', "line\nbreak", "car\rriage", "both\r\n", "\n",
              "007", "+91 98", "NaN", "null", "\\N", "नमस्ते 😀", "#c", "'", ",", "\x00", "﻿", "1e5", "true"]
text = st.none() | st.sampled_from(HARD_TEXTS) | st.text(st.characters(exclude_categories=["Cs"]), max_size=8)


def written(df, **options):
    path = f"{tempfile.mkdtemp(prefix='starledger-csv-')}/t"
    df.write.options(**WRITING, **options).csv(path)
    return path


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text, text), min_size=1, max_size=60))
def test_any_text_comes_back(spark, rows):
    rows = [(k, a, b) for k, (a, b) in enumerate(rows + [(t, t) for t in HARD_TEXTS])]
    df = spark.createDataFrame(rows, "k int, first string, last string")
    back = read_table(spark, written(df.repartition(3)), like=df, fmt="csv")
    assert sorted(map(tuple, back.collect())) == rows


def test_types_come_back(spark):
    nan = float("nan")
    rows = [(1, 0.1 + 0.2, dt.date(1, 1, 1), dt.datetime(2025, 3, 30, 2, 30, 0, 123456), True), (-(1 << 63), -0.0, dt.date(9999, 12, 31), None, None), (None, nan, None, None, False), (7, 1e300, None, None, None)]
    df = spark.createDataFrame(rows, "a long, b double, c date, d timestamp, e boolean")
    back = read_table(spark, written(df), like=df, fmt="csv")
    assert back.schema.simpleString() == df.schema.simpleString()

    def plain(rows):
        return sorted(repr(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)) for r in rows)

    assert plain(back.collect()) == plain(df.collect())


def test_columns_are_found_by_name(spark):
    folder = tempfile.mkdtemp(prefix="starledger-csv-")
    df = spark.createDataFrame([("x", " Web ", "9")], "unknown string, channel_name string, channel_id string")
    df.write.options(**WRITING).csv(f"{folder}/bank_channels.csv")
    row = read_raw(spark, folder, "bank_channels", fmt="csv").first()
    assert row.asDict() == {**dict.fromkeys(RAW_SCHEMAS["bank_channels"].names), "channel_id": 9, "channel_name": " Web "}


def test_whole_job_from_csv_equals_that_from_parquet(spark):
    folder, root = data_dir("odd"), tempfile.mkdtemp(prefix="starledger-wh-")
    for name in M.RAW_TABLES.values():
        table = read_raw(spark, folder, name)
        table.select(*reversed(table.columns)).write.options(**WRITING).csv(f"{root}/extracts/{name}.csv")
    wh = Warehouse(f"{root}/csv", silver_format="csv", single_files=True)
    want = jobs.refresh_all(spark, folder, Warehouse(f"{root}/parquet")).collect()
    for _ in range(2):
        assert jobs.refresh_all(spark, f"{root}/extracts", wh, raw_format="csv").collect() == want
    for table in M.TABLE_ORDER:
        silver = jobs.silver_table(spark, wh, table, M.DEFAULT_PROCESS_DATE)
        other = read_silver(spark, f"{root}/parquet/silver/{table}", M.DEFAULT_PROCESS_DATE).select(*silver.columns)
        assert dict(silver.dtypes) == dict(other.dtypes)
        assert rows_of(silver.drop("process_timestamp").collect(), 12) == rows_of(other.drop("process_timestamp").collect(), 12)
        for layer in ("silver", "gold"):
            assert len(glob.glob(f"{wh.root}/{layer}/{table}/**/part-*", recursive=True)) == 1


def test_single_files_hold_one_load_date_each(spark):
    wh = dataclasses.replace(Warehouse(tempfile.mkdtemp(prefix="starledger-wh-")), single_files=True)
    other = M.DEFAULT_PROCESS_DATE + dt.timedelta(days=1)
    for date in (M.DEFAULT_PROCESS_DATE, other, other):
        jobs.load_silver(spark, data_dir("sf0.01"), wh, "fact", date)
    assert len(glob.glob(f"{wh.silver('fact')}/**/part-*", recursive=True)) == 2
    dates = read_table(spark, wh.silver("fact")).groupBy("process_date", F.input_file_name()).count()
    assert dates.count() == 2
