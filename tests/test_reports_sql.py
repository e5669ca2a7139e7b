"""Reports, gold dimensions and lookups against independent DuckDB SQL over the raw tables."""

from __future__ import annotations

import pytest
from support import data_dir
from starledger.plans import gold, marts, runs


def test_worklist_adds_up_to_the_null_profile(spark):
    folder = data_dir("odd")
    by_column = {(r["table_name"], r["column_name"]): r["n"] for r in runs.missing_value_worklist(spark, folder).groupBy("table_name", "column_name").agg({"missing_rows": "sum"}).toDF("table_name", "column_name", "n").collect()}
    from starledger.plans import model as M

    tables = {M.RAW_TABLES[t]: t for t in M.ARCHIVED_TABLES}
    profile = {(tables[r["table_name"]], r["column_name"]): r["null_count"] for r in runs.null_profile(spark, folder).collect() if r["table_name"] in tables and r["null_count"]}
    assert by_column == profile and profile
