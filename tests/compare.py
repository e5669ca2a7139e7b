"""Order-insensitive comparison of a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, digits: int) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, duck_rel, digits: int = 6, columns: list[str] | None = None) -> None:
    """The Spark rows equal the DuckDB rows as multisets (floats rounded to ``digits``)."""
    columns = columns or spark_df.columns
    got = rows_of([tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()], digits)
    names = [d[0] for d in duck_rel.description]
    idx = [names.index(c) for c in columns]
    want = rows_of([tuple(r[i] for i in idx) for r in duck_rel.fetchall()], digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs DuckDB {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"
