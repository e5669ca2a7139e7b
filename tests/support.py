"""Helpers shared by the tests: test-table folders and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

RAW_TABLES = [
    "bank_transactions", "bank_accounts", "bank_customers", "bank_employees",
    "bank_branches", "bank_products", "bank_channels", "bank_calendar",
    "bank_card_entries", "bank_customer_versions",
]


def data_dir(name: str) -> str:
    """A test-table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con
