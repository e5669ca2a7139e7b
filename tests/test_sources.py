"""Readers and writers: CSV extracts with declared types, single-file marts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from starledger.plans import silver
from starledger.sources.raw import read_raw
from starledger.sources.storage import read_table, write_mart


def test_csv_extract_is_typed_by_declaration(spark):
    # A made-up two-row transaction extract as text, one row with malformed numbers.
    folder = tempfile.mkdtemp(prefix="starledger-csv-")
    header = ("transaction_id,customer_id,account_id,branch_id,product_id,channel_id,employee_id,"
              "transaction_date,transaction_ts,transaction_amount,fee_amount,balance_after,risk_score,"
              "fraud_flag,loaded_at")
    rows = [
        "1,10,100,5,5001,3,,2024-01-05,2024-01-05T10:00:00Z,1234.565,2.5,10,7.5,true,2024-01-05T12:00:00Z",
        "2,x,100,5,5001,3,7,2024-02-30,2024-01-06T10:00:00Z,abc,,-4,11,,2024-01-06T12:00:00Z",
    ]
    with open(os.path.join(folder, "bank_transactions.csv"), "w") as f:
        f.write(header + "\n" + "\n".join(rows) + "\n")
    raw = read_raw(spark, folder, "bank_transactions", fmt="csv")
    assert dict(raw.dtypes)["transaction_amount"] == "double"
    got = {r["transaction_id"]: r for r in silver.clean_transactions(raw).collect()}
    assert got[1]["transaction_amount"] == 1234.57 and got[1]["fraud_flag"] == "Y"
    assert got[1]["transaction_date"] == dt.date(2024, 1, 5)
    assert got[2]["customer_id"] is None and got[2]["transaction_date"] is None
    assert got[2]["transaction_amount"] is None and got[2]["fee_amount"] == 0.0
    assert got[2]["balance_after"] == 0.0 and got[2]["risk_score"] == 5.0 and got[2]["fraud_flag"] is None


def test_single_file_mart(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="starledger-mart-"), "m")
    df = spark.range(1000).repartition(8)
    write_mart(df, path, single_file=True)
    assert len(glob.glob(f"{path}/*.parquet")) == 1
    write_mart(df, path)
    assert read_table(spark, path).count() == 1000
