"""Readers for raw retail-banking extracts.

Schemas are declared, never inferred: inference costs an extra job per
read (footers or a pass over text) and turns text such as phone numbers
and postal codes into numbers. Columnar extracts are read with the
declared schema; CSV extracts are read as text, their columns found by
header name, and cast with ``try_cast``, so a malformed value becomes null
instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starledger.sources.csv_files import read_csv_text

S, L, D, DT, TS, B = StringType(), LongType(), DoubleType(), DateType(), TimestampType(), BooleanType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "bank_transactions": _schema(
        ("transaction_id", L), ("customer_id", L), ("account_id", L), ("branch_id", L),
        ("product_id", L), ("channel_id", L), ("employee_id", L), ("transaction_date", DT),
        ("transaction_ts", TS), ("transaction_amount", D), ("fee_amount", D), ("balance_after", D),
        ("risk_score", D), ("fraud_flag", B), ("loaded_at", TS),
    ),
    "bank_accounts": _schema(
        ("account_id", L), ("account_number", S), ("customer_id", L), ("branch_id", L),
        ("account_type", S), ("account_subtype", S), ("currency_code", S), ("account_status", S),
        ("opening_date", S), ("current_balance", D), ("available_balance", D), ("minimum_balance", D),
        ("overdraft_limit", D), ("interest_rate", D), ("online_banking_enabled", S),
        ("maturity_date", S), ("closing_date", S), ("dormancy_date", S),
    ),
    "bank_customers": _schema(
        ("customer_id", L), ("first_name", S), ("middle_name", S), ("last_name", S), ("gender", S),
        ("email_address", S), ("phone_number", S), ("date_of_birth", S), ("address_line1", S),
        ("city", S), ("state", S), ("postal_code", S), ("country", S), ("marital_status", S),
        ("occupation", S), ("annual_income", L), ("customer_status", S),
    ),
    "bank_employees": _schema(
        ("employee_id", L), ("first_name", S), ("middle_name", S), ("last_name", S), ("gender", S),
        ("date_of_birth", S), ("designation", S), ("department", S), ("branch_id", L), ("hire_date", S),
        ("termination_date", S), ("employee_status", S), ("email_address", S), ("phone_number", S),
        ("education_qualification", S), ("languages_known", S), ("experience_years", L),
        ("current_salary", D), ("performance_rating", D), ("customer_rating", D),
    ),
    "bank_branches": _schema(
        ("branch_id", L), ("branch_name", S), ("branch_type", S), ("state", S), ("zone", S), ("city", S),
        ("postal_code", S), ("branch_status", S), ("compliance_rating", S), ("phone_number", S),
        ("employee_count", L), ("customer_count", L),
    ),
    "bank_products": _schema(
        ("product_id", L), ("product_name", S), ("product_category", S), ("product_subcategory", S),
        ("minimum_balance", D), ("interest_rate", D), ("processing_fee", D), ("annual_fee", D),
        ("product_status", S), ("risk_category", S), ("regulatory_approval", S), ("discontinue_date", S),
    ),
    "bank_channels": _schema(
        ("channel_id", L), ("channel_name", S), ("channel_type", S), ("channel_category", S),
        ("availability_hours", S), ("daily_limit", D), ("security_level", S), ("channel_status", S),
        ("success_rate", D),
    ),
    "bank_calendar": _schema(
        ("time_id", L), ("full_date", DT), ("holiday_name", S), ("relative_day", S),
    ),
    "bank_card_entries": _schema(("transaction_id", L), ("card_present", B), ("entry_mode", S)),
}
RAW_SCHEMAS["bank_customer_versions"] = StructType(
    _schema(("version_id", L), ("extracted_at", TS)).fields + RAW_SCHEMAS["bank_customers"].fields)


def raw_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of one raw extract under ``root``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, schema: StructType, *extra) -> DataFrame:
    """Project onto the declared columns, in order, casting where the stored type differs.

    ``extra`` columns are appended after the declared ones.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in stored:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif stored[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols, *extra)


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract (``bank_transactions`` and so on) with its declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (headed). Columns that a CSV extract lacks are null, further
    ones are ignored.
    """
    schema = RAW_SCHEMAS[name]
    path = raw_path(root, name, fmt)
    df = read_csv_text(spark, path) if fmt == "csv" else spark.read.schema(schema).format(fmt).load(path)
    return conform(df, schema)


def read_raw_with_arrival(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw extract with its arrival order in ``_arrival_file`` and ``_arrival_row``.

    The extract file and the row's position in it order rows as they
    arrived, which decides which of several versions of a key is the latest.
    """
    if fmt == "csv":
        raise ValueError("arrival order needs a columnar extract with row positions")
    df = spark.read.schema(RAW_SCHEMAS[name]).format(fmt).load(raw_path(root, name, fmt))
    return conform(
        df,
        RAW_SCHEMAS[name],
        F.col("_metadata.file_path").alias("_arrival_file"),
        F.col("_metadata.row_index").alias("_arrival_row"),
    )
