"""Runnable jobs over a folder of raw extracts.

Every function here takes a SparkSession and the folder holding the raw
extracts (``bank_transactions.parquet`` and so on) and returns a
DataFrame. Reporting jobs compute lazily from the raw tables; jobs that
write (loads, publishing, reruns, upserts, models, streams) do so into a
new warehouse folder under the session's shared folder and return what
they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import rules as R
from starledger.functions.money import Measures
from starledger.operators.joins import heavy_keys
from starledger.operators.keys import sequence_key
from starledger.plans import jobs, marts, models, reports, silver
from starledger.plans import gold as gold_sql
from starledger.plans import model as M
from starledger.plans.star import SilverTables, Star, wide_transactions
from starledger.sources.raw import read_raw
from starledger.streaming import transactions as streams
from starledger.sources.storage import publish_marts, read_gold, read_mart, read_table, warehouse_for

SECOND_DATE = dt.date(2025, 10, 31)


def _star(spark: SparkSession, raw_root: str) -> Star:
    return Star.from_raw(spark, raw_root)


def _silver(spark: SparkSession, raw_root: str) -> SilverTables:
    return SilverTables.from_raw(spark, raw_root)


# --- silver loads ------------------------------------------------------------------

def _load(spark: SparkSession, raw_root: str, table: str, before: tuple[str, ...] = ()) -> DataFrame:
    wh = warehouse_for(spark, f"load-{table}")
    for t in before:
        jobs.load_silver(spark, raw_root, wh, t)
    return jobs.load_silver(spark, raw_root, wh, table)


def load_transactions_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Cleanse raw transactions into the silver fact, audit the raw table, write by load date."""
    return _load(spark, raw_root, "fact")


def load_accounts_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Cleanse raw accounts into silver; audit, archive null columns, write by load date."""
    return _load(spark, raw_root, "account")


def load_customers_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Standardise raw customers into silver; audit, write by load date."""
    return _load(spark, raw_root, "customer")


def load_employees_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Standardise raw employees into silver; audit, archive null columns, write by load date."""
    return _load(spark, raw_root, "employee")


def load_branches_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Derive silver branches (after loading the silver employees they take managers from)."""
    return _load(spark, raw_root, "branch", before=("employee",))


def load_products_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Repair raw products into silver; audit, archive null columns, write by load date."""
    return _load(spark, raw_root, "product")


def load_channels_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Repair raw channels into silver; audit, write by load date."""
    return _load(spark, raw_root, "channel")


def load_calendar_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Derive the silver calendar; audit, archive null columns, write by load date."""
    return _load(spark, raw_root, "time")


def read_silver_snapshot(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load transactions for two dates, then read back only the second date's partition."""
    wh = warehouse_for(spark, "snapshot")
    jobs.load_silver(spark, raw_root, wh, "fact", M.DEFAULT_PROCESS_DATE)
    back = jobs.load_silver(spark, raw_root, wh, "fact", SECOND_DATE)
    return back.select("transaction_id", "transaction_amount", "process_date")


def rerun_transactions_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load transactions for a date, then a second date twice (as after a stop); read all back."""
    wh = warehouse_for(spark, "rerun")
    for date in (M.DEFAULT_PROCESS_DATE, SECOND_DATE, SECOND_DATE):
        jobs.load_silver(spark, raw_root, wh, "fact", date)
    back = read_table(spark, wh.silver("fact"), fmt=wh.fmt)
    return back.select("transaction_id", "transaction_amount", "fraud_flag", "process_date")


def append_customers_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Append customer loads (a date twice, then a second date) and read the table back."""
    wh = warehouse_for(spark, "append")
    for date in (M.DEFAULT_PROCESS_DATE, M.DEFAULT_PROCESS_DATE, SECOND_DATE):
        jobs.load_silver(spark, raw_root, wh, "customer", date, mode="append")
    back = read_table(spark, wh.silver("customer"), fmt=wh.fmt)
    return back.select("customer_id", "customer_code", "full_name", "customer_status", "process_date")


def upsert_transactions_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Merge raw transactions into a table keyed by transaction id, one arrival day at a time."""
    return jobs.upsert_transactions(spark, raw_root, warehouse_for(spark, "upsert"))


def merge_customer_versions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Upsert the customer load into one current row per customer id."""
    return jobs.merge_customer_versions(spark, raw_root, warehouse_for(spark, "customers"))


# --- gold ------------------------------------------------------------------------------

def _gold(spark: SparkSession, raw_root: str, table: str, before: tuple[str, ...] = ()) -> DataFrame:
    """Load a dimension's silver table, publish its gold table with audits, and read that back."""
    wh = warehouse_for(spark, f"gold-{table}")
    for t in (*before, table):
        jobs.load_silver(spark, raw_root, wh, t)
    jobs.publish_gold(spark, wh, tables=[table])
    columns = getattr(_star(spark, raw_root), table).columns
    return read_gold(spark, wh.gold(table), M.DEFAULT_PROCESS_DATE, fmt=wh.fmt).select(*columns)


def gold_customer_dimension(spark: SparkSession, raw_root: str) -> DataFrame:
    """Gold customers: age, age group and income segment."""
    return _gold(spark, raw_root, "customer")


def gold_account_dimension(spark: SparkSession, raw_root: str) -> DataFrame:
    """Gold accounts: account age and balance status."""
    return _gold(spark, raw_root, "account")


def gold_branch_dimension(spark: SparkSession, raw_root: str) -> DataFrame:
    """Gold branches: customers per employee and branch size."""
    return _gold(spark, raw_root, "branch", before=("employee",))


def gold_employee_dimension(spark: SparkSession, raw_root: str) -> DataFrame:
    """Gold employees: a projection of silver employees."""
    return _gold(spark, raw_root, "employee")


def publish_gold_star(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load all silver tables, publish the gold star with audits, and count what was written."""
    wh = warehouse_for(spark, "gold")
    jobs.load_all_silver(spark, raw_root, wh)
    return jobs.publish_gold(spark, wh)


def refresh_all_marts(spark: SparkSession, raw_root: str) -> DataFrame:
    """The whole job for one load date: silver, gold, nine marts; row counts of the written marts."""
    return jobs.refresh_all(spark, raw_root, warehouse_for(spark, "refresh")).select("mart_name", "row_count")


def wide_transactions_query(spark: SparkSession, raw_root: str) -> DataFrame:
    """The silver fact joined to every dimension and the calendar, with derived measures."""
    return wide_transactions(_star(spark, raw_root))


def calendar_sequence_key(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver calendar days numbered 1..n in date order."""
    calendar = _silver(spark, raw_root).time.select("full_date")
    return sequence_key(calendar, ["full_date"], "time_id").select(
        F.col("time_id").cast("int"), "full_date")


def branch_manager_lookup(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each raw branch with its manager: the silver employee whose id equals the branch id."""
    branches = read_raw(spark, raw_root, M.RAW_TABLES["branch"]).select(
        R.cast_key("branch_id").alias("branch_id"))
    employees = silver.clean_employees(read_raw(spark, raw_root, M.RAW_TABLES["employee"]))
    return silver.attach_manager(branches, employees).select("branch_id", "employee_id", "manager_name")


# --- marts ----------------------------------------------------------------------------

def _mart(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    """Build a mart, write it and read it back in its order."""
    wh = warehouse_for(spark, name)
    built = marts.MARTS[name](_star(spark, raw_root))
    publish_marts(spark, wh, {name: built})
    return marts.in_order(name, read_mart(spark, wh, name, like=built))


def daily_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return _mart(spark, raw_root, "daily_summary")


def branch_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    return _mart(spark, raw_root, "branch_performance")


def product_analysis(spark: SparkSession, raw_root: str) -> DataFrame:
    return _mart(spark, raw_root, "product_analysis")


def customer_behavior(spark: SparkSession, raw_root: str) -> DataFrame:
    return _mart(spark, raw_root, "customer_behavior")


def employee_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    return _mart(spark, raw_root, "employee_performance")


def regional_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return _mart(spark, raw_root, "regional_summary")


def fraud_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return _mart(spark, raw_root, "fraud_summary")


def time_patterns(spark: SparkSession, raw_root: str) -> DataFrame:
    return _mart(spark, raw_root, "time_patterns")


def customer_lifetime_value(spark: SparkSession, raw_root: str) -> DataFrame:
    return _mart(spark, raw_root, "customer_lifetime_value")


def approx_regional_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """The regional summary with HyperLogLog++ branch and customer counts."""
    return marts.regional_summary(_star(spark, raw_root), approximate=True)


def fiscal_year_regional_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts.fiscal_year_regional_summary(_star(spark, raw_root))


def high_value_risky_transactions(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts.high_value_risky_transactions(_star(spark, raw_root))


def mart_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts.mart_reconciliation(_star(spark, raw_root))


def incomplete_mart_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows, transactions and amounts that the marts lose to empty columns."""
    return marts.incomplete_rows(_star(spark, raw_root))


def customer_segment_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Gold customers per age group, income segment and state."""
    customers = _star(spark, raw_root).customer
    return customers.groupBy("age_group", "income_segment", "state").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )


def customer_account_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    star = _star(spark, raw_root)
    return reports.customer_account_summary(star.customer, star.account)


def dormant_account_activity(spark: SparkSession, raw_root: str) -> DataFrame:
    tables = _silver(spark, raw_root)
    return reports.dormant_account_activity(tables.fact, tables.account)


def holiday_flag_conflicts(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.holiday_flag_conflicts(_silver(spark, raw_root).time)


def channel_monthly_mix(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts.channel_monthly_mix(_star(spark, raw_root))


def employee_branch_mismatch(spark: SparkSession, raw_root: str) -> DataFrame:
    tables = _silver(spark, raw_root)
    return reports.employee_branch_mismatch(tables.fact, tables.employee)


# --- approximate ------------------------------------------------------------------------

def approx_daily_unique_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per transaction day: exact rows and an HLL-sketch estimate of distinct customers.

    The sketches are built per task and merged, so a day with many rows
    costs one fixed-size sketch per task instead of a shuffle of its
    distinct customers. Relative standard error is about 0.8%; small days
    are counted exactly.
    """
    fact = read_raw(spark, raw_root, M.RAW_TABLES["fact"])
    return fact.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transaction_rows"),
        Measures().approx_distinct("customer_id").alias("approx_customers"),
    )


def approx_amount_quantiles_by_channel(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per channel: exact count and approximate 50th, 90th and 99th percentiles of cleansed amounts.

    ``percentile_approx`` merges per-task quantile sketches, so a hot
    channel costs one sketch per task; its rank error is at most 1/10000
    of the group's rows.
    """
    fact = silver.clean_transactions(read_raw(spark, raw_root, M.RAW_TABLES["fact"]))
    q = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], 10000)
    return fact.where(F.col("transaction_amount").isNotNull()).groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("amount_rows"), q.alias("_q")
    ).select(
        "channel_id", "amount_rows",
        F.col("_q")[0].alias("p50_amount"), F.col("_q")[1].alias("p90_amount"), F.col("_q")[2].alias("p99_amount"),
    )


def approx_heavy_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customers carrying at least 1% of all transaction rows (skewed join keys).

    Row counts per customer are exact: a partial aggregate per task then a
    final one, keeping only keys at the threshold. At most 100 rows result.
    """
    fact = read_raw(spark, raw_root, M.RAW_TABLES["fact"])
    total, found = heavy_keys(fact, ["customer_id"], 0.01)
    rows = [(int(k), int(n), n / total) for k, n in found["customer_id"].items() if k is not None]
    return spark.createDataFrame(rows, "customer_id long, approx_rows long, share double")


# --- data quality --------------------------------------------------------------------

def _stored_audits(spark: SparkSession, records: DataFrame, name: str) -> DataFrame:
    """Append audit records to a new audit store and read them back."""
    wh = warehouse_for(spark, name)
    jobs.write_audits(records, wh, M.DEFAULT_PROCESS_DATE)
    return read_table(spark, wh.audit(), fmt=wh.fmt).select(*records.columns)


def raw_audit_records(spark: SparkSession, raw_root: str) -> DataFrame:
    records = reports.raw_audit_records(spark, raw_root)
    return _stored_audits(spark, records.withColumn("layer", F.lit("bronze")), "raw-audit").select(*records.columns)


def layer_audit_trail(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load and publish all eight tables, and read the audit records that this left of every written layer."""
    wh = warehouse_for(spark, "audit-trail")
    jobs.load_all_silver(spark, raw_root, wh)
    jobs.publish_gold(spark, wh)
    return jobs.read_audits(spark, wh).drop("audit_id", "process_date")


def null_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.raw_null_profile(spark, raw_root)


def missing_value_worklist(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.missing_value_worklist(spark, raw_root)


def null_column_archive(spark: SparkSession, raw_root: str) -> DataFrame:
    """Archive the null-holding columns of accounts, employees, products and calendar; report
    per table the archived columns and the rows read back from the archive."""
    wh = warehouse_for(spark, "archive")

    def archive(table: str) -> tuple:
        raw = read_raw(spark, raw_root, M.RAW_TABLES[table])
        _, counts = jobs.profile_counts(raw)
        columns = jobs.archive_null_columns(raw, counts, wh, table, M.DEFAULT_PROCESS_DATE)
        back = read_table(spark, wh.archive(table), fmt=wh.fmt).count() if columns else 0
        return (M.RAW_TABLES[table], ", ".join(columns), len(columns), back)

    done = jobs.run_concurrently({t: (lambda t=t: archive(t)) for t in M.ARCHIVED_TABLES})
    rows = [done[t] for t in M.ARCHIVED_TABLES]
    return spark.createDataFrame(
        rows, "table_name string, archived_columns string, column_count int, archived_rows long")


def orphan_key_report(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.orphan_key_report(spark, raw_root)


def duplicate_key_report(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.duplicate_key_report(spark, raw_root)


def fact_rule_outcomes(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.fact_rule_outcomes(spark, raw_root)


def late_arrival_report(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.late_arrival_report(spark, raw_root)


def distinct_transactions(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.distinct_transactions(spark, raw_root)


def date_text_validation(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.date_text_validation(spark, raw_root)


def customer_contact_validation(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.customer_contact_validation(spark, raw_root)


def account_owner_mismatch(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.account_owner_mismatch(spark, raw_root)


# --- models ---------------------------------------------------------------------------

def fraud_model_training(spark: SparkSession, raw_root: str) -> DataFrame:
    """Train the fraud classifier on pre-2025 labels; report its AUC on 2025 transactions."""
    wh = warehouse_for(spark, "fraud")
    features = models.store(models.fraud_features(_star(spark, raw_root)), wh.state("fraud_features"))
    return models.train_fraud_model(features, wh.model("fraud"))


def fraud_model_scoring(spark: SparkSession, raw_root: str) -> DataFrame:
    """Train and save the fraud model, then score every distinct transaction with it and store the scores."""
    wh = warehouse_for(spark, "fraud")
    features = models.store(models.fraud_features(_star(spark, raw_root)), wh.state("fraud_features"))
    models.train_fraud_model(features, wh.model("fraud"))
    return models.store(models.score_transactions(features, wh.model("fraud")), wh.state("fraud_scores"))


def customer_segmentation(spark: SparkSession, raw_root: str) -> DataFrame:
    """Behavioural customer segments (k-means)."""
    return models.customer_segments(_star(spark, raw_root))


# --- streaming -----------------------------------------------------------------------

def streaming_transaction_ingest(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stream the transaction extracts into the silver fact; read the appended table back."""
    return streams.ingest_transactions(spark, raw_root, warehouse_for(spark, "stream-ingest"))


def streaming_daily_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Maintain the daily summary mart over the transaction stream."""
    return streams.daily_summary(spark, raw_root, warehouse_for(spark, "stream-daily"), _star(spark, raw_root))


def streaming_fraud_alerts(spark: SparkSession, raw_root: str) -> DataFrame:
    """One alert per distinct fraud-flagged transaction of the stream."""
    return streams.fraud_alerts(spark, raw_root, warehouse_for(spark, "stream-alerts"))


def streaming_hourly_channel_volume(spark: SparkSession, raw_root: str) -> DataFrame:
    """Hourly event-time channel volumes, excluding rows more than a day late."""
    return streams.hourly_channel_volume(spark, raw_root, warehouse_for(spark, "stream-hourly"))


def streaming_customer_totals(spark: SparkSession, raw_root: str) -> DataFrame:
    """Running per-customer totals over the transaction stream."""
    return streams.customer_totals(spark, raw_root, warehouse_for(spark, "stream-customers"))


# --- Cross-check SQL (DuckDB) of the queries defined here ------------------------------------

CUSTOMER_SEGMENT_COUNTS_SQL = f"""
SELECT age_group, income_segment, state, count(*) AS customer_rows,
       count(DISTINCT customer_id) AS distinct_customers
FROM ({gold_sql.GOLD_CUSTOMERS_SQL}) GROUP BY ALL"""

CALENDAR_SEQUENCE_KEY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY full_date) AS INTEGER) AS time_id, full_date FROM bank_calendar"""

BRANCH_MANAGER_LOOKUP_SQL = f"""
SELECT try_cast(b.branch_id AS INTEGER) AS branch_id, e.employee_id, e.full_name AS manager_name
FROM bank_branches b LEFT JOIN ({silver.SILVER_EMPLOYEES_SQL}) e
  ON try_cast(b.branch_id AS INTEGER) = e.employee_id"""
