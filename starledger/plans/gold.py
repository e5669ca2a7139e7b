"""Silver to gold: the four derived star dimensions.

Each is one projection of its silver table; rows are neither added nor
removed, and repeated keys stay repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import rules as R
from starledger.plans import model as M
from starledger.plans import silver as silver_layer


def gold_customers(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Customer dimension: age (by calendar year, birthday ignored), age group and income segment."""
    age = (F.year(F.lit(as_of)) - F.year("date_of_birth")).cast("int")
    return silver.select(
        "customer_id", "customer_code", "full_name", "gender", "date_of_birth",
        age.alias("customer_age"),
        R.band_below(age, M.AGE_CUTS, M.AGE_GROUPS).alias("age_group"),
        "email_address", "city", "state", "postal_code", "country", "languages_known",
        "marital_status", "occupation", "annual_income",
        R.band_below("annual_income", M.INCOME_CUTS, M.INCOME_SEGMENTS).alias("income_segment"),
        "process_date",
    )


def gold_accounts(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Account dimension: account age in days and whole years, and balance status."""
    days = F.datediff(F.lit(as_of), F.col("opening_date"))
    healthy = F.col("current_balance") >= F.col("minimum_balance")
    return silver.select(
        "account_id", "account_number", "account_type", "account_subtype", "customer_id",
        "branch_id", "currency_code", "account_status", "opening_date",
        days.alias("account_age_days"),
        (days / F.lit(M.DAYS_PER_YEAR)).cast("int").alias("account_age_years"),
        "current_balance", "available_balance", "minimum_balance",
        F.when(healthy, F.lit(M.HEALTHY)).otherwise(F.lit(M.BELOW_MINIMUM)).alias("balance_status"),
        "overdraft_limit", "interest_rate", "online_banking_enabled", "process_date",
    )


def gold_branches(silver: DataFrame) -> DataFrame:
    """Branch dimension: customers per employee and branch size."""
    return silver.select(
        "branch_id", "branch_code", "branch_name", "branch_type", "region", "zone", "city",
        "state", "postal_code", "phone_number", "manager_name", "branch_status",
        "employee_count", "customer_count",
        R.ratio("customer_count", "employee_count").alias("customers_per_employee"),
        R.band_below("employee_count", M.BRANCH_SIZE_CUTS, M.BRANCH_SIZES).alias("branch_size"),
        "compliance_rating", "process_date",
    )


def gold_employees(silver: DataFrame) -> DataFrame:
    """Employee dimension: a projection of the silver employees."""
    return silver.select(
        "employee_id", "employee_code", "full_name", "gender", "date_of_birth", "designation",
        "department", "branch_id", "current_salary", "email_address", "phone_number",
        "education_qualification", "experience_years", "languages_known",
        "performance_rating", "customer_rating", "process_date",
    )


# --- Cross-check SQL (DuckDB), as of the default load date ------------------------------

def bands_sql(x: str, cuts, labels) -> str:
    whens = " ".join(f"WHEN {x} < {cut} THEN '{label}'" for cut, label in zip(cuts, labels))
    return f"(CASE {whens} ELSE '{labels[-1]}' END)"


_AS_OF = f"DATE '{M.DEFAULT_PROCESS_DATE.isoformat()}'"

GOLD_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_code, full_name, gender, date_of_birth,
       CAST(year({_AS_OF}) - year(date_of_birth) AS INTEGER) AS customer_age,
       {bands_sql(f"(year({_AS_OF}) - year(date_of_birth))", M.AGE_CUTS, M.AGE_GROUPS)} AS age_group,
       email_address, city, state, postal_code, country, languages_known, marital_status, occupation,
       annual_income,
       {bands_sql("annual_income", M.INCOME_CUTS, M.INCOME_SEGMENTS)} AS income_segment,
       {_AS_OF} AS process_date
FROM ({silver_layer.SILVER_CUSTOMERS_SQL})"""

GOLD_ACCOUNTS_SQL = f"""
SELECT account_id, account_number, account_type, account_subtype, customer_id, branch_id, currency_code,
       account_status, opening_date,
       CAST(datediff('day', opening_date, {_AS_OF}) AS INTEGER) AS account_age_days,
       CAST(trunc(datediff('day', opening_date, {_AS_OF}) / {M.DAYS_PER_YEAR}) AS INTEGER) AS account_age_years,
       current_balance, available_balance, minimum_balance,
       CASE WHEN current_balance >= minimum_balance THEN '{M.HEALTHY}' ELSE '{M.BELOW_MINIMUM}' END
           AS balance_status,
       overdraft_limit, interest_rate, online_banking_enabled, {_AS_OF} AS process_date
FROM ({silver_layer.SILVER_ACCOUNTS_SQL})"""

GOLD_BRANCHES_SQL = f"""
SELECT branch_id, branch_code, branch_name, branch_type, region, zone, city, state, postal_code,
       phone_number, manager_name, branch_status, employee_count, customer_count,
       CASE WHEN employee_count <> 0 THEN customer_count / employee_count END AS customers_per_employee,
       {bands_sql("employee_count", M.BRANCH_SIZE_CUTS, M.BRANCH_SIZES)} AS branch_size,
       compliance_rating, {_AS_OF} AS process_date
FROM ({silver_layer.SILVER_BRANCHES_SQL})"""

GOLD_EMPLOYEES_SQL = f"""
SELECT employee_id, employee_code, full_name, gender, date_of_birth, designation, department, branch_id,
       current_salary, email_address, phone_number, education_qualification, experience_years,
       languages_known, performance_rating, customer_rating, {_AS_OF} AS process_date
FROM ({silver_layer.SILVER_EMPLOYEES_SQL})"""
