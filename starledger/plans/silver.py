"""Bronze to silver: cleansing of the eight raw extracts.

Each ``clean_*`` function maps a raw table to its silver columns in one
projection (no shuffle) and keeps every row: repairs replace values, never
rows. Rules whose result depends on an earlier rule (a full name from the
cleansed name parts, a bound from the cleansed balance) compose the
earlier Column instead of re-reading the raw one. ``clean_branches`` is the
only job that joins: it takes the manager name from the silver employees.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import dates as D
from starledger.functions import rules as R
from starledger.functions import sqltext as S
from starledger.operators.joins import left_lookup
from starledger.operators.lineage import stamp_lineage
from starledger.plans import model as M


def clean_transactions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver fact: amounts, fee, balance, risk score and fraud flag repaired.

    ``keep`` names extra columns carried through at the end.
    """
    amount = R.positive_or_null("transaction_amount")
    return raw.select(
        R.cast_key("transaction_id", "long").alias("transaction_id"),
        "customer_id", "account_id", "branch_id", "product_id", "channel_id", "employee_id",
        "transaction_date", "transaction_ts",
        amount.alias("transaction_amount"),
        R.amount_or_zero("fee_amount").alias("fee_amount"),
        R.non_negative("balance_after").alias("balance_after"),
        R.in_range("risk_score", *M.RISK_SCORE_RANGE, M.DEFAULT_RISK_SCORE).alias("risk_score"),
        R.yes_no("fraud_flag").alias("fraud_flag"),
        "loaded_at",
        F.coalesce(amount, F.lit(0.0)).alias("transaction_amountt"),
        *keep,
    )


def clean_customers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver customers: identity, contact and demographic fields standardised; phone dropped.

    ``keep`` names extra raw columns carried through at the end.
    """
    key = R.cast_key("customer_id")
    first = R.proper_case("first_name")
    middle = R.in_domain("middle_name", M.CUSTOMER_MIDDLE_NAMES, M.DEFAULT_MIDDLE_NAME)
    last = R.proper_case("last_name")
    state = R.in_domain("state", M.CUSTOMER_STATES)
    return raw.select(
        key.alias("customer_id"),
        R.business_code(key, "CUST").alias("customer_code"),
        first.alias("first_name"),
        middle.alias("middle_name"),
        last.alias("last_name"),
        R.join_names(first, middle, last).alias("full_name"),
        R.in_domain("gender", M.GENDERS, M.UNKNOWN_GENDER).alias("gender"),
        R.matching("email_address", M.EMAIL_PATTERN).alias("email_address"),
        R.parse_iso_date("date_of_birth").alias("date_of_birth"),
        "address_line1",
        R.normalize_address("address_line1").alias("address"),
        R.proper_case("city").alias("city"),
        state.alias("state"),
        R.matching("postal_code", M.POSTAL_CODE_PATTERN).alias("postal_code"),
        R.fill_null("country", M.DEFAULT_COUNTRY).alias("country"),
        R.in_domain("marital_status", M.MARITAL_STATUSES).alias("marital_status"),
        R.proper_case("occupation").alias("occupation"),
        R.non_negative("annual_income", scale=None).alias("annual_income"),
        R.lookup(state, M.LANGUAGES_BY_STATE, M.DEFAULT_LANGUAGES).alias("languages_known"),
        R.in_domain("customer_status", M.CUSTOMER_STATUSES, "Active").alias("customer_status"),
        *keep,
    )


def clean_accounts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver accounts: types recoded, balances, rates and dates repaired."""
    account_type = R.recode("account_type", M.ACCOUNT_TYPE_CODES)
    current = R.non_negative("current_balance")
    return raw.select(
        R.cast_key("account_id").alias("account_id"),
        "account_number",
        R.cast_key("customer_id").alias("customer_id"),
        R.cast_key("branch_id").alias("branch_id"),
        account_type.alias("account_type"),
        R.in_domain("account_subtype", M.ACCOUNT_SUBTYPES, "Regular").alias("account_subtype"),
        R.fill_null("currency_code", M.DEFAULT_CURRENCY).alias("currency_code"),
        R.in_domain("account_status", M.ACCOUNT_STATUSES, "Active").alias("account_status"),
        R.parse_iso_date("opening_date").alias("opening_date"),
        current.alias("current_balance"),
        R.bounded_by("available_balance", current).alias("available_balance"),
        R.override_by(R.as_double("minimum_balance"), account_type, M.MINIMUM_BALANCE_BY_TYPE).alias("minimum_balance"),
        R.amount_or_zero("overdraft_limit").alias("overdraft_limit"),
        R.in_range("interest_rate", *M.ACCOUNT_INTEREST_RANGE, 0.0, scale=4).alias("interest_rate"),
        R.in_domain("online_banking_enabled", M.YES_NO, "N").alias("online_banking_enabled"),
        R.date_or_label("maturity_date").alias("maturity_date"),
        R.date_or_label("closing_date").alias("closing_date"),
        R.date_or_label("dormancy_date").alias("dormancy_date"),
        *keep,
    )


def clean_employees(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver employees: names, roles, pay and ratings standardised."""
    key = R.cast_key("employee_id")
    first = R.proper_case("first_name")
    middle = R.in_domain("middle_name", M.EMPLOYEE_MIDDLE_NAMES, M.DEFAULT_MIDDLE_NAME)
    last = R.proper_case("last_name")
    return raw.select(
        key.alias("employee_id"),
        R.business_code(key, "EMP").alias("employee_code"),
        first.alias("first_name"),
        middle.alias("middle_name"),
        last.alias("last_name"),
        R.join_names(first, middle, last).alias("full_name"),
        "gender",
        "date_of_birth",
        R.in_domain("designation", M.DESIGNATIONS, M.DEFAULT_DESIGNATION).alias("designation"),
        R.in_domain("department", M.DEPARTMENTS, M.DEFAULT_DEPARTMENT).alias("department"),
        R.cast_key("branch_id").alias("branch_id"),
        R.parse_iso_date("hire_date").alias("hire_date"),
        R.date_or_label("termination_date").alias("termination_date"),
        R.in_domain("employee_status", M.EMPLOYEE_STATUSES, "Active").alias("employee_status"),
        "email_address",
        "phone_number",
        "education_qualification",
        "languages_known",
        "experience_years",
        R.non_negative("current_salary").alias("current_salary"),
        R.in_range("performance_rating", *M.PERFORMANCE_RANGE, M.DEFAULT_PERFORMANCE).alias("performance_rating"),
        "customer_rating",
        *keep,
    )


def attach_manager(branches: DataFrame, employees: DataFrame) -> DataFrame:
    """Add employee_id and manager_name: the silver employee whose id equals the branch id
    (both null when none matches).

    Both tables are dimensions; no hint is given, so Spark's runtime
    statistics pick a broadcast when the employee side is small and a
    shuffle join otherwise.
    """
    managers = employees.select(
        F.col("employee_id").alias("_manager_key"),
        F.col("employee_id").alias("employee_id"),
        F.col("full_name").alias("manager_name"),
    )
    return left_lookup(branches, managers, "branch_id", "_manager_key", broadcast=False)


def clean_branches(raw: DataFrame, employees: DataFrame) -> DataFrame:
    """Silver branches: geography, codes and status derived; manager from the silver employees."""
    key = R.cast_key("branch_id")
    city = R.proper_case("city")
    derived = raw.select(
        key.alias("branch_id"),
        R.business_code(key, "BR").alias("branch_code"),
        R.proper_case("branch_name").alias("branch_name"),
        R.in_domain("branch_type", M.BRANCH_TYPES, M.DEFAULT_BRANCH_TYPE).alias("branch_type"),
        R.lookup("state", R.invert_groups(M.REGIONS), M.DEFAULT_REGION).alias("region"),
        R.in_domain("zone", M.ZONES, M.DEFAULT_ZONE).alias("zone"),
        city.alias("city"),
        R.fill_null(R.in_domain("state", M.BRANCH_STATES), M.UNKNOWN_STATE).alias("state"),
        R.override_by("postal_code", city, M.POSTAL_CODE_BY_CITY).alias("postal_code"),
        "phone_number",
        R.in_domain("branch_status", M.BRANCH_STATUSES, "Active").alias("branch_status"),
        R.in_domain("compliance_rating", M.COMPLIANCE_RATINGS, M.DEFAULT_COMPLIANCE_RATING).alias("compliance_rating"),
        "employee_count",
        "customer_count",
    )
    with_manager = attach_manager(derived, employees)
    return with_manager.select(
        "branch_id", "branch_code", "branch_name", "branch_type", "region", "zone", "city", "state",
        "postal_code", "phone_number", "employee_id", "manager_name", "branch_status",
        "compliance_rating", "employee_count", "customer_count",
    )


def clean_products(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver products: categories, fees, rates and approval codes repaired; discontinue date dropped."""
    key = R.cast_key("product_id")
    return raw.select(
        key.alias("product_id"),
        R.business_code(key, "PRD").alias("product_code"),
        R.proper_case("product_name").alias("product_name"),
        R.in_domain("product_category", M.PRODUCT_CATEGORIES, M.DEFAULT_PRODUCT_CATEGORY).alias("product_category"),
        R.proper_case("product_subcategory").alias("product_subcategory"),
        R.non_negative("minimum_balance").alias("minimum_balance"),
        R.in_range("interest_rate", *M.PRODUCT_INTEREST_RANGE, 0.0, scale=4).alias("interest_rate"),
        R.non_negative("processing_fee").alias("processing_fee"),
        R.non_negative("annual_fee").alias("annual_fee"),
        R.in_domain("product_status", M.PRODUCT_STATUSES, "Active").alias("product_status"),
        R.in_domain("risk_category", M.RISK_CATEGORIES, M.DEFAULT_RISK_CATEGORY).alias("risk_category"),
        R.ensure_prefix("regulatory_approval", M.APPROVAL_PREFIX).alias("regulatory_approval"),
        *keep,
    )


def clean_channels(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver channels: names, categories, limits and success rates repaired."""
    key = R.cast_key("channel_id")
    return raw.select(
        key.alias("channel_id"),
        R.business_code(key, "CH").alias("channel_code"),
        R.upper_case("channel_name").alias("channel_name"),
        R.in_domain("channel_type", M.CHANNEL_TYPES, M.DEFAULT_CHANNEL_TYPE).alias("channel_type"),
        R.in_domain("channel_category", M.CHANNEL_CATEGORIES, M.DEFAULT_CHANNEL_CATEGORY).alias("channel_category"),
        R.strip("availability_hours").alias("availability_hours"),
        R.amount_or_zero("daily_limit").alias("daily_limit"),
        R.in_domain("security_level", M.SECURITY_LEVELS, M.DEFAULT_SECURITY_LEVEL).alias("security_level"),
        R.in_domain("channel_status", M.CHANNEL_STATUSES, "Active").alias("channel_status"),
        R.in_range("success_rate", *M.SUCCESS_RATE_RANGE, 0.0).alias("success_rate"),
        *keep,
    )


def clean_calendar(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver calendar: date parts, fiscal year and weekend, holiday and business-day flags."""
    d = F.col("full_date")
    weekend = D.is_weekend(d)
    holiday = D.is_fixed_holiday(d, M.FIXED_HOLIDAYS)
    return raw.select(
        "time_id",
        "full_date",
        D.holiday_label("holiday_name", M.NO_HOLIDAY).alias("holiday_name"),
        D.day_of_week(d).alias("day_of_week"),
        D.day_name(d).alias("day_name"),
        F.month(d).alias("month_number"),
        D.month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        D.fiscal_year(d, M.FISCAL_YEAR_START_MONTH).alias("fiscal_year"),
        weekend.alias("is_weekend"),
        holiday.alias("is_holiday"),
        D.business_day(weekend, holiday).alias("business_day"),
        *keep,
    )


def stamp(df: DataFrame, table: str, process_date: dt.date, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Add the load-lineage columns of a silver table."""
    return stamp_lineage(df, process_date, M.SOURCE_SYSTEMS[table], M.INSERTED_BY, loaded_at)


# --- Cross-check SQL (DuckDB) over the raw tables, without the lineage stamps ------------

def _transactions_sql() -> str:
    amount = S.not_nan("transaction_amount")
    fee = S.not_nan("fee_amount")
    balance = S.not_nan("balance_after")
    risk = S.not_nan("risk_score")
    lo, hi = M.RISK_SCORE_RANGE
    cleansed = f"CASE WHEN {amount} > 0 THEN {S.round_half_up(amount, 2)} END"
    return f"""
SELECT transaction_id, customer_id, account_id, branch_id, product_id, channel_id, employee_id,
       transaction_date, transaction_ts,
       {cleansed} AS transaction_amount,
       coalesce({S.round_half_up(fee, 2)}, 0.0) AS fee_amount,
       CASE WHEN {balance} >= 0 THEN {S.round_half_up(balance, 2)} ELSE 0.0 END AS balance_after,
       CASE WHEN {risk} BETWEEN {lo} AND {hi} THEN {S.round_half_up(risk, 2)} ELSE {M.DEFAULT_RISK_SCORE} END
           AS risk_score,
       CASE WHEN fraud_flag THEN 'Y' WHEN NOT fraud_flag THEN 'N' END AS fraud_flag,
       loaded_at,
       coalesce({cleansed}, 0.0) AS transaction_amountt
FROM bank_transactions"""


def customers_sql(source: str = "bank_customers", keep: Sequence[str] = ()) -> str:
    """Silver customers of the table ``source``, with extra raw columns ``keep``."""
    first = S.proper_case("first_name")
    middle = S.in_domain("middle_name", M.CUSTOMER_MIDDLE_NAMES, M.DEFAULT_MIDDLE_NAME)
    last = S.proper_case("last_name")
    state = S.in_domain("state", M.CUSTOMER_STATES)
    income = S.not_nan("annual_income")
    return f"""
SELECT try_cast(customer_id AS INTEGER) AS customer_id,
       {S.business_code("CUST", "try_cast(customer_id AS INTEGER)")} AS customer_code,
       {first} AS first_name, {middle} AS middle_name, {last} AS last_name,
       concat_ws(' ', {first}, {middle}, {last}) AS full_name,
       {S.in_domain("gender", M.GENDERS, M.UNKNOWN_GENDER)} AS gender,
       {S.matching("email_address", M.EMAIL_PATTERN)} AS email_address,
       {S.iso_date("date_of_birth")} AS date_of_birth,
       address_line1,
       regexp_replace(upper(trim(address_line1)), '\\s+', ' ', 'g') AS address,
       {S.proper_case("city")} AS city,
       {state} AS state,
       {S.matching("postal_code", M.POSTAL_CODE_PATTERN)} AS postal_code,
       coalesce(country, {S.quote(M.DEFAULT_COUNTRY)}) AS country,
       {S.in_domain("marital_status", M.MARITAL_STATUSES)} AS marital_status,
       {S.proper_case("occupation")} AS occupation,
       CASE WHEN {income} >= 0 THEN CAST({income} AS DOUBLE) ELSE 0.0 END AS annual_income,
       {S.lookup(state, M.LANGUAGES_BY_STATE, M.DEFAULT_LANGUAGES)} AS languages_known,
       {S.in_domain("customer_status", M.CUSTOMER_STATUSES, "Active")} AS customer_status{"".join(f", {c}" for c in keep)}
FROM {source}"""


def _accounts_sql() -> str:
    account_type = f"coalesce({S.lookup('account_type', M.ACCOUNT_TYPE_CODES, None)}, account_type)"
    current = S.not_nan("current_balance")
    current_clean = f"(CASE WHEN {current} >= 0 THEN {S.round_half_up(current, 2)} ELSE 0.0 END)"
    available = S.not_nan("available_balance")
    minimum = S.not_nan("minimum_balance")
    overdraft = S.not_nan("overdraft_limit")
    rate = S.not_nan("interest_rate")
    lo, hi = M.ACCOUNT_INTEREST_RANGE
    minimum_by_type = " ".join(
        f"WHEN {account_type} = {S.quote(k)} THEN {v}" for k, v in M.MINIMUM_BALANCE_BY_TYPE.items())
    return f"""
SELECT try_cast(account_id AS INTEGER) AS account_id, account_number,
       try_cast(customer_id AS INTEGER) AS customer_id, try_cast(branch_id AS INTEGER) AS branch_id,
       {account_type} AS account_type,
       {S.in_domain("account_subtype", M.ACCOUNT_SUBTYPES, "Regular")} AS account_subtype,
       coalesce(currency_code, {S.quote(M.DEFAULT_CURRENCY)}) AS currency_code,
       {S.in_domain("account_status", M.ACCOUNT_STATUSES, "Active")} AS account_status,
       {S.iso_date("opening_date")} AS opening_date,
       {current_clean} AS current_balance,
       CASE WHEN {available} BETWEEN 0 AND {current_clean} THEN {S.round_half_up(available, 2)}
            ELSE {current_clean} END AS available_balance,
       CASE {minimum_by_type} ELSE {minimum} END AS minimum_balance,
       coalesce({S.round_half_up(overdraft, 2)}, 0.0) AS overdraft_limit,
       CASE WHEN {rate} BETWEEN {lo} AND {hi} THEN {S.round_half_up(rate, 4)} ELSE 0.0 END AS interest_rate,
       {S.in_domain("online_banking_enabled", M.YES_NO, "N")} AS online_banking_enabled,
       {S.date_or_label("maturity_date")} AS maturity_date,
       {S.date_or_label("closing_date")} AS closing_date,
       {S.date_or_label("dormancy_date")} AS dormancy_date
FROM bank_accounts"""


def _employees_sql() -> str:
    first = S.proper_case("first_name")
    middle = S.in_domain("middle_name", M.EMPLOYEE_MIDDLE_NAMES, M.DEFAULT_MIDDLE_NAME)
    last = S.proper_case("last_name")
    salary = S.not_nan("current_salary")
    rating = S.not_nan("performance_rating")
    lo, hi = M.PERFORMANCE_RANGE
    return f"""
SELECT try_cast(employee_id AS INTEGER) AS employee_id,
       {S.business_code("EMP", "try_cast(employee_id AS INTEGER)")} AS employee_code,
       {first} AS first_name, {middle} AS middle_name, {last} AS last_name,
       concat_ws(' ', {first}, {middle}, {last}) AS full_name,
       gender, date_of_birth,
       {S.in_domain("designation", M.DESIGNATIONS, M.DEFAULT_DESIGNATION)} AS designation,
       {S.in_domain("department", M.DEPARTMENTS, M.DEFAULT_DEPARTMENT)} AS department,
       try_cast(branch_id AS INTEGER) AS branch_id,
       {S.iso_date("hire_date")} AS hire_date,
       {S.date_or_label("termination_date")} AS termination_date,
       {S.in_domain("employee_status", M.EMPLOYEE_STATUSES, "Active")} AS employee_status,
       email_address, phone_number, education_qualification, languages_known, experience_years,
       CASE WHEN {salary} >= 0 THEN {S.round_half_up(salary, 2)} ELSE 0.0 END AS current_salary,
       CASE WHEN {rating} BETWEEN {lo} AND {hi} THEN {S.round_half_up(rating, 2)}
            ELSE {M.DEFAULT_PERFORMANCE} END AS performance_rating,
       customer_rating
FROM bank_employees"""


def _branches_sql() -> str:
    city = S.proper_case("city")
    region = S.lookup("state", R.invert_groups(M.REGIONS), M.DEFAULT_REGION)
    postal = f"coalesce({S.lookup(city, M.POSTAL_CODE_BY_CITY, None)}, postal_code)"
    return f"""
SELECT b.branch_id, b.branch_code, b.branch_name, b.branch_type, b.region, b.zone, b.city, b.state,
       b.postal_code, b.phone_number, e.employee_id, e.full_name AS manager_name, b.branch_status,
       b.compliance_rating, b.employee_count, b.customer_count
FROM (
  SELECT try_cast(branch_id AS INTEGER) AS branch_id,
         {S.business_code("BR", "try_cast(branch_id AS INTEGER)")} AS branch_code,
         {S.proper_case("branch_name")} AS branch_name,
         {S.in_domain("branch_type", M.BRANCH_TYPES, M.DEFAULT_BRANCH_TYPE)} AS branch_type,
         {region} AS region,
         {S.in_domain("zone", M.ZONES, M.DEFAULT_ZONE)} AS zone,
         {city} AS city,
         coalesce({S.in_domain("state", M.BRANCH_STATES)}, {S.quote(M.UNKNOWN_STATE)}) AS state,
         {postal} AS postal_code,
         phone_number,
         {S.in_domain("branch_status", M.BRANCH_STATUSES, "Active")} AS branch_status,
         {S.in_domain("compliance_rating", M.COMPLIANCE_RATINGS, M.DEFAULT_COMPLIANCE_RATING)} AS compliance_rating,
         employee_count, customer_count
  FROM bank_branches) b
LEFT JOIN ({SILVER_EMPLOYEES_SQL}) e ON b.branch_id = e.employee_id"""


def _products_sql() -> str:
    rate = S.not_nan("interest_rate")
    lo, hi = M.PRODUCT_INTEREST_RANGE

    def non_negative(c: str) -> str:
        v = S.not_nan(c)
        return f"CASE WHEN {v} >= 0 THEN {S.round_half_up(v, 2)} ELSE 0.0 END"

    approval = (f"CASE WHEN starts_with(regulatory_approval, {S.quote(M.APPROVAL_PREFIX)}) THEN regulatory_approval "
                f"ELSE {S.quote(M.APPROVAL_PREFIX)} || regulatory_approval END")
    return f"""
SELECT try_cast(product_id AS INTEGER) AS product_id,
       {S.business_code("PRD", "try_cast(product_id AS INTEGER)")} AS product_code,
       {S.proper_case("product_name")} AS product_name,
       {S.in_domain("product_category", M.PRODUCT_CATEGORIES, M.DEFAULT_PRODUCT_CATEGORY)} AS product_category,
       {S.proper_case("product_subcategory")} AS product_subcategory,
       {non_negative("minimum_balance")} AS minimum_balance,
       CASE WHEN {rate} BETWEEN {lo} AND {hi} THEN {S.round_half_up(rate, 4)} ELSE 0.0 END AS interest_rate,
       {non_negative("processing_fee")} AS processing_fee,
       {non_negative("annual_fee")} AS annual_fee,
       {S.in_domain("product_status", M.PRODUCT_STATUSES, "Active")} AS product_status,
       {S.in_domain("risk_category", M.RISK_CATEGORIES, M.DEFAULT_RISK_CATEGORY)} AS risk_category,
       {approval} AS regulatory_approval
FROM bank_products"""


def _channels_sql() -> str:
    limit = S.not_nan("daily_limit")
    rate = S.not_nan("success_rate")
    lo, hi = M.SUCCESS_RATE_RANGE
    return f"""
SELECT try_cast(channel_id AS INTEGER) AS channel_id,
       {S.business_code("CH", "try_cast(channel_id AS INTEGER)")} AS channel_code,
       upper(trim(channel_name)) AS channel_name,
       {S.in_domain("channel_type", M.CHANNEL_TYPES, M.DEFAULT_CHANNEL_TYPE)} AS channel_type,
       {S.in_domain("channel_category", M.CHANNEL_CATEGORIES, M.DEFAULT_CHANNEL_CATEGORY)} AS channel_category,
       trim(availability_hours) AS availability_hours,
       coalesce({S.round_half_up(limit, 2)}, 0.0) AS daily_limit,
       {S.in_domain("security_level", M.SECURITY_LEVELS, M.DEFAULT_SECURITY_LEVEL)} AS security_level,
       {S.in_domain("channel_status", M.CHANNEL_STATUSES, "Active")} AS channel_status,
       CASE WHEN {rate} BETWEEN {lo} AND {hi} THEN {S.round_half_up(rate, 2)} ELSE 0.0 END AS success_rate
FROM bank_channels"""


def _calendar_sql() -> str:
    weekend = "CASE WHEN dayofweek(full_date) IN (0, 6) THEN 'Y' ELSE 'N' END"
    holiday = f"CASE WHEN strftime(full_date, '%m-%d') IN ({S.values(M.FIXED_HOLIDAYS)}) THEN 'Y' ELSE 'N' END"
    return f"""
SELECT time_id, full_date,
       coalesce(holiday_name, {S.quote(M.NO_HOLIDAY)}) AS holiday_name,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week,
       dayname(full_date) AS day_name,
       CAST(month(full_date) AS INTEGER) AS month_number,
       monthname(full_date) AS month_name,
       CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(year(full_date) AS INTEGER) AS year,
       CAST(CASE WHEN month(full_date) >= {M.FISCAL_YEAR_START_MONTH} THEN year(full_date)
                 ELSE year(full_date) - 1 END AS INTEGER) AS fiscal_year,
       {weekend} AS is_weekend,
       {holiday} AS is_holiday,
       CASE WHEN ({weekend}) = 'N' AND ({holiday}) = 'N' THEN 'Y' ELSE 'N' END AS business_day
FROM bank_calendar"""


SILVER_TRANSACTIONS_SQL = _transactions_sql()
SILVER_CUSTOMERS_SQL = customers_sql()
SILVER_ACCOUNTS_SQL = _accounts_sql()
SILVER_EMPLOYEES_SQL = _employees_sql()
SILVER_BRANCHES_SQL = _branches_sql()
SILVER_PRODUCTS_SQL = _products_sql()
SILVER_CHANNELS_SQL = _channels_sql()
SILVER_CALENDAR_SQL = _calendar_sql()
