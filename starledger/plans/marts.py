"""The dashboard marts: grouped aggregates of the wide fact.

Conventions shared by every mart:

- rows count as they stand in the wide fact, so repeated transactions and
  repeated dimension keys count more than once (via the star's row weight);
- grouping treats null as a value; counts ignore null ids; distinct counts
  ignore null values;
- sums are exact over the two-decimal inputs; ``r2`` rounds half-up;
- all marts except the daily summary then drop every row holding a null or
  NaN, so orphan keys, days outside the calendar and undefined ratios drop
  out of them; ``incomplete_rows`` reports what that loses;
- written marts have no order, so ``in_order`` sorts those that promise one
  where they are read.

Each mart attaches only the dimensions it groups by. The aggregate is a
partial (map-side) plus final hash aggregate, so a hot key collapses to
one partial row per task before the shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions import money as MN
from starledger.functions import rules as R
from starledger.functions import sqltext as S
from starledger.functions.money import Measures
from starledger.operators.joins import SALT
from starledger.plans import model as M
from starledger.plans.star import Star


def drops_incomplete(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The mart without the rows that hold a null or NaN; ``all_rows`` of the result builds it with them."""
    @functools.wraps(build)
    def complete(star: Star, **options) -> DataFrame:
        return build(star, **options).dropna()

    complete.all_rows = build
    return complete


def is_fraud() -> Column:
    """True for transactions flagged as fraud."""
    return F.col("fraud_flag") == "Y"


def _input(star: Star, attach: list[str], fact: DataFrame | None = None,
           customers_by: str | None = None) -> tuple[DataFrame, Measures]:
    return star.measured(attach, fact, customers_by)


def daily_summary(star: Star) -> DataFrame:
    """Per calendar day: transactions, customers, amounts, fees, net amounts, frauds and risk.

    No row is dropped: days outside the calendar form one group with null keys.
    """
    df, m = _input(star, ["calendar"])
    return df.groupBy(
        "full_date", "year", "month_name", "day_name", "is_weekend", "is_holiday", "business_day"
    ).agg(
        m.rows("transaction_id").alias("total_transactions"),
        m.distinct("customer_id").alias("unique_customers"),
        m.total_r2("transaction_amount").alias("total_amount"),
        m.mean_r2("transaction_amount").alias("avg_transaction_amount"),
        m.total_r2("fee_amount").alias("total_fees"),
        m.total_r2("net_amount").alias("total_net_amount"),
        m.rows_where(is_fraud()).alias("fraud_count"),
        m.mean_r2("risk_score").alias("avg_risk_score"),
    )


def _amount_to_fee_ratio(m: Measures) -> Column:
    """Exact amount sum over exact fee sum, times 100 (a ratio, not revenue); null when fees sum to 0."""
    return F.try_divide(m.total("transaction_amount"), m.total("fee_amount")) * F.lit(100.0)


@drops_incomplete
def branch_performance(star: Star) -> DataFrame:
    """Per branch and month: volumes, customers, fees, amount-to-fee ratio, risk and fraud."""
    df, m = _input(star, ["branch", "calendar"])
    out = df.groupBy("branch_id", "branch_name", "region", "zone", "city", "year", "month_name").agg(
        m.rows("transaction_id").alias("total_transactions"),
        m.distinct("customer_id").alias("unique_customers"),
        m.total_r2("transaction_amount").alias("total_amount"),
        m.mean_r2("transaction_amount").alias("avg_transaction_amount"),
        m.total_r2("fee_amount").alias("total_fees_collected"),
        _amount_to_fee_ratio(m).alias("total_revenue"),
        m.mean_r2("risk_score").alias("avg_risk_score"),
        m.rows_where(is_fraud()).alias("fraud_incidents"),
    )
    out = out.withColumn(
        "revenue_per_transaction",
        F.try_divide(F.col("total_revenue"), F.col("total_transactions") * F.lit(100.0)),
    )
    return out


@drops_incomplete
def product_analysis(star: Star) -> DataFrame:
    """Per product and month: counts, customers, volume, fees, extremes and risk (unrounded)."""
    df, m = _input(star, ["product", "calendar"])
    out = df.groupBy(
        "product_id", "product_name", "product_category", "product_subcategory", "year", "month_name"
    ).agg(
        m.rows("transaction_id").alias("transaction_count"),
        m.distinct("customer_id").alias("unique_customers"),
        m.total("transaction_amount").alias("total_volume"),
        m.mean("transaction_amount").alias("avg_transaction_size"),
        m.total("fee_amount").alias("total_fees"),
        m.minimum("transaction_amount").alias("min_transaction"),
        m.maximum("transaction_amount").alias("max_transaction"),
        m.mean("risk_score").alias("avg_risk"),
    )
    return out


@drops_incomplete
def customer_behavior(star: Star) -> DataFrame:
    """Per customer, year and risk score: spend, breadth of products, channels and branches, and tier."""
    df, m = _input(star, ["customer", "calendar"], customers_by="risk_score")
    # A customer and risk score have one salt, so it splits no group; with it, rows stay where the join put them.
    salt = [c for c in df.columns if c == SALT]
    out = df.groupBy(
        "customer_id", F.col("full_name").alias("customer_name"), "age_group", "income_segment",
        "state", "year", "risk_score", *salt,
    ).agg(
        m.rows("transaction_id").alias("transaction_count"),
        m.total_r2("transaction_amount").alias("total_spent"),
        m.mean_r2("transaction_amount").alias("avg_transaction"),
        m.distinct_few("product_id").alias("products_used"),
        m.distinct_few("channel_id").alias("channels_used"),
        m.distinct_few("branch_id").alias("branches_visited"),
        m.total("fee_amount").alias("total_fees_paid"),
        m.mean_r2("risk_score").alias("avg_risk_score"),
        m.maximum("full_date").alias("last_transaction_date"),
    ).drop(*salt)
    out = out.withColumn(
        "customer_value_tier", R.band_at_least("total_spent", M.VALUE_TIER_CUTS, M.VALUE_TIERS)
    )
    return out


@drops_incomplete
def employee_performance(star: Star) -> DataFrame:
    """Per employee, transaction branch and month: volume, risk and fraud handled (unrounded)."""
    df, m = _input(star, ["branch", "employee", "calendar"])
    out = df.groupBy("employee_id", "employee_name", "department", "branch_name", "year", "month_name").agg(
        m.total("transaction_amount").alias("total_volume_processed"),
        m.mean("risk_score").alias("avg_risk_score"),
        m.rows_where(is_fraud()).alias("fraud_incidents_handled"),
    )
    return out


@drops_incomplete
def regional_summary(star: Star, approximate: bool = False) -> DataFrame:
    """Per region and month: transactions, active branches, customers, volume, mean and fees.

    With ``approximate``, branch and customer counts are HLL-sketch
    estimates (about 0.8% standard error, exact for small groups), which
    avoids the exact distinct aggregation's extra shuffle of (group, value)
    pairs.
    """
    df, m = _input(star, ["branch", "calendar"])
    distinct, branches = (m.approx_distinct, m.approx_distinct) if approximate else (m.distinct, m.distinct_few)
    out = df.groupBy("region", "year", "quarter", "month_name").agg(
        m.rows("transaction_id").alias("total_transactions"),
        branches("branch_id").alias("active_branches"),
        distinct("customer_id").alias("unique_customers"),
        m.total_r2("transaction_amount").alias("total_volume"),
        m.mean_r2("transaction_amount").alias("avg_transaction"),
        m.total_r2("fee_amount").alias("total_fees"),
    )
    return out


@drops_incomplete
def fraud_summary(star: Star) -> DataFrame:
    """Per day, channel, product category and region: fraud counts, amounts, risk and reach.
    The fraud filter is applied to the fact before any join."""
    fraud_fact = star.fact.where(is_fraud())
    df, m = _input(star, ["branch", "product", "channel", "calendar"], fraud_fact)
    out = df.groupBy("full_date", "channel_name", "product_category", "region", "year", "month_name").agg(
        m.rows("transaction_id").alias("fraud_count"),
        m.total("transaction_amount").alias("fraud_amount"),
        m.mean("risk_score").alias("avg_risk_score"),
        m.distinct("customer_id").alias("affected_customers"),
        m.distinct_few("branch_id").alias("affected_branches"),
    )
    return out


@drops_incomplete
def time_patterns(star: Star) -> DataFrame:
    """Per weekday, weekend and holiday flags, month, year and holiday name: counts, amounts
    and customers."""
    df, m = _input(star, ["calendar"])
    df = df.withColumn("transaction_day_of_week", F.dayofweek("full_date"))
    out = df.groupBy(
        "transaction_day_of_week", "day_name", "is_weekend", "is_holiday", "month_name", "year", "holiday_name"
    ).agg(
        m.rows("transaction_id").alias("transaction_count"),
        m.total_r2("transaction_amount").alias("total_amount"),
        m.mean_r2("transaction_amount").alias("avg_amount"),
        m.distinct("customer_id").alias("unique_customers"),
    )
    return out


@drops_incomplete
def customer_lifetime_value(star: Star) -> DataFrame:
    """Per customer: lifetime value, tenure, first and last dates, products, fees, monthly value
    and tier. One-day customers have no monthly value and drop out."""
    df, m = _input(star, ["customer", "calendar"])
    out = df.groupBy("customer_id", F.col("full_name").alias("customer_name")).agg(
        m.rows("transaction_id").alias("total_transactions"),
        m.total_r2("transaction_amount").alias("lifetime_value"),
        m.mean_r2("transaction_amount").alias("avg_transaction"),
        F.datediff(m.maximum("full_date"), m.minimum("full_date")).alias("customer_tenure_days"),
        m.minimum("full_date").alias("first_transaction_date"),
        m.maximum("full_date").alias("last_transaction_date"),
        m.distinct_few("product_id").alias("products_used"),
        m.total_r2("fee_amount").alias("total_fees_paid"),
    )
    out = out.withColumns({
        "avg_monthly_value": F.try_divide(
            F.col("lifetime_value"), F.col("customer_tenure_days") / F.lit(float(M.DAYS_PER_MONTH))),
        "customer_tier": R.band_at_least("lifetime_value", M.LIFETIME_TIER_CUTS, M.LIFETIME_TIERS),
    })
    return out


def fiscal_year_regional_summary(star: Star) -> DataFrame:
    """Per region and April-to-March fiscal year: transactions, customers, volume and fees."""
    df, m = _input(star, ["branch", "calendar"])
    out = df.groupBy("region", "fiscal_year").agg(
        m.rows("transaction_id").alias("total_transactions"),
        m.distinct("customer_id").alias("unique_customers"),
        m.total_r2("transaction_amount").alias("total_volume"),
        m.total_r2("fee_amount").alias("total_fees"),
    )
    return out.dropna()


def high_value_risky_transactions(star: Star) -> DataFrame:
    """Wide-fact rows that are both high-value and risky, with customer, channel and branch names.

    The filter runs on the fact before the joins; the other dimensions only
    repeat rows whose keys they list more than once.
    """
    hot = star.fact.where(
        (F.col("transaction_amount") >= M.HIGH_VALUE_AMOUNT) & (F.col("risk_score") >= M.RISKY_SCORE)
    )
    df, weight = star.joined(["customer", "channel", "branch"], hot)
    if weight is not None:
        df = df.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(weight))))
    return df.select(
        "transaction_id", "customer_id", "full_name", "transaction_date", "transaction_amount",
        "risk_score", "channel_name", "branch_name",
    )


def channel_monthly_mix(star: Star) -> DataFrame:
    """Per month and channel category: transactions, exact volume and the category's share of
    the month's volume. The share is a window over the small aggregated result."""
    from pyspark.sql import Window

    df, m = _input(star, ["channel", "calendar"])
    out = df.groupBy("year", "month_name", "channel_category").agg(
        m.rows("transaction_id").alias("transaction_count"),
        m.total("transaction_amount").alias("total_volume"),
    )
    month = Window.partitionBy("year", "month_name")
    return out.withColumn("volume_share", F.try_divide(F.col("total_volume"), F.sum("total_volume").over(month)))


MARTS = {
    "daily_summary": daily_summary,
    "branch_performance": branch_performance,
    "product_analysis": product_analysis,
    "customer_behavior": customer_behavior,
    "employee_performance": employee_performance,
    "regional_summary": regional_summary,
    "fraud_summary": fraud_summary,
    "time_patterns": time_patterns,
    "customer_lifetime_value": customer_lifetime_value,
}

# Marts whose readers expect an order: the column, and whether the largest comes first.
MART_ORDER = {
    "regional_summary": ("total_volume", False),
    "fraud_summary": ("fraud_amount", True),
    "time_patterns": ("total_amount", True),
    "customer_lifetime_value": ("customer_tier", True),
}


def in_order(name: str, mart: DataFrame) -> DataFrame:
    """A mart's rows in the order that the mart promises, if any."""
    column, descending = MART_ORDER.get(name, (None, False))
    return mart if column is None else mart.orderBy(F.col(column).desc() if descending else F.col(column))


# Count and amount columns of each mart, for reconciliation.
MART_TOTALS = {
    "daily_summary": ("total_transactions", "total_amount"),
    "branch_performance": ("total_transactions", "total_amount"),
    "product_analysis": ("transaction_count", "total_volume"),
    "customer_behavior": ("transaction_count", "total_spent"),
    "employee_performance": (None, "total_volume_processed"),
    "regional_summary": ("total_transactions", "total_volume"),
    "fraud_summary": ("fraud_count", "fraud_amount"),
    "time_patterns": ("transaction_count", "total_amount"),
    "customer_lifetime_value": ("total_transactions", "lifetime_value"),
}


def _totals(name: str) -> list[Column]:
    """A mart's summed count column and exact summed amount column."""
    count_col, amount_col = MART_TOTALS[name]
    count = F.sum(count_col).cast("long") if count_col else F.lit(None).cast("long")
    return [count.alias("transactions"), MN.from_cents(MN.sum_cents(MN.cents(amount_col))).alias("amount_total")]


def mart_totals(name: str, mart: DataFrame) -> DataFrame:
    """One row: mart_name, row_count, transactions (summed counts) and amount_total (exact sum, r2)."""
    return mart.agg(F.lit(name).alias("mart_name"), F.count(F.lit(1)).alias("row_count"), *_totals(name))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_reconciliation(star: Star) -> DataFrame:
    """Nine rows comparing the marts' summed counts and amounts; differences from the
    daily summary show the rows other marts drop."""
    return _union([mart_totals(name, build(star)) for name, build in MARTS.items()]).drop("row_count")


def incomplete_rows(star: Star) -> DataFrame:
    """What the marts lose because they drop rows with a null or NaN.

    One row per mart and column that is empty in a dropped row: how many rows that holds for, and
    their transactions and amounts. Each mart is grouped once; a dropped row is then counted
    under each of its empty columns.
    """
    def lost(name: str, rows: DataFrame) -> DataFrame:
        def empty(field) -> Column:
            value = F.col(field.name)
            return value.isNull() | F.isnan(value) if field.dataType.typeName() == "double" else value.isNull()

        columns = F.array_compact(F.array(*[F.when(empty(f), F.lit(f.name)) for f in rows.schema.fields]))
        totals = [c for c in MART_TOTALS[name] if c]
        by_column = rows.select(F.explode(columns).alias("column_name"), *totals).groupBy("column_name")
        return by_column.agg(F.count(F.lit(1)).alias("dropped_rows"), *_totals(name)).select(F.lit(name).alias("mart_name"), "*")

    return _union([lost(name, build.all_rows(star)) for name, build in MARTS.items() if hasattr(build, "all_rows")])


# --- Cross-check SQL (DuckDB) over the raw tables -----------------------------------------

_MART_SELECTS: dict[str, tuple[str, bool]] = {}


def _mart_body(select: str, keep_nulls: bool = False) -> str:
    """A mart over the ``wide`` view, with the null-dropping step unless ``keep_nulls``."""
    body = f"SELECT * FROM ({select})"
    return body if keep_nulls else body + " WHERE COLUMNS(*) IS NOT NULL"


def _mart_sql(select: str, keep_nulls: bool = False, order: str = "", name: str | None = None) -> str:
    from starledger.plans.star import STAR_VIEWS_SQL

    if name is not None:
        _MART_SELECTS[name] = (select, keep_nulls)
    body = f"WITH {STAR_VIEWS_SQL}\n{_mart_body(select, keep_nulls)}"
    return body + (f" ORDER BY {order}" if order else "")


def _ratio_sql() -> str:
    return f"({S.total('transaction_amount')} / nullif({S.total('fee_amount')}, 0) * 100)"


DAILY_SUMMARY_SQL = _mart_sql(f"""
SELECT full_date, year, month_name, day_name, is_weekend, is_holiday, business_day,
       count(transaction_id) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers,
       {S.total("transaction_amount")} AS total_amount,
       {S.mean_r2("transaction_amount")} AS avg_transaction_amount,
       {S.total("fee_amount")} AS total_fees,
       {S.total("net_amount")} AS total_net_amount,
       count(*) FILTER (WHERE fraud_flag = 'Y') AS fraud_count,
       {S.mean_r2("risk_score")} AS avg_risk_score
FROM wide GROUP BY ALL""", keep_nulls=True, name="daily_summary")

BRANCH_PERFORMANCE_SQL = _mart_sql(f"""
SELECT *, total_revenue / (total_transactions * 100.0) AS revenue_per_transaction FROM (
  SELECT branch_id, branch_name, region, zone, city, year, month_name,
         count(transaction_id) AS total_transactions,
         count(DISTINCT customer_id) AS unique_customers,
         {S.total("transaction_amount")} AS total_amount,
         {S.mean_r2("transaction_amount")} AS avg_transaction_amount,
         {S.total("fee_amount")} AS total_fees_collected,
         {_ratio_sql()} AS total_revenue,
         {S.mean_r2("risk_score")} AS avg_risk_score,
         count(*) FILTER (WHERE fraud_flag = 'Y') AS fraud_incidents
  FROM wide GROUP BY ALL)""", name="branch_performance")

PRODUCT_ANALYSIS_SQL = _mart_sql(f"""
SELECT product_id, product_name, product_category, product_subcategory, year, month_name,
       count(transaction_id) AS transaction_count,
       count(DISTINCT customer_id) AS unique_customers,
       {S.total("transaction_amount")} AS total_volume,
       {S.mean("transaction_amount")} AS avg_transaction_size,
       {S.total("fee_amount")} AS total_fees,
       min(transaction_amount) AS min_transaction,
       max(transaction_amount) AS max_transaction,
       {S.mean("risk_score")} AS avg_risk
FROM wide GROUP BY ALL""", name="product_analysis")


def _tier_sql(x: str, cuts, labels) -> str:
    whens = " ".join(f"WHEN {x} >= {cut} THEN '{label}'" for cut, label in zip(cuts, labels))
    return f"(CASE {whens} ELSE '{labels[-1]}' END)"


CUSTOMER_BEHAVIOR_SQL = _mart_sql(f"""
SELECT *, {_tier_sql("total_spent", M.VALUE_TIER_CUTS, M.VALUE_TIERS)} AS customer_value_tier FROM (
  SELECT customer_id, full_name AS customer_name, age_group, income_segment, state, year, risk_score,
         count(transaction_id) AS transaction_count,
         {S.total("transaction_amount")} AS total_spent,
         {S.mean_r2("transaction_amount")} AS avg_transaction,
         count(DISTINCT product_id) AS products_used,
         count(DISTINCT channel_id) AS channels_used,
         count(DISTINCT branch_id) AS branches_visited,
         {S.total("fee_amount")} AS total_fees_paid,
         {S.mean_r2("risk_score")} AS avg_risk_score,
         max(full_date) AS last_transaction_date
  FROM wide GROUP BY ALL)""", name="customer_behavior")

EMPLOYEE_PERFORMANCE_SQL = _mart_sql(f"""
SELECT employee_id, employee_name, department, branch_name, year, month_name,
       {S.total("transaction_amount")} AS total_volume_processed,
       {S.mean("risk_score")} AS avg_risk_score,
       count(*) FILTER (WHERE fraud_flag = 'Y') AS fraud_incidents_handled
FROM wide GROUP BY ALL""", name="employee_performance")

REGIONAL_SUMMARY_SQL = _mart_sql(f"""
SELECT region, year, quarter, month_name,
       count(transaction_id) AS total_transactions,
       count(DISTINCT branch_id) AS active_branches,
       count(DISTINCT customer_id) AS unique_customers,
       {S.total("transaction_amount")} AS total_volume,
       {S.mean_r2("transaction_amount")} AS avg_transaction,
       {S.total("fee_amount")} AS total_fees
FROM wide GROUP BY ALL""", order="total_volume", name="regional_summary")

FRAUD_SUMMARY_SQL = _mart_sql(f"""
SELECT full_date, channel_name, product_category, region, year, month_name,
       count(transaction_id) AS fraud_count,
       {S.total("transaction_amount")} AS fraud_amount,
       {S.mean("risk_score")} AS avg_risk_score,
       count(DISTINCT customer_id) AS affected_customers,
       count(DISTINCT branch_id) AS affected_branches
FROM wide WHERE fraud_flag = 'Y' GROUP BY ALL""", order="fraud_amount DESC", name="fraud_summary")

TIME_PATTERNS_SQL = _mart_sql(f"""
SELECT transaction_day_of_week, day_name, is_weekend, is_holiday, month_name, year, holiday_name,
       count(transaction_id) AS transaction_count,
       {S.total("transaction_amount")} AS total_amount,
       {S.mean_r2("transaction_amount")} AS avg_amount,
       count(DISTINCT customer_id) AS unique_customers
FROM wide GROUP BY ALL""", order="total_amount DESC", name="time_patterns")

CUSTOMER_LIFETIME_VALUE_SQL = _mart_sql(f"""
SELECT customer_id, customer_name, total_transactions, lifetime_value, avg_transaction,
       customer_tenure_days, first_transaction_date, last_transaction_date, products_used, total_fees_paid,
       lifetime_value / nullif(customer_tenure_days / {float(M.DAYS_PER_MONTH)}, 0) AS avg_monthly_value,
       {_tier_sql("lifetime_value", M.LIFETIME_TIER_CUTS, M.LIFETIME_TIERS)} AS customer_tier
FROM (
  SELECT customer_id, full_name AS customer_name,
         count(transaction_id) AS total_transactions,
         {S.total("transaction_amount")} AS lifetime_value,
         {S.mean_r2("transaction_amount")} AS avg_transaction,
         CAST(datediff('day', min(full_date), max(full_date)) AS INTEGER) AS customer_tenure_days,
         min(full_date) AS first_transaction_date,
         max(full_date) AS last_transaction_date,
         count(DISTINCT product_id) AS products_used,
         {S.total("fee_amount")} AS total_fees_paid
  FROM wide GROUP BY ALL)""", order="customer_tier DESC", name="customer_lifetime_value")

FISCAL_YEAR_REGIONAL_SUMMARY_SQL = _mart_sql(f"""
SELECT region, fiscal_year,
       count(transaction_id) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers,
       {S.total("transaction_amount")} AS total_volume,
       {S.total("fee_amount")} AS total_fees
FROM wide GROUP BY ALL""")

HIGH_VALUE_RISKY_TRANSACTIONS_SQL = _mart_sql("""
SELECT transaction_id, customer_id, full_name, transaction_date, transaction_amount, risk_score,
       channel_name, branch_name
FROM wide WHERE is_high_value = 'Y' AND is_risky = 'Y'""", keep_nulls=True)


def _reconciliation_sql() -> str:
    from starledger.plans.star import STAR_VIEWS_SQL

    ctes, parts = [], []
    for name, (select, keep_nulls) in _MART_SELECTS.items():
        ctes.append(f"{name} AS ({_mart_body(select, keep_nulls)})")
        count_col, amount_col = MART_TOTALS[name]
        count = f"CAST(sum({count_col}) AS BIGINT)" if count_col else "CAST(NULL AS BIGINT)"
        parts.append(f"SELECT '{name}' AS mart_name, {count} AS transactions, "
                     f"{S.total(amount_col)} AS amount_total FROM {name}")
    return f"WITH {STAR_VIEWS_SQL},\n" + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


MART_RECONCILIATION_SQL = _reconciliation_sql()


def _incomplete_rows_sql() -> str:
    """Rows of the marts before any is dropped, as JSON objects: their null members name the empty columns."""
    from starledger.plans.star import STAR_VIEWS_SQL

    ctes, parts = [], []
    for name, (select, keep_nulls) in _MART_SELECTS.items():
        if keep_nulls:
            continue
        count_col, amount_col = MART_TOTALS[name]
        ctes.append(f"{name} AS (SELECT to_json(m) AS row, {count_col or 'CAST(NULL AS BIGINT)'} AS n, {amount_col} AS amount FROM ({select}) m)")
        parts.append(f"SELECT '{name}' AS mart_name, column_name, count(*) AS dropped_rows, CAST(sum(n) AS BIGINT) AS transactions, "
                     f"{S.total('amount')} AS amount_total FROM (SELECT *, unnest(json_keys(row)) AS column_name FROM {name}) "
                     "WHERE json_type(row, column_name) = 'NULL' GROUP BY ALL")
    return f"WITH {STAR_VIEWS_SQL},\n" + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


INCOMPLETE_ROWS_SQL = _incomplete_rows_sql()

CHANNEL_MONTHLY_MIX_SQL = _mart_sql("""
SELECT *, total_volume / nullif(sum(total_volume) OVER (PARTITION BY year, month_name), 0) AS volume_share
FROM (SELECT year, month_name, channel_category, count(transaction_id) AS transaction_count,
             sum(CAST(round(transaction_amount * 100) AS BIGINT)) / 100.0 AS total_volume
      FROM wide GROUP BY ALL)""", keep_nulls=True)
