"""Reports on what customers and accounts do over time, from raw transactions of which copies count once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions import rules as R
from starledger.functions.dates import utc_date
from starledger.functions.money import cents, from_cents, sum_cents
from starledger.operators.timelines import DAY, as_of_join, trailing_totals
from starledger.plans import model as M
from starledger.plans.gold import bands_sql
from starledger.plans.histories import CUSTOMER_HISTORY_SQL, history
from starledger.plans.silver import SILVER_TRANSACTIONS_SQL
from starledger.sources.raw import read_raw

UNKNOWN = "Unknown"


def posted(spark: SparkSession, raw_root: str, *columns: str | Column) -> DataFrame:
    """``transaction_id`` and ``columns`` of each distinct transaction. Only these columns are shuffled."""
    return read_raw(spark, raw_root, "bank_transactions").select("transaction_id", *columns).dropDuplicates(["transaction_id"])


def _amount() -> Column:
    return cents(R.positive_or_null("transaction_amount")).alias("cents")


def _month() -> Column:
    return F.trunc(utc_date("transaction_ts"), "month").alias("month")


def spending_by_profile(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Yearly spending by the age group, income segment and state that customers had at the time.

    ``transactions`` hold customer_id, transaction_ts and cents; ``versions`` are raw customer versions.
    Transactions are summed per customer first, so that counting customers needs no row per transaction.
    """
    profiles = history(versions).withColumn("known", F.lit(True))
    seen = as_of_join(transactions, profiles, "customer_id", "transaction_ts", "valid_from", ["date_of_birth", "annual_income", "state", "known"])
    year = F.year(utc_date("transaction_ts"))
    age = year - F.year("date_of_birth")
    groups = {
        "year": year,
        "age_group": F.when(age.isNotNull(), R.band_below(age, M.AGE_CUTS, M.AGE_GROUPS)).otherwise(UNKNOWN),
        "income_segment": F.when(F.col("known"), R.band_below("annual_income", M.INCOME_CUTS, M.INCOME_SEGMENTS)).otherwise(UNKNOWN),
        "state": F.coalesce("state", F.lit(UNKNOWN)),
    }
    per_customer = seen.groupBy(*(c.alias(name) for name, c in groups.items()), "customer_id").agg(F.count(F.lit(1)).alias("n"), sum_cents(F.col("cents")).alias("cents"))
    return per_customer.groupBy(*groups).agg(
        F.sum("n").alias("transactions"), F.count("customer_id").alias("customers"), from_cents(F.sum("cents")).alias("total_amount"))


def spending_by_customer_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """How spending moves with the age, income and home state of customers, as they were then."""
    return spending_by_profile(posted(spark, raw_root, "customer_id", "transaction_ts", _amount()), read_raw(spark, raw_root, "bank_customer_versions"))


def split_payments(transactions: DataFrame, limit: float = M.HIGH_VALUE_AMOUNT, seconds: int = DAY) -> DataFrame:
    """Transactions below ``limit`` with which their customer reaches it within ``seconds``, in two or more.

    ``transactions`` hold transaction_id, customer_id, transaction_ts and cents; those without customer or amount are left out.
    """
    small = transactions.where(F.col("customer_id").isNotNull() & (F.col("cents") < round(limit * 100)))
    totals = trailing_totals(small, "customer_id", "transaction_ts", "cents", seconds)
    return totals.where((F.col("window_rows") >= 2) & (F.col("window_total") >= round(limit * 100))).select(
        "transaction_id", "customer_id", "transaction_ts", "window_start", F.col("window_rows").alias("window_transactions"),
        from_cents(F.col("window_total")).alias("window_amount"))


def split_payment_alerts(spark: SparkSession, raw_root: str) -> DataFrame:
    """High-value sums that customers moved within a day in smaller transactions, for money-laundering control."""
    return split_payments(posted(spark, raw_root, "customer_id", "transaction_ts", _amount()))


def monthly_statements(transactions: DataFrame) -> DataFrame:
    """One row per account and month from its first transaction to its last, quiet months included.

    ``transactions`` hold transaction_id, account_id, transaction_ts, cents, fee_cents and balance. An
    account is summed to one row per active month before its months are put in order, so a
    busy account is no larger than any other; a quiet month repeats the balance before it.
    """
    latest = F.max_by("balance", F.struct("transaction_ts", "transaction_id"))
    months = transactions.where(F.col("account_id").isNotNull()).groupBy("account_id", _month()).agg(
        F.count(F.lit(1)).alias("n"), sum_cents(F.col("cents")).alias("cents"), sum_cents(F.col("fee_cents")).alias("fees"), latest.alias("closing"))
    in_order = Window.partitionBy("account_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("month"))
    filled = months.withColumns({"opening": F.lag("closing").over(in_order), "until": until}).withColumn("at", F.explode(F.expr("sequence(month, until, interval 1 month)")))
    active = F.col("at") == F.col("month")

    def in_active(c: Column, other: Column) -> Column:
        return F.when(active, c).otherwise(other)

    return filled.select(
        "account_id", F.col("at").alias("month"), in_active(F.col("n"), F.lit(0)).alias("transactions"),
        in_active(F.coalesce(from_cents(F.col("cents")), F.lit(0.0)), F.lit(0.0)).alias("total_amount"),
        in_active(F.coalesce(from_cents(F.col("fees")), F.lit(0.0)), F.lit(0.0)).alias("total_fees"),
        in_active(F.col("opening"), F.col("closing")).alias("opening_balance"), F.col("closing").alias("closing_balance"))


def account_statements(spark: SparkSession, raw_root: str) -> DataFrame:
    """Monthly statements of all accounts: movements, fees and balances."""
    return monthly_statements(posted(
        spark, raw_root, "account_id", "transaction_ts", _amount(), cents(R.amount_or_zero("fee_amount")).alias("fee_cents"),
        R.non_negative("balance_after").alias("balance")))


def retention(transactions: DataFrame) -> DataFrame:
    """How many customers of each first month are active in later months, and what they move.

    ``transactions`` hold customer_id, transaction_ts and cents; customers are summed to one row per active month first.
    """
    months = transactions.where(F.col("customer_id").isNotNull()).groupBy("customer_id", _month()).agg(sum_cents(F.col("cents")).alias("cents"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = months.withColumn("cohort_month", first).groupBy("cohort_month", F.col("month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(from_cents(F.sum("cents")), F.lit(0.0)).alias("total_amount"))
    since = F.months_between("activity_month", "cohort_month").cast("int")
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("months_since", since).withColumn("cohort_customers", everyone).select(
        "cohort_month", "activity_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"), "total_amount")


def customer_retention(spark: SparkSession, raw_root: str) -> DataFrame:
    """How long customers stay active after their first transaction."""
    return retention(posted(spark, raw_root, "customer_id", "transaction_ts", _amount()))


def affinity(uses: DataFrame) -> DataFrame:
    """Pairs of products that customers use both of, compared with chance. ``uses`` hold customer_id and product_id.

    Customers with the same set of products are counted together, and each set yields its pairs
    once. A set is no larger than the list of products, however much a customer does.
    """
    sets = (
        uses.where("customer_id IS NOT NULL AND product_id IS NOT NULL").groupBy("customer_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
        .groupBy("products").agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = F.flatten(F.transform("products", lambda a, k: F.transform(F.slice("products", k + 1, F.size("products")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counted = sets.select(F.explode(pairs).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n")).select("pair.*", "n")
    # A product paired with itself gives its own customers.
    single = counted.where("a = b")
    everyone = sets.agg(F.sum("n").alias("everyone"))
    both = (
        counted.where("a < b")
        .join(single.select("a", F.col("n").alias("n_a")), "a").join(single.select("b", F.col("n").alias("n_b")), "b").join(everyone)
    )
    lift = F.col("n").cast("double") * F.col("everyone") / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.select(F.col("a").alias("product_id"), F.col("b").alias("other_product_id"), F.col("n").alias("common_customers"),
                       F.col("n_a").alias("product_customers"), F.col("n_b").alias("other_product_customers"), lift.alias("lift"))


def product_affinity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Which products customers use together more often than by chance, for cross-selling."""
    return affinity(read_raw(spark, raw_root, "bank_transactions").select("customer_id", "product_id"))


# --- Cross-check SQL (DuckDB) over the raw tables ---------------------------------------------

_POSTED = f"""posted AS (SELECT DISTINCT ON (transaction_id) *, CAST(round(transaction_amount * 100) AS BIGINT) AS cents,
                  CAST(date_trunc('month', transaction_ts) AS DATE) AS month FROM ({SILVER_TRANSACTIONS_SQL}))"""


def _bands(x: str, cuts: Sequence[float], labels: Sequence[str], known: str) -> str:
    return f"CASE WHEN {known} IS NULL THEN '{UNKNOWN}' ELSE {bands_sql(x, cuts, labels)} END"


SPENDING_BY_CUSTOMER_PROFILE_SQL = f"""
WITH {_POSTED}, profiles AS ({CUSTOMER_HISTORY_SQL})
SELECT CAST(year(transaction_ts) AS INTEGER) AS year,
       {_bands("(year(transaction_ts) - year(date_of_birth))", M.AGE_CUTS, M.AGE_GROUPS, "date_of_birth")} AS age_group,
       {_bands("annual_income", M.INCOME_CUTS, M.INCOME_SEGMENTS, "valid_from")} AS income_segment,
       coalesce(state, '{UNKNOWN}') AS state, count(*) AS transactions, count(DISTINCT p.customer_id) AS customers,
       sum(cents) / 100.0 AS total_amount
FROM posted p LEFT JOIN profiles h
  ON p.customer_id = h.customer_id AND valid_from <= transaction_ts AND (valid_to IS NULL OR valid_to > transaction_ts)
GROUP BY ALL"""

SPLIT_PAYMENT_ALERTS_SQL = f"""
WITH {_POSTED}, small AS (SELECT * FROM posted WHERE customer_id IS NOT NULL AND transaction_amount < {M.HIGH_VALUE_AMOUNT})
SELECT a.transaction_id, a.customer_id, a.transaction_ts, min(b.transaction_ts) AS window_start,
       count(*) AS window_transactions, sum(b.cents) / 100.0 AS window_amount
FROM small a JOIN small b ON a.customer_id = b.customer_id AND b.transaction_ts <= a.transaction_ts
  AND b.transaction_ts > a.transaction_ts - INTERVAL 24 HOURS
GROUP BY ALL HAVING count(*) >= 2 AND sum(b.cents) >= {round(M.HIGH_VALUE_AMOUNT * 100)}"""

ACCOUNT_STATEMENTS_SQL = f"""
WITH {_POSTED},
     spans AS (SELECT account_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
               FROM posted WHERE account_id IS NOT NULL GROUP BY account_id),
     months AS (SELECT account_id, month, count(*) AS n, sum(cents) AS cents, sum(CAST(round(fee_amount * 100) AS BIGINT)) AS fees,
                       list(balance_after ORDER BY transaction_ts DESC, transaction_id DESC) AS balances
                FROM posted GROUP BY ALL),
     closed AS (SELECT s.account_id, CAST(s.month AS DATE) AS month, coalesce(n, 0) AS transactions, coalesce(cents, 0) / 100.0 AS total_amount,
                       coalesce(fees, 0) / 100.0 AS total_fees, last_value(balances IGNORE NULLS) OVER (PARTITION BY s.account_id ORDER BY s.month) AS balances
                FROM spans s LEFT JOIN months m ON s.account_id = m.account_id AND s.month = m.month)
SELECT account_id, month, transactions, total_amount, total_fees,
       lag(balances[1]) OVER (PARTITION BY account_id ORDER BY month) AS opening_balance, balances[1] AS closing_balance
FROM closed"""

CUSTOMER_RETENTION_SQL = f"""
WITH {_POSTED},
     joined AS (SELECT customer_id, min(month) AS cohort_month FROM posted WHERE customer_id IS NOT NULL GROUP BY ALL),
     sizes AS (SELECT cohort_month, count(*) AS size FROM joined GROUP BY ALL)
SELECT cohort_month, month AS activity_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, max(size) AS cohort_customers,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / max(size) AS retention_rate,
       coalesce(sum(cents), 0) / 100.0 AS total_amount
FROM posted JOIN joined USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY ALL"""

PRODUCT_AFFINITY_SQL = """
WITH uses AS (SELECT DISTINCT customer_id, product_id FROM bank_transactions WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
     sizes AS (SELECT product_id, count(*) AS n FROM uses GROUP BY ALL)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS common_customers, max(x.n) AS product_customers, max(y.n) AS other_product_customers,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM uses) / (CAST(max(x.n) AS DOUBLE) * max(y.n)) AS lift
FROM uses a JOIN uses b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
JOIN sizes x ON a.product_id = x.product_id JOIN sizes y ON b.product_id = y.product_id GROUP BY ALL"""
