"""Card fraud by how the card was used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import rules as R
from starledger.functions.money import Measures
from starledger.plans.silver import SILVER_TRANSACTIONS_SQL
from starledger.sources.raw import read_raw


def fraud_rates(transactions: DataFrame, entries: DataFrame) -> DataFrame:
    """Monthly frauds per ``card_present`` and ``entry_mode``, from raw transactions and card entries.

    Copies are removed by the key that both sides are then joined on, so each side is shuffled once.
    The fraud rate regards labelled transactions only.
    """
    posted = transactions.select("transaction_id", "transaction_date", "fraud_flag", R.positive_or_null("transaction_amount").alias("amount"))
    used = entries.select("transaction_id", "card_present", R.strip(F.lower("entry_mode")).alias("entry_mode"))
    cards = posted.dropDuplicates(["transaction_id"]).join(used.dropDuplicates(["transaction_id"]), "transaction_id")
    return (
        cards.groupBy(F.trunc("transaction_date", "month").alias("month"), "card_present", "entry_mode")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count("fraud_flag").alias("labelled"),
            F.count_if("fraud_flag").alias("frauds"),
            F.coalesce(Measures().total(F.when(F.col("fraud_flag"), F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
        )
        .withColumn("fraud_rate", F.try_divide(F.col("frauds").cast("double"), F.col("labelled").cast("double")))
    )


def card_fraud_rates(spark: SparkSession, raw_root: str) -> DataFrame:
    """Card fraud per month, by whether the card was present and how it was read, for fraud control."""
    return fraud_rates(read_raw(spark, raw_root, "bank_transactions"), read_raw(spark, raw_root, "bank_card_entries"))


CARD_FRAUD_RATES_SQL = f"""
WITH flags AS (SELECT DISTINCT ON (transaction_id) transaction_id, fraud_flag FROM bank_transactions),
     posted AS (SELECT DISTINCT ON (transaction_id) transaction_id, transaction_date, transaction_amount FROM ({SILVER_TRANSACTIONS_SQL})),
     used AS (SELECT DISTINCT ON (transaction_id) transaction_id, card_present, lower(trim(entry_mode)) AS entry_mode FROM bank_card_entries)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, card_present, entry_mode,
       count(*) AS transactions, count(fraud_flag) AS labelled, count(*) FILTER (WHERE fraud_flag) AS frauds,
       coalesce(CAST(sum(CAST(transaction_amount AS DECIMAL(18, 2))) FILTER (WHERE fraud_flag) AS DOUBLE), 0) AS fraud_amount,
       CASE WHEN count(fraud_flag) > 0 THEN count(*) FILTER (WHERE fraud_flag) / count(fraud_flag) END AS fraud_rate
FROM posted JOIN flags USING (transaction_id) JOIN used USING (transaction_id)
GROUP BY ALL"""
