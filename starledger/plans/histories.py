"""Customer profiles over time: every version that changed something, with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.plans.silver import clean_customers, customers_sql
from starledger.sources.raw import read_raw
from starledger.sources.storage import read_table, warehouse_for, write_mart

#: Attributes whose change opens a new period.
TRACKED = ("full_name", "date_of_birth", "city", "state", "marital_status", "occupation", "annual_income", "customer_status")


def history(versions: DataFrame) -> DataFrame:
    """Periods of each customer's profile, from raw customer versions in any order.

    Of versions that one extract brings for a customer, the highest ``version_id`` counts. A
    version that changes none of the TRACKED attributes opens no period. All steps look at
    neighbours in one order per customer, so versions are shuffled and sorted once.
    """
    in_order = Window.partitionBy("customer_id").orderBy("extracted_at", "version_id")
    following = F.lead("extracted_at").over(in_order)
    profile = F.struct(*TRACKED)
    return (
        clean_customers(versions, keep=("version_id", "extracted_at"))
        .select("customer_id", "version_id", "extracted_at", *TRACKED)
        .withColumn("following", following)
        .where(F.col("following").isNull() | (F.col("following") != F.col("extracted_at")))
        .withColumn("before", F.lag(profile).over(in_order))
        .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(profile))
        .withColumn("valid_to", following)
        .select("customer_id", F.col("extracted_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), *TRACKED)
    )


def customer_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the history of all customers and read it back, for audits and point-in-time reports."""
    table = history(read_raw(spark, raw_root, "bank_customer_versions"))
    path = warehouse_for(spark, "history").state("customer_history")
    write_mart(table, path)
    return read_table(spark, path, like=table)


CUSTOMER_HISTORY_SQL = f"""
WITH cleansed AS ({customers_sql("bank_customer_versions", ("version_id", "extracted_at"))}),
     brought AS (SELECT * FROM cleansed
                 QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at ORDER BY version_id DESC) = 1),
     compared AS (SELECT *, row({", ".join(TRACKED)}) AS profile,
                         row_number() OVER versions AS n, lag(row({", ".join(TRACKED)})) OVER versions AS before
                  FROM brought WINDOW versions AS (PARTITION BY customer_id ORDER BY extracted_at)),
     opened AS (SELECT * FROM compared WHERE n = 1 OR profile IS DISTINCT FROM before)
SELECT customer_id, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to,
       valid_to IS NULL AS is_current, {", ".join(TRACKED)}
FROM opened"""
