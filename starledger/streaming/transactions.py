"""Structured Streaming over arriving transaction extracts.

Transactions arrive as Parquet files (``bank_transactions*.parquet``) in a
folder; each query reads them as a stream with the declared schema and
runs until the files present are consumed (``availableNow``). Progress and
operator state live in a checkpoint folder, so a stopped query restarts
where it left off and neither loses nor repeats rows.

Sinks:

- append-only results (the silver ingest, fraud alerts) use Spark's file
  sink, whose commit log makes each micro-batch visible exactly once;
- running totals that fit in streaming state use update mode: every micro-batch
  upserts the rows it changed into a table keyed like the totals, or logs them in
  a partition named by its batch id, of which the latest row per key is the result;
- counts per hour are kept in tables alone, which any late row can correct.

A batch that is run again after a failure replaces what it wrote before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import rules as R
from starledger.functions.dates import utc_date
from starledger.functions.money import Measures, cents, from_cents, half_up_quotient, sum_cents
from starledger.operators.keys import latest_per_key
from starledger.plans import model as M
from starledger.plans import silver
from starledger.plans.jobs import merge_batches
from starledger.plans.star import Star
from starledger.sources.raw import RAW_SCHEMAS
from starledger.sources.storage import SILVER_PARTITIONS, Warehouse, path_exists

EXTRACT_PATTERN = "bank_transactions*.parquet"
DAY_KEYS = ["full_date", "year", "month_name", "day_name", "is_weekend", "is_holiday", "business_day"]


def transaction_stream(spark: SparkSession, folder: str, pattern: str = EXTRACT_PATTERN,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw transactions arriving in ``folder``, with the declared schema (never inferred).

    An extract that matches ``pattern`` may be a single file or a folder of part files.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["bank_transactions"])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{pattern}")


def run_until_caught_up(writer) -> None:
    """Start a configured stream writer, process everything available, and stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def changelog_writer(path: str, fmt: str = "parquet"):
    """A foreachBatch function storing each batch's changed rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.format(fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .save(path)
        )

    return write


def read_changelog(spark: SparkSession, path: str, keys: list[str], fmt: str = "parquet") -> DataFrame:
    """The current result of a changelog: the latest row per key (batch id decides)."""
    log = spark.read.format(fmt).load(path)
    latest = latest_per_key(log, keys, ["batch_id"])
    return latest.drop("batch_id")


def ingest_transactions(spark: SparkSession, folder: str, wh: Warehouse,
                        process_date: dt.date = M.DEFAULT_PROCESS_DATE) -> DataFrame:
    """Cleanse arriving transactions into the silver fact (appended, partitioned by load date).

    Every raw row lands once, resent copies included, exactly as the batch
    load would cleanse it; ``process_timestamp`` is the micro-batch time.
    """
    stamped = silver.stamp(silver.clean_transactions(transaction_stream(spark, folder)), "fact", process_date)
    path = wh.stream("silver_fact")
    run_until_caught_up(
        stamped.writeStream.format(wh.fmt).outputMode("append").partitionBy(*SILVER_PARTITIONS)
        .option("checkpointLocation", f"{path}/_checkpoint").option("path", path)
    )
    return spark.read.format(wh.fmt).load(path).select(*stamped.columns)


def fraud_alerts(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """One alert per distinct fraud-flagged transaction, appended as it arrives.

    The set of alerted ids is streaming state, checkpointed, so a resent
    copy never alerts twice, also across restarts. Only flagged rows (under
    1%) enter that state.
    """
    raw = transaction_stream(spark, folder)
    alerts = (
        raw.where(F.col("fraud_flag"))
        .dropDuplicates(["transaction_id"])
        .select(
            "transaction_id", "customer_id", "account_id", "channel_id", "transaction_ts",
            R.positive_or_null("transaction_amount").alias("transaction_amount"),
            R.in_range("risk_score", *M.RISK_SCORE_RANGE, M.DEFAULT_RISK_SCORE).alias("risk_score"),
            "loaded_at",
        )
    )
    path = wh.stream("fraud_alerts")
    run_until_caught_up(
        alerts.writeStream.format(wh.fmt).outputMode("append")
        .option("checkpointLocation", f"{path}/_checkpoint").option("path", path)
    )
    return spark.read.format(wh.fmt).load(path).select(*alerts.columns)


def hour_counter(path: str, fmt: str = "parquet"):
    """A foreachBatch function that counts transactions per channel and hour, in any order of arrival.

    Nothing is kept in streaming state. Three tables, all partitioned by event month, hold what later rows need:

    - ``counted``: ids and values of the rows that each batch counted, so that a copy never counts again;
    - ``added``: what each batch added to each hour;
    - ``hours``: the result, one row per channel and hour, summed anew for the months that a batch touches.

    Counted ids are sorted by hour, so a batch reads little more of them than its own hours. If it is
    run again after a failure, it replaces its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def touched(table: str) -> DataFrame:
            return spark.read.format(fmt).load(f"{path}/{table}").where(F.col("month").isin(months))

        def save(rows: DataFrame, table: str, *partitions: str) -> None:
            rows = rows.hint("rebalance", "month").sortWithinPartitions(*partitions, "hour")
            rows.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).save(f"{path}/{table}")

        batch = batch.withColumn("month", F.trunc(utc_date("hour"), "month"))
        spans = batch.groupBy("month").agg(F.min("hour").alias("first"), F.max("hour").alias("last")).collect()
        if not spans:
            return
        months, first, last = [r["month"] for r in spans], min(r["first"] for r in spans), max(r["last"] for r in spans)
        new = batch.dropDuplicates(["transaction_id"])
        if path_exists(spark, f"{path}/counted"):
            earlier = touched("counted").where((F.col("batch_id") != batch_id) & F.col("hour").between(first, last))
            new = new.join(earlier, "transaction_id", "left_anti")
        this = F.lit(batch_id).cast("long").alias("batch_id")
        save(new.select("*", this), "counted", "month", "batch_id")
        counted = touched("counted").where(F.col("batch_id") == batch_id)
        save(counted.groupBy("month", "batch_id", "channel_id", "hour").agg(F.count(F.lit(1)).alias("n"), sum_cents(F.col("cents")).alias("cents")), "added", "month", "batch_id")
        save(touched("added").groupBy("month", "channel_id", "hour").agg(F.sum("n").alias("n"), F.sum("cents").alias("cents")), "hours", "month")

    return write


def hourly_channel_volume(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Hourly (UTC, by event time) transaction counts and amounts per channel.

    A row counts only if it reached the extract within 24 hours of its
    event, and each transaction id counts once. Rows may stand in the stream in any
    order: each corrects the hour it belongs to, however long ago that was.
    """
    raw = transaction_stream(spark, folder)
    on_time = raw.where(F.col("loaded_at") <= F.col("transaction_ts") + F.expr("INTERVAL 24 HOURS"))
    at = F.unix_micros("transaction_ts")
    rows = on_time.select("transaction_id", "channel_id", F.timestamp_micros(at - F.pmod(at, F.lit(3600 * 1_000_000))).alias("hour"),
                          cents(R.positive_or_null("transaction_amount")).alias("cents"))
    path = wh.stream("hourly_channel_volume")
    run_until_caught_up(rows.writeStream.foreachBatch(hour_counter(path, wh.fmt)).option("checkpointLocation", f"{path}_checkpoint"))
    return spark.read.format(wh.fmt).load(f"{path}/hours").select(
        "channel_id", F.col("hour").alias("window_start"), (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.col("n").alias("transaction_count"), from_cents(F.col("cents")).alias("total_amount"),
    )


def customer_totals(spark: SparkSession, folder: str, wh: Warehouse, buckets: int = 64) -> DataFrame:
    """Running per-customer distinct transactions, exact cleansed amount and latest activity.

    The totals are streaming state; each batch upserts those that it changed into a table with one
    row per customer, of which it rewrites the hash ``buckets`` that it touches.
    """
    raw = transaction_stream(spark, folder).where(F.col("customer_id").isNotNull())
    unique = raw.dropDuplicates(["transaction_id"])
    amount = R.positive_or_null("transaction_amount")
    totals = unique.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        sum_cents(cents(amount)).alias("amount_cents"),
        F.max("transaction_ts").alias("last_transaction_ts"),
    )
    path = wh.stream("customer_totals")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"batch_id": F.lit(batch_id).cast("long"), "bucket": F.pmod(F.xxhash64("customer_id"), F.lit(buckets))})
        merge_batches(batch.sparkSession, rows, path, "customer_id", "batch_id", ["transaction_count"], "bucket", fmt=wh.fmt)

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", f"{path}_checkpoint"))
    return spark.read.format(wh.fmt).load(f"{path}/data").select(
        "customer_id", "transaction_count",
        from_cents(F.col("amount_cents")).alias("total_amount"), "last_transaction_ts",
    )


def _fraud() -> Column:
    return F.col("fraud_flag") == "Y"


def daily_summary(spark: SparkSession, folder: str, wh: Warehouse, star: Star) -> DataFrame:
    """The daily summary mart, maintained as transactions arrive; late rows update their day.

    Dimensions and calendar are static lookups from ``star``. The stream
    keeps exact partial aggregates per (day, customer): counts and integer
    cent sums merge exactly, and the number of distinct customers of a day
    is the number of its non-null customer keys. No state is ever dropped,
    because any day can still receive late rows.
    """
    fact = silver.clean_transactions(transaction_stream(spark, folder))
    joined, weight = star.joined(["calendar"], fact)
    m = Measures(weight)
    net = (cents("transaction_amount") - cents("fee_amount")) / F.lit(100.0)
    joined = joined.withColumn("net_amount", net)
    partial = joined.groupBy(*DAY_KEYS, "customer_id").agg(
        m.rows("transaction_id").alias("rows"),
        m.total_cents("transaction_amount").alias("amount_cents"),
        m.rows("transaction_amount").alias("amount_rows"),
        m.total_cents("fee_amount").alias("fee_cents"),
        m.total_cents("net_amount").alias("net_cents"),
        m.rows_where(_fraud()).alias("frauds"),
        m.total_cents("risk_score").alias("risk_cents"),
        m.rows("risk_score").alias("risk_rows"),
    )
    path = wh.stream("daily_summary")
    run_until_caught_up(
        partial.writeStream.outputMode("update").foreachBatch(changelog_writer(path, wh.fmt))
        .option("checkpointLocation", f"{path}_checkpoint")
    )
    current = read_changelog(spark, path, [*DAY_KEYS, "customer_id"], wh.fmt)
    return current.groupBy(*DAY_KEYS).agg(
        F.sum("rows").cast("long").alias("total_transactions"),
        F.count("customer_id").alias("unique_customers"),
        from_cents(F.sum("amount_cents")).alias("total_amount"),
        from_cents(half_up_quotient(F.sum("amount_cents"), F.sum("amount_rows"))).alias("avg_transaction_amount"),
        from_cents(F.sum("fee_cents")).alias("total_fees"),
        from_cents(F.sum("net_cents")).alias("total_net_amount"),
        F.sum("frauds").cast("long").alias("fraud_count"),
        from_cents(half_up_quotient(F.sum("risk_cents"), F.sum("risk_rows"))).alias("avg_risk_score"),
    )
