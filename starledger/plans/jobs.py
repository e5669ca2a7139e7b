"""Jobs that write: silver loads, gold publishing, mart refreshes, reruns and upserts.

A load date (``process_date``) is the unit of work. Every store is
partitioned by it, and overwrites replace only that date, so rerunning a
date is idempotent and earlier dates survive. Written tables are read back
for the next layer, which also cuts lineage: a lost executor costs a
re-read of the written layer, not a recomputation from raw extracts.

Audit records are kept per (process_date, table_name, layer) and archives
per (table, process_date); both are replaced on a rerun of the same date
and accumulate across dates.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import utc_date
from starledger.operators.joins import JoinOptions
from starledger.operators.keys import latest_per_key
from starledger.operators.quality import audit_trail
from starledger.plans import gold, marts, silver
from starledger.plans import model as M
from starledger.plans.star import Star
from starledger.sources.raw import RAW_SCHEMAS, read_raw, read_raw_with_arrival
from starledger.sources.storage import (
    Warehouse,
    clear_silver_date,
    path_exists,
    publish_marts,
    read_gold,
    read_mart,
    read_silver,
    read_table,
    run_concurrently,
    write_gold,
    write_silver,
)

AUDIT_PARTITIONS = ["process_date", "table_name", "layer"]


def write_audits(records: DataFrame, wh: Warehouse, process_date: dt.date) -> None:
    """Store audit records of one load date, replacing that date's records of the same tables and layers."""
    (
        records.withColumn("process_date", F.lit(process_date).cast("date"))
        .write.format(wh.fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*AUDIT_PARTITIONS)
        .save(wh.audit())
    )


def read_audits(spark: SparkSession, wh: Warehouse, process_date: dt.date | None = None) -> DataFrame:
    """The audit trail; with ``process_date``, only that load date."""
    df = read_table(spark, wh.audit(), fmt=wh.fmt)
    if process_date is not None:
        df = df.where(F.col("process_date") == F.lit(process_date))
    return df.select("audit_id", "table_name", "layer", "row_count", "col_count", "null_count", "process_date")


def archive_null_columns(raw: DataFrame, null_counts: list[int], wh: Warehouse, table: str,
                         process_date: dt.date) -> list[str]:
    """Write all rows of the raw columns holding a null, for one load date; returns those columns.

    Nothing is written when no column holds a null.
    """
    columns = [c for c, n in zip(raw.columns, null_counts) if n > 0]
    if columns:
        path = f"{wh.archive(table)}/process_date={process_date.isoformat()}"
        raw.select(*columns).write.format(wh.fmt).mode("overwrite").save(path)
    return columns


def profile_counts(raw: DataFrame) -> tuple[int, list[int]]:
    """Row count and per-column null counts in one pass; one small row reaches the driver."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(raw.columns)
    ]
    row = raw.agg(*aggs).first()
    return row["_rows"], [row[f"_n{i}"] for i in range(len(raw.columns))]


def _audit_rows(spark: SparkSession, table: str, layer: str, rows: int, counts: list[int]) -> DataFrame:
    text = "[" + ", ".join(str(n) for n in counts) + "]"
    return spark.createDataFrame(
        [(1, table, layer, rows, len(counts), text)],
        "audit_id long, table_name string, layer string, row_count long, col_count long, null_count string",
    )


def load_silver(
    spark: SparkSession,
    raw_root: str,
    wh: Warehouse,
    table: str,
    process_date: dt.date = M.DEFAULT_PROCESS_DATE,
    mode: str = "overwrite",
    loaded_at: dt.datetime | None = None,
    options: JoinOptions = JoinOptions(),
    raw_format: str = "parquet",
) -> DataFrame:
    """Cleanse one raw extract into its silver table for a load date and return what was written.

    Steps: cleanse, stamp lineage and write partitioned by load date
    (``overwrite`` replaces that date only, ``append`` adds to it); the raw
    table's audit counts are observed while that write scans it, so the
    load reads the extract once. Then store the raw audit record, archive
    the raw columns holding nulls (account, employee, product and time) and
    read the date back.
    Branches take manager names from that date's silver employees, so the
    employee load must run first.
    """
    raw = read_raw(spark, raw_root, M.RAW_TABLES[table], raw_format)
    observation = Observation(f"raw_audit_{table}_{uuid.uuid4().hex}")
    observed = raw.observe(
        observation,
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(raw.columns)],
    )
    if table == "branch":
        cleaned = silver.clean_branches(observed, silver_table(spark, wh, "employee", process_date))
    else:
        cleaned = CLEANERS[table](observed)
    stamped = silver.stamp(cleaned, table, process_date, loaded_at)
    write_silver(stamped, wh.silver(table), mode, wh.silver_format, wh.single_files)
    metrics = observation.get
    if mode == "overwrite" and not metrics["_rows"]:
        clear_silver_date(stamped, wh.silver(table), process_date, wh.silver_format)
    counts = [metrics[f"_n{i}"] for i in range(len(raw.columns))]
    write_audits(_audit_rows(spark, table, "bronze", metrics["_rows"], counts), wh, process_date)
    if table in M.ARCHIVED_TABLES:
        archive_null_columns(raw, counts, wh, table, process_date)
    return read_silver(spark, wh.silver(table), process_date, like=stamped, fmt=wh.silver_format)


def silver_table(spark: SparkSession, wh: Warehouse, table: str, process_date: dt.date) -> DataFrame:
    """One load date of a written silver table, typed as its load left it whatever the format."""
    if wh.silver_format == "parquet":
        return read_silver(spark, wh.silver(table), process_date)

    def cleansed(name: str) -> DataFrame:
        empty = spark.createDataFrame([], RAW_SCHEMAS[M.RAW_TABLES[name]])
        return silver.clean_branches(empty, cleansed("employee")) if name == "branch" else CLEANERS[name](empty)

    like = silver.stamp(cleansed(table), table, process_date)
    return read_silver(spark, wh.silver(table), process_date, like, wh.silver_format)


CLEANERS = {
    "customer": silver.clean_customers,
    "account": silver.clean_accounts,
    "employee": silver.clean_employees,
    "product": silver.clean_products,
    "channel": silver.clean_channels,
    "time": silver.clean_calendar,
    "fact": silver.clean_transactions,
}
# Employees before branches; the rest in any order.
LOAD_ORDER = ["customer", "account", "employee", "branch", "product", "channel", "time", "fact"]


def load_all_silver(spark: SparkSession, raw_root: str, wh: Warehouse,
                    process_date: dt.date = M.DEFAULT_PROCESS_DATE, **kwargs) -> dict[str, DataFrame]:
    """All eight silver loads for one date. Branches need that date's silver employees, so they
    run after the other seven, which run concurrently."""
    first = [t for t in LOAD_ORDER if t != "branch"]
    loaded = run_concurrently(
        {t: (lambda t=t: load_silver(spark, raw_root, wh, t, process_date, **kwargs)) for t in first})
    loaded["branch"] = load_silver(spark, raw_root, wh, "branch", process_date, **kwargs)
    return {t: loaded[t] for t in LOAD_ORDER}


def gold_tables(silver_tables: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """The gold star tables of the given silver tables: four derived dimensions, the others copied as they are."""
    derived = {
        "customer": lambda df: gold.gold_customers(df, as_of),
        "account": lambda df: gold.gold_accounts(df, as_of),
        "branch": gold.gold_branches,
        "employee": gold.gold_employees,
    }
    return {t: derived[t](df) if t in derived else df for t, df in silver_tables.items()}


def publish_gold(
    spark: SparkSession,
    wh: Warehouse,
    process_date: dt.date = M.DEFAULT_PROCESS_DATE,
    as_of: dt.date = M.DEFAULT_PROCESS_DATE,
    tables: Sequence[str] = M.TABLE_ORDER,
) -> DataFrame:
    """Publish the gold tables of a load date (all eight, or ``tables``) from its silver tables, with
    silver and gold audits; returns (table_name, row_count) read back from each written table."""
    silver_tables = {t: silver_table(spark, wh, t, process_date) for t in tables}
    golds = gold_tables(silver_tables, as_of)
    run_concurrently({t: (lambda t=t: write_gold(golds[t], wh.gold(t), wh.fmt, process_date, wh.single_files)) for t in tables})
    written = {t: read_gold(spark, wh.gold(t), process_date, like=golds[t], fmt=wh.fmt) for t in tables}
    audits = {(t, "silver"): silver_tables[t] for t in tables}
    audits.update({(t, "gold"): written[t] for t in tables})
    write_audits(audit_trail(audits), wh, process_date)
    counts = [df.agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for t, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def star_from_gold(spark: SparkSession, wh: Warehouse, process_date: dt.date,
                   options: JoinOptions = JoinOptions(), fact: DataFrame | None = None) -> Star:
    """The star of one load date, read from the written gold tables; ``fact`` replaces the written one."""
    g = {t: read_gold(spark, wh.gold(t), process_date, fmt=wh.fmt) for t in M.TABLE_ORDER if t != "fact" or fact is None}
    return Star(
        fact=g["fact"] if fact is None else fact, customer=g["customer"], account=g["account"], branch=g["branch"],
        product=g["product"], channel=g["channel"], employee=g["employee"], calendar=g["time"],
        options=options,
    )


def refresh_marts(spark: SparkSession, wh: Warehouse, process_date: dt.date = M.DEFAULT_PROCESS_DATE,
                  options: JoinOptions = JoinOptions(), builders: Mapping[str, Callable[[Star], DataFrame]] = marts.MARTS) -> None:
    """Build the marts from the written gold star of a load date and replace the previous ones as one set."""
    star = star_from_gold(spark, wh, process_date, options)
    star.lookup_profile()
    publish_marts(spark, wh, {name: build(star) for name, build in builders.items()})


def mart_report(spark: SparkSession, wh: Warehouse, mart_set: str | None = None) -> DataFrame:
    """One row per written mart, read back: mart_name, row_count, transactions and amount_total.

    The latest marts are read, or those of ``mart_set``.
    """
    parts = [marts.mart_totals(name, read_mart(spark, wh, name, mart_set=mart_set)) for name in marts.MARTS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def refresh_all(
    spark: SparkSession,
    raw_root: str,
    wh: Warehouse,
    process_date: dt.date = M.DEFAULT_PROCESS_DATE,
    as_of: dt.date = M.DEFAULT_PROCESS_DATE,
    options: JoinOptions = JoinOptions(),
    raw_format: str = "parquet",
) -> DataFrame:
    """The whole job for one load date: eight silver loads, the gold star, then the nine
    marts from gold. Returns the report of the written marts."""
    load_all_silver(spark, raw_root, wh, process_date, options=options, raw_format=raw_format)
    publish_gold(spark, wh, process_date, as_of)
    refresh_marts(spark, wh, process_date, options)
    return mart_report(spark, wh)


def merge_batches(
    spark: SparkSession,
    batches: DataFrame,
    path: str,
    key: str,
    batch: str,
    order: list[str],
    partition_by: str,
    max_batches: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Upsert ``batches`` into a table keyed by ``key``, batch by batch in ascending ``batch`` order.

    A key's row from a later batch replaces the earlier one (``order``
    breaks ties inside a batch). The table keeps the batch of every row, and
    a run compares against it: rows count as new if their key is missing, if
    the stored row is of an earlier batch, or if it is of the same batch and
    differs. So rows that arrive late for a merged batch and corrections of
    it are taken, an older batch loaded last replaces nothing newer,
    rerunning a merged batch changes nothing, and a run after a stop resumes
    at the first unmerged batch. ``max_batches`` limits a run to the next few
    batches with new rows; merging several in one job gives the same rows as
    merging them one at a time.

    The table (``<path>/data``) is partitioned by ``partition_by``, a column whose value never
    changes for a key. So a run reads only the partitions that its batches name, and
    rewrites only those with new rows, by dynamic partition overwrite: a run that fails before
    it commits leaves the previous files in place. Returns the whole current table.
    """
    data = f"{path}/data"
    columns = [c for c in batches.columns if c != batch]
    values = F.xxhash64(*[c for c in columns if c not in order])

    def parts_of(rows: DataFrame) -> list:
        """Distinct partition values, as many at most as the table has partitions."""
        return [r[0] for r in rows.select(partition_by).distinct().collect()]

    def within(rows: DataFrame, parts: list) -> DataFrame:
        part = F.col(partition_by)
        return rows.where(part.isin([v for v in parts if v is not None]) | (part.isNull() if None in parts else F.lit(False)))

    table = spark.read.format(fmt).load(data) if path_exists(spark, data) else None
    stored = None if table is None else within(table, parts_of(batches))
    new = latest_per_key(batches.withColumnRenamed(batch, "_batch"), [key, "_batch"], order)
    if stored is not None:
        known = stored.select(F.col(key).alias("_key"), F.col("_batch").alias("_known"), values.alias("_values"))
        changed = F.col("_known").isNull() | (F.col("_batch") > F.col("_known")) | ((F.col("_batch") == F.col("_known")) & (values != F.col("_values")))
        new = new.join(known, F.col(key).eqNullSafe(F.col("_key")), "left").where(changed).select(*columns, "_batch")
    if max_batches is not None:
        chosen = [r[0] for r in new.select("_batch").distinct().orderBy("_batch").limit(max_batches).collect()]
        new = new.where(F.col("_batch").isin(chosen)) if chosen else new.limit(0)
    touched = parts_of(new)
    if not touched:
        return batches.select(*columns).limit(0) if table is None else table.select(*columns)
    rows = new.withColumn("_new", F.lit(1))
    if stored is not None:
        rows = within(stored, touched).select(*columns, "_batch", F.lit(0).alias("_new")).unionByName(rows)
    merged = latest_per_key(rows, [key], ["_batch", "_new"]).drop("_new")
    # Rows of a partition are brought together, and large partitions split, so that few files are written.
    (
        merged.hint("rebalance", partition_by).write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .save(data)
    )
    return spark.read.format(fmt).load(data).select(*columns)


def upsert_transactions(spark: SparkSession, raw_root: str, wh: Warehouse,
                        max_batches: int | None = None) -> DataFrame:
    """Merge raw transactions into a silver table keyed by transaction_id, one arrival day
    (UTC day of loaded_at) at a time, with silver cleansing.

    Rows sharing a transaction id are copies, so the later batch's row
    replacing the earlier one never changes values; it keeps one row per id.
    The table is partitioned by transaction month (fixed for an id), so a
    day's batch rewrites the recent months it touches, not the history.
    """
    raw = read_raw(spark, raw_root, M.RAW_TABLES["fact"])
    columns = ["transaction_id", "customer_id", "account_id", "transaction_date", "transaction_amount",
               "fee_amount", "risk_score", "fraud_flag", "loaded_at"]
    batches = silver.clean_transactions(raw).select(
        *columns,
        F.trunc("transaction_date", "month").alias("transaction_month"),
        utc_date("loaded_at").alias("arrival_day"),
    )
    merged = merge_batches(spark, batches, wh.state("transactions_by_id"), "transaction_id",
                           "arrival_day", ["loaded_at"], "transaction_month", max_batches, wh.fmt)
    return merged.select(*columns)


def merge_customer_versions(spark: SparkSession, raw_root: str, wh: Warehouse,
                            process_date: dt.date = M.DEFAULT_PROCESS_DATE, buckets: int = 64) -> DataFrame:
    """Upsert a customer load into one current row per customer id.

    The extract lists some customers again with newer values; a later
    version (by position in the extract) replaces an earlier one, both
    within a load and against the current table from earlier loads.
    The table has a fixed number of hash ``buckets``, chosen with its first load; a load rewrites those it touches.
    Returns the current table: silver customer columns, one row per id.
    """
    raw = read_raw_with_arrival(spark, raw_root, M.RAW_TABLES["customer"])
    arrival = ["_arrival_file", "_arrival_row"]
    versions = silver.stamp(silver.clean_customers(raw, keep=arrival), "customer", process_date)
    versions = versions.withColumns({
        "customer_bucket": F.pmod(F.xxhash64("customer_id"), F.lit(buckets)),
        "load_date": F.lit(process_date).cast("date"),
    })
    current = merge_batches(spark, versions, wh.state("customers_current"), "customer_id",
                            "load_date", arrival, "customer_bucket", fmt=wh.fmt)
    return current.drop(*arrival, "customer_bucket")
