"""Marts kept current from newly arrived transactions.

Each load cleanses and joins only its own transactions and stores them joined, by year. The marts
are then built anew only where the load can have changed them: for the months, years or customers that
it has transactions of, from the stored transactions of all loads. All other rows are taken
from the marts as they were. So counts, exact sums, extremes and distinct counts come out as if
every transaction were read again, and a group that late rows complete appears. A load's
transactions have a folder of their own, so that running it again replaces them by the same rows.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import utc_date
from starledger.functions.money import Measures
from starledger.plans import jobs, marts, silver
from starledger.plans import model as M
from starledger.plans.star import LOOKUPS, WEIGHT, WIDE_FACT_COLUMNS, Star
from starledger.sources.raw import read_raw
from starledger.sources.storage import Warehouse, path_exists, publish_marts, read_mart, read_table, run_concurrently, warehouse_for, write_mart

#: The dimensions that marts read. Accounts only repeat rows, which the row weight stands for.
ATTACHED = [name for name in LOOKUPS if name != "account"]
#: Columns of a mart's groups that tell which of them a load can change, where these aren't year and month.
SCOPES = {"customer_behavior": ["year"], "customer_lifetime_value": ["customer_id"]}
MONTH = ["year", "month_name"]


@dataclass(frozen=True)
class StoredRows:
    """Joined transactions as loads stored them, from which a mart is built like from a star."""

    fact: DataFrame

    def measured(self, attach: list[str], fact: DataFrame | None = None,
                 customers_by: str | None = None) -> tuple[DataFrame, Measures]:
        return self.fact if fact is None else fact, Measures(WEIGHT)


def _joined(star: Star, cleansed: DataFrame) -> DataFrame:
    """Cleansed transactions with what marts read of the dimensions, their net amounts and row weights."""
    rows, measures = star.measured(ATTACHED, cleansed)
    attributes = [name for dimension in ATTACHED for _, name in LOOKUPS[dimension].attributes]
    weight = F.lit(1) if measures.weight is None else F.col(measures.weight)
    return rows.select(*WIDE_FACT_COLUMNS, *attributes, "net_amount", weight.cast("long").alias(WEIGHT))


def _in_months(months: DataFrame) -> Column:
    """Whether a row is of one of these months or years, null being one too. They are few: the calendar bounds them."""
    same = [functools.reduce(operator.and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in row.asDict().items()]) for row in months.collect()]
    return functools.reduce(operator.or_, same, F.lit(False))


def _updated(mart: str, before: DataFrame, stored: DataFrame, new: DataFrame, broadcast_rows: int) -> DataFrame:
    """The mart ``before`` with the groups built anew that the ``new`` ones of the ``stored`` transactions can change."""
    scope = SCOPES.get(mart, MONTH)
    touched = new.select(*scope).distinct()
    if scope == ["customer_id"]:
        if touched.count() <= broadcast_rows:
            touched = F.broadcast(touched)
        kept, again = before.join(touched, scope, "left_anti"), stored.join(touched, scope, "left_semi")
    else:
        changed = _in_months(touched)
        kept, again = before.where(~changed), stored.where(changed)
    return kept.unionByName(marts.MARTS[mart](StoredRows(again)))


def add_load(spark: SparkSession, wh: Warehouse, star: Star, load_name: str, arrived: DataFrame) -> str:
    """Add one load of raw transactions to the marts; returns the name of the new set of marts.

    ``star`` gives the dimensions; its own fact isn't read. A load that was added before is replaced.
    That, and a load after one that failed, builds the marts from the stored transactions of all loads.
    """
    loads, rows = wh.state("loads"), wh.state("joined")
    known = {r["name"]: r["mart_set"] for r in read_table(spark, loads, fmt=wh.fmt).collect()} if path_exists(spark, loads) else {}

    def note(mart_set: str | None) -> None:
        """Keep which marts hold this load; none do while it is being added."""
        row = spark.range(0, 1, 1, 1).select(F.lit(load_name).alias("name"), F.lit(mart_set).cast("string").alias("mart_set"))
        write_mart(row, f"{loads}/load_name={load_name}", wh.fmt)

    note(None)
    part, cleansed = f"{rows}/load_name={load_name}", f"{wh.state('arrivals')}/load_name={load_name}"
    # Joins are planned much faster over written columns than over the cleansing rules.
    write_mart(silver.clean_transactions(arrived), cleansed, wh.fmt)
    joined = _joined(star, read_table(spark, cleansed, fmt=wh.fmt))
    joined.write.format(wh.fmt).mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").save(part)
    stored = read_table(spark, rows, joined, wh.fmt)
    if not known or load_name in known or None in known.values():
        built = {mart: build(StoredRows(stored)) for mart, build in marts.MARTS.items()}
    else:
        new, latest = read_table(spark, part, joined, wh.fmt), max(known.values())
        built = {mart: _updated(mart, read_mart(spark, wh, mart, mart_set=latest), stored, new, star.options.broadcast_rows) for mart in marts.MARTS}
    mart_set = publish_marts(spark, wh, built)
    note(mart_set)
    return mart_set


def loads_by_arrival(transactions: DataFrame, start: dt.date) -> dict[str, DataFrame]:
    """Raw transactions by load: 'history' holds those loaded before ``start`` or at an unknown time;
    then each UTC month with rows follows, named like 2025-07."""
    def midnight(day: dt.date) -> dt.datetime:
        return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)

    at = F.col("loaded_at")
    later = at >= F.lit(midnight(start))
    months = transactions.where(later).select(F.trunc(utc_date("loaded_at"), "month").alias("month")).distinct()
    loads = {"history": transactions.where(~later | at.isNull())}
    for month in sorted(row["month"] for row in months.collect()):
        following = (month + dt.timedelta(days=31)).replace(day=1)
        loads[f"{month:%Y-%m}"] = transactions.where(later & (at >= F.lit(midnight(month))) & (at < F.lit(midnight(following))))
    return loads


def incremental_mart_refresh(spark: SparkSession, raw_root: str, start: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Load the dimensions and all transactions up to ``start``, then month by month what arrived since.

    One row per load and mart, read back from the marts as that load left them: load_name, mart_name,
    row_count, transactions and amount_total.
    """
    wh = warehouse_for(spark, "increments")
    dimensions = [table for table in M.TABLE_ORDER if table != "fact"]
    run_concurrently({table: functools.partial(jobs.load_silver, spark, raw_root, wh, table) for table in dimensions if table != "branch"})
    jobs.load_silver(spark, raw_root, wh, "branch")
    jobs.publish_gold(spark, wh, tables=dimensions)
    transactions = read_raw(spark, raw_root, M.RAW_TABLES["fact"])
    star = jobs.star_from_gold(spark, wh, M.DEFAULT_PROCESS_DATE, fact=silver.clean_transactions(transactions))
    reports = []
    for load_name, arrived in loads_by_arrival(transactions, start).items():
        mart_set = add_load(spark, wh, star, load_name, arrived)
        reports.append(jobs.mart_report(spark, wh, mart_set).select(F.lit(load_name).alias("load_name"), "*"))
    return functools.reduce(DataFrame.unionByName, reports)
