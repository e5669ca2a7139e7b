"""The star: silver fact, gold and silver dimensions, and the joins between them.

``Star.joined`` is the common input of every mart. It attaches the
attributes of the dimensions a mart groups by, and for every other
dimension it only accounts for the rows a left join would add: a key
listed k times multiplies its fact rows by k, which is carried as an
integer ``_weight`` column instead of materialised rows. Marts aggregate
with ``starledger.functions.money.Measures``, which honours the weight, so
results equal aggregating the fully joined wide fact while the fact is
neither widened nor shuffled for lookups it does not need.

Each lookup is planned per call (see ``starledger.operators.joins``):
tables proven small are broadcast; large ones are shuffle-joined with hot
keys and null keys salted. The proof is one aggregate job per star giving
every dimension's rows and repeated keys. When the repeated keys are few
(``JoinOptions.literal_keys``), they are collected once and the weights
become map literals, so those dimensions need no join at all. The hot-key
search, only needed for large lookups, is one aggregate pass over the
fact's key columns.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import money as MN
from starledger.functions import rules as R
from starledger.functions.rules import literal_map
from starledger.operators.joins import (
    JoinOptions,
    heavy_keys,
    key_as_long,
    key_copies,
    left_lookup,
    salts_for,
)
from starledger.plans import gold, silver
from starledger.plans import model as M
from starledger.sources.raw import read_raw


@dataclass(frozen=True)
class Lookup:
    """How the fact reaches one dimension: fact key, dimension key, and attributes (source → output name)."""

    fact_key: str
    dim_key: str
    attributes: tuple[tuple[str, str], ...]


LOOKUPS: dict[str, Lookup] = {
    "customer": Lookup("customer_id", "customer_id", (
        ("full_name", "full_name"), ("age_group", "age_group"),
        ("income_segment", "income_segment"), ("state", "state"))),
    "account": Lookup("account_id", "account_id", (
        ("account_type", "account_type"), ("account_status", "account_status"))),
    "branch": Lookup("branch_id", "branch_id", (
        ("branch_name", "branch_name"), ("region", "region"), ("zone", "zone"), ("city", "city"))),
    "product": Lookup("product_id", "product_id", (
        ("product_name", "product_name"), ("product_category", "product_category"),
        ("product_subcategory", "product_subcategory"))),
    "channel": Lookup("channel_id", "channel_id", (
        ("channel_name", "channel_name"), ("channel_type", "channel_type"),
        ("channel_category", "channel_category"))),
    "employee": Lookup("employee_id", "employee_id", (
        ("full_name", "employee_name"), ("department", "department"))),
    "calendar": Lookup("transaction_date", "full_date", (
        ("time_id", "time_id"), ("full_date", "full_date"), ("day_name", "day_name"),
        ("month_name", "month_name"), ("quarter", "quarter"), ("year", "year"),
        ("fiscal_year", "fiscal_year"), ("is_weekend", "is_weekend"), ("is_holiday", "is_holiday"),
        ("business_day", "business_day"), ("holiday_name", "holiday_name"))),
}
DIMENSIONS = list(LOOKUPS)

WIDE_FACT_COLUMNS = [
    "transaction_id", "customer_id", "account_id", "branch_id", "product_id", "channel_id",
    "employee_id", "transaction_date", "transaction_amount", "fee_amount", "risk_score", "fraud_flag",
]
WEIGHT = "_weight"


_STARS: dict[tuple, "Star"] = {}


def _input_signature(raw_root: str) -> tuple | None:
    """(name, size, mtime) of every raw extract under a local ``raw_root``; None otherwise."""
    local = raw_root[len("file:"):] if raw_root.startswith("file:") else raw_root
    if "://" in local or not os.path.isdir(local):
        return None
    entries = []
    for name in sorted(M.RAW_TABLES.values()):
        path = os.path.join(local, f"{name}.parquet")
        if not os.path.exists(path):
            return None
        files = [path] if os.path.isfile(path) else sorted(
            os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs)
        for f in files:
            st = os.stat(f)
            entries.append((f, st.st_size, st.st_mtime_ns))
    return tuple(entries)


@dataclass
class SilverTables:
    """The eight silver tables (lineage stamps included)."""

    customer: DataFrame
    account: DataFrame
    employee: DataFrame
    branch: DataFrame
    product: DataFrame
    channel: DataFrame
    time: DataFrame
    fact: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @classmethod
    def from_raw(
        cls,
        spark: SparkSession,
        raw_root: str,
        process_date: dt.date = M.DEFAULT_PROCESS_DATE,
        loaded_at: dt.datetime | None = None,
        options: JoinOptions = JoinOptions(),
        fmt: str = "parquet",
    ) -> "SilverTables":
        """Cleanse every raw extract under ``raw_root`` (lazily; nothing is written)."""
        raw = {t: read_raw(spark, raw_root, M.RAW_TABLES[t], fmt) for t in M.TABLE_ORDER}
        employees = silver.clean_employees(raw["employee"])
        cleaned = {
            "customer": silver.clean_customers(raw["customer"]),
            "account": silver.clean_accounts(raw["account"]),
            "employee": employees,
            "branch": silver.clean_branches(raw["branch"], employees),
            "product": silver.clean_products(raw["product"]),
            "channel": silver.clean_channels(raw["channel"]),
            "time": silver.clean_calendar(raw["time"]),
            "fact": silver.clean_transactions(raw["fact"]),
        }
        return cls(**{t: silver.stamp(df, t, process_date, loaded_at) for t, df in cleaned.items()})


@dataclass
class Star:
    """Fact and dimensions of the star, as the marts consume them."""

    fact: DataFrame
    customer: DataFrame
    account: DataFrame
    branch: DataFrame
    product: DataFrame
    channel: DataFrame
    employee: DataFrame
    calendar: DataFrame
    options: JoinOptions = field(default_factory=JoinOptions)

    @classmethod
    def from_silver(cls, tables: SilverTables, as_of: dt.date = M.DEFAULT_PROCESS_DATE,
                    options: JoinOptions = JoinOptions()) -> "Star":
        """Gold customer, account, branch and employee; silver product, channel and calendar."""
        return cls(
            fact=tables.fact,
            customer=gold.gold_customers(tables.customer, as_of),
            account=gold.gold_accounts(tables.account, as_of),
            branch=gold.gold_branches(tables.branch),
            product=tables.product,
            channel=tables.channel,
            employee=gold.gold_employees(tables.employee),
            calendar=tables.time,
            options=options,
        )

    @classmethod
    def from_raw(
        cls,
        spark: SparkSession,
        raw_root: str,
        process_date: dt.date = M.DEFAULT_PROCESS_DATE,
        as_of: dt.date = M.DEFAULT_PROCESS_DATE,
        options: JoinOptions = JoinOptions(),
        loaded_at: dt.datetime | None = None,
    ) -> "Star":
        """The star of the raw extracts under ``raw_root``, cleansed lazily.

        Building the plans and proving the lookup sizes cost a few seconds
        of driver time; the result is reused within a session while the
        extract files are unchanged (checked by size and modification time,
        for local files; other file systems always build afresh).
        """
        signature = _input_signature(raw_root)
        key = (spark.sparkContext.applicationId, id(spark), raw_root, process_date, as_of, options,
               loaded_at, signature)
        if signature is not None and key in _STARS:
            return _STARS[key]
        tables = SilverTables.from_raw(spark, raw_root, process_date, loaded_at, options)
        star = cls.from_silver(tables, as_of, options)
        if signature is not None:
            if len(_STARS) >= 8:
                _STARS.pop(next(iter(_STARS)))
            _STARS[key] = star
        return star

    def dimension(self, name: str) -> DataFrame:
        return getattr(self, name)

    def _partitions(self) -> int:
        if self.options.partitions:
            return self.options.partitions
        return int(self.fact.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))

    def _key_columns(self) -> DataFrame:
        """(dim, key) for every dimension row, keys as longs."""
        parts = []
        for name in DIMENSIONS:
            spec = LOOKUPS[name]
            dim = self.dimension(name)
            dtype = {f.name: f.dataType for f in dim.schema.fields}[spec.dim_key]
            parts.append(dim.select(F.lit(name).alias("dim"), key_as_long(F.col(spec.dim_key), dtype).alias("key")))
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        return union

    def _profile_dimensions(self) -> None:
        """One job over the dimensions' keys: rows and repeated keys per dimension (the size
        proof for broadcasts), plus up to ``literal_keys + 1`` of the repeated keys themselves.

        At most ``len(DIMENSIONS) + literal_keys + 1`` rows reach the driver.
        The repeated keys are kept, for use as map literals, only when the
        counts prove that the list is complete.
        """
        per_key = self._key_columns().groupBy("dim", "key").agg(F.count(F.lit(1)).alias("n"))
        repeated = (F.col("n") > 1) & F.col("key").isNotNull()
        totals = per_key.groupBy("dim").agg(
            F.lit(None).cast("long").alias("key"),
            F.sum("n").cast("long").alias("rows"),
            F.count_if(repeated).cast("long").alias("copies"),
        )
        keys = per_key.where(repeated).limit(self.options.literal_keys + 1).select(
            "dim", "key", F.lit(None).cast("long").alias("rows"), F.col("n").cast("long").alias("copies"))
        profile: dict[str, tuple[int, int]] = {n: (0, 0) for n in DIMENSIONS}
        found: dict[str, dict[int, int]] = {n: {} for n in DIMENSIONS}
        for r in totals.unionByName(keys).collect():
            if r["rows"] is not None:
                profile[r["dim"]] = (r["rows"], r["copies"])
            else:
                found[r["dim"]][r["key"]] = r["copies"]
        self._profile = profile
        complete = sum(c for _, c in profile.values()) <= self.options.literal_keys
        self._repeated = found if complete else None

    def lookup_profile(self) -> dict[str, tuple[int, int]]:
        """(rows, keys listed more than once) of every dimension, proven once per star."""
        if getattr(self, "_profile", None) is None:
            self._profile_dimensions()
        return self._profile

    def repeated_keys(self) -> dict[str, dict[int, int]] | None:
        """Keys listed more than once and their copies, per dimension, or None when there are
        more than ``options.literal_keys`` of them (weights are then joined instead)."""
        if getattr(self, "_profile", None) is None:
            self._profile_dimensions()
        return self._repeated

    def _attributes(self, name: str) -> DataFrame:
        spec = LOOKUPS[name]
        return self.dimension(name).select(
            F.col(spec.dim_key).alias("_key"),
            *[F.col(src).alias(dst) for src, dst in spec.attributes],
        )

    def _copies(self, name: str) -> DataFrame:
        spec = LOOKUPS[name]
        keys = self.dimension(name).select(F.col(spec.dim_key).alias("_key"))
        return key_copies(keys, "_key").withColumnRenamed("_copies", f"_copies_{name}")

    def joined(self, attach: Iterable[str], fact: DataFrame | None = None,
               customers_by: str | None = None) -> tuple[DataFrame, str | None]:
        """The fact with the attributes of the ``attach`` dimensions, and the name of the
        row-weight column accounting for the others (None when no row needs a weight).

        ``fact`` replaces the star's fact, for instance with a filtered one.
        ``customers_by`` names a fact column by whose values a hot customer's rows are spread over
        tasks if customers are joined by a shuffle; the column ``SALT`` then tells where they went.
        """
        attach = set(attach)
        unknown = attach - set(DIMENSIONS)
        if unknown:
            raise ValueError(f"unknown dimensions: {sorted(unknown)}")
        out = self.fact if fact is None else fact
        fact_types = {f.name: f.dataType for f in out.schema.fields}
        limit = self.options.broadcast_rows
        profile = self.lookup_profile()
        literal = self.repeated_keys() if any(
            n not in attach and profile[n][1] > 0 for n in DIMENSIONS) else None
        weights: list = []
        joins: list[tuple[str, DataFrame, int]] = []
        for name in DIMENSIONS:
            rows, repeated = profile[name]
            fact_key = LOOKUPS[name].fact_key
            if name in attach:
                joins.append((name, self._attributes(name), rows))
            elif repeated == 0:
                continue
            elif literal is not None:
                copies = literal_map(literal[name])
                key = key_as_long(F.col(fact_key), fact_types[fact_key])
                weights.append(F.coalesce(F.try_element_at(copies, key), F.lit(1)))
            else:
                joins.append((name, self._copies(name), repeated))
                weights.append(F.coalesce(F.col(f"_copies_{name}"), F.lit(1)))
        large = [n for n, _, size in joins if size > limit]
        salts: dict[str, dict] = {}
        if large and not out.isStreaming:
            total, hot = heavy_keys(out, [LOOKUPS[n].fact_key for n in large], self.options.hot_share)
            parts = self._partitions()
            for n in large:
                counts = hot[LOOKUPS[n].fact_key]
                salts[n] = {k: salts_for(rows, total, parts) for k, rows in counts.items()}
        for name, table, size in joins:
            spread = customers_by if name == "customer" else None
            out = left_lookup(
                out, table, LOOKUPS[name].fact_key, "_key",
                broadcast=size <= limit,
                salts=salts.get(name),
                salt_column=spread or self.options.salt_column,
                keep_salt=spread is not None,
            )
        if not weights:
            return out, None
        weight = weights[0]
        for w in weights[1:]:
            weight = weight * w
        copies = [f"_copies_{n}" for n, _, _ in joins if n not in attach]
        return out.withColumn(WEIGHT, weight.cast("long")).drop(*copies), WEIGHT

    def measured(self, attach: Iterable[str], fact: DataFrame | None = None,
                 customers_by: str | None = None) -> tuple[DataFrame, MN.Measures]:
        """The joined fact with net amounts, and the measures that honour its row weights."""
        rows, weight = self.joined(attach, fact, customers_by)
        return rows.withColumn("net_amount", MN.difference("transaction_amount", "fee_amount")), MN.Measures(weight)


def add_measures(df: DataFrame) -> DataFrame:
    """Derived fact measures: net_amount, is_high_value, is_risky, transaction_hour and
    transaction_day_of_week (the last needs the calendar's full_date)."""
    return df.withColumns({
        "net_amount": MN.difference("transaction_amount", "fee_amount"),
        "is_high_value": R.flag(F.col("transaction_amount") >= M.HIGH_VALUE_AMOUNT),
        "is_risky": R.flag(F.col("risk_score") >= M.RISKY_SCORE),
        "transaction_hour": F.hour("process_timestamp"),
        "transaction_day_of_week": F.dayofweek("full_date"),
    })


def wide_transactions(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """The silver fact joined to all six dimensions and the calendar, with derived measures.

    Every fact row is kept; a key listed k times gives k rows.
    """
    joined, _ = star.joined(DIMENSIONS, fact)
    attrs = [dst for n in DIMENSIONS for _, dst in LOOKUPS[n].attributes]
    derived = ["net_amount", "is_high_value", "is_risky", "transaction_hour", "transaction_day_of_week"]
    return add_measures(joined).select(*WIDE_FACT_COLUMNS, *attrs, *derived)


# --- Cross-check SQL (DuckDB): the wide fact with real (row-repeating) joins -------------

STAR_VIEWS_SQL = f"""
fact AS ({silver.SILVER_TRANSACTIONS_SQL}),
customer AS ({gold.GOLD_CUSTOMERS_SQL}),
account AS ({gold.GOLD_ACCOUNTS_SQL}),
branch AS ({gold.GOLD_BRANCHES_SQL}),
product AS ({silver.SILVER_PRODUCTS_SQL}),
channel AS ({silver.SILVER_CHANNELS_SQL}),
employee AS ({gold.GOLD_EMPLOYEES_SQL}),
calendar AS ({silver.SILVER_CALENDAR_SQL}),
wide AS (
  SELECT f.transaction_id, f.customer_id, f.account_id, f.branch_id, f.product_id, f.channel_id,
         f.employee_id, f.transaction_date, f.transaction_amount, f.fee_amount, f.risk_score, f.fraud_flag,
         c.full_name, c.age_group, c.income_segment, c.state,
         a.account_type, a.account_status,
         b.branch_name, b.region, b.zone, b.city,
         p.product_name, p.product_category, p.product_subcategory,
         ch.channel_name, ch.channel_type, ch.channel_category,
         e.full_name AS employee_name, e.department,
         t.time_id, t.full_date, t.day_name, t.month_name, t.quarter, t.year, t.fiscal_year,
         t.is_weekend, t.is_holiday, t.business_day, t.holiday_name,
         CASE WHEN f.transaction_amount IS NOT NULL
              THEN (CAST(round(f.transaction_amount * 100) AS BIGINT) - CAST(round(f.fee_amount * 100) AS BIGINT)) / 100.0
         END AS net_amount,
         CASE WHEN f.transaction_amount >= {M.HIGH_VALUE_AMOUNT} THEN 'Y' ELSE 'N' END AS is_high_value,
         CASE WHEN f.risk_score >= {M.RISKY_SCORE} THEN 'Y' ELSE 'N' END AS is_risky,
         CAST(dayofweek(t.full_date) + 1 AS INTEGER) AS transaction_day_of_week
  FROM fact f
  LEFT JOIN customer c ON f.customer_id = c.customer_id
  LEFT JOIN account a ON f.account_id = a.account_id
  LEFT JOIN branch b ON f.branch_id = b.branch_id
  LEFT JOIN product p ON f.product_id = p.product_id
  LEFT JOIN channel ch ON f.channel_id = ch.channel_id
  LEFT JOIN employee e ON f.employee_id = e.employee_id
  LEFT JOIN calendar t ON f.transaction_date = t.full_date
)"""

WIDE_TRANSACTIONS_SQL = f"WITH {STAR_VIEWS_SQL}\nSELECT * FROM wide"
