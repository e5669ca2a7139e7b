"""Lookup joins of a large fact onto dimension tables, safe under skew.

A lookup is a left outer equi-join: every fact row is kept, a key listed k
times in the lookup table yields k rows, and a null or unmatched key keeps
the row once with null attributes. Two physical strategies are used:

- **Broadcast**, only when the caller has proven the lookup table holds at
  most ``broadcast_rows`` rows (the star counts its dimensions' rows with
  one aggregate job; nothing is collected but the counts).
- **Salted shuffle** otherwise. Keys holding a large share of the fact's
  rows, and the null key, are found in one aggregate pass (``heavy_keys``).
  Each such key is spread over several salts, derived deterministically
  from a fact column (so a retried task recomputes the same salt), and its
  lookup rows are replicated once per salt. No task then receives all rows
  of a hot key; every other key is joined as usual.

``key_copies`` supports joins that only multiply rows: when a dimension's
attributes are not needed, the fact joins the (small) table of keys listed
more than once and carries a row weight instead of repeating rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from starledger.functions.rules import literal_map

SALT = "_salt"


@dataclass(frozen=True)
class JoinOptions:
    """How lookups are planned.

    broadcast_rows: largest lookup table (in rows, after projection) that is broadcast.
    literal_keys: most repeated dimension keys embedded as map literals (row weights).
    hot_share: a fact key holding at least this share of rows is salted.
    salt_column: fact column whose hash spreads a hot key's rows over salts.
    partitions: target join partitions; None reads ``spark.sql.shuffle.partitions``.
    """

    broadcast_rows: int = 1_000_000
    literal_keys: int = 10_000
    hot_share: float = 0.01
    salt_column: str = "transaction_id"
    partitions: int | None = None


def key_as_long(c: Column, dtype) -> Column:
    """A numeric or date key as a long, so keys of any such type share one map literal."""
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("long")
    return c.cast("long")


def heavy_keys(df: DataFrame, columns: Sequence[str], min_share: float) -> tuple[int, dict[str, dict]]:
    """Keys (null included, as None) holding at least ``min_share`` of the rows, per column.

    One pass: the key columns are stacked into (column, key) pairs and
    counted with a partial (map-side) aggregate. At most
    ``len(columns) / min_share`` rows come back to the driver. Returns the
    total row count and {column: {key: rows}}.
    """
    total = df.count()
    found: dict[str, dict] = {c: {} for c in columns}
    if total == 0 or not columns:
        return total, found
    threshold = max(1, math.ceil(min_share * total))
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), key_as_long(F.col(c), types[c]).alias("key")) for c in columns
    ])
    counts = (
        df.select(F.explode(pairs).alias("p"))
        .select("p.column", "p.key")
        .groupBy("column", "key")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= threshold)
    )
    for r in counts.collect():
        found[r["column"]][r["key"]] = r["rows"]
    return total, found


def salts_for(rows: int, total: int, partitions: int) -> int:
    """Salts that bring a key's rows down to about one partition's share."""
    return max(1, min(partitions, math.ceil(rows * partitions / max(total, 1))))


def left_lookup(
    fact: DataFrame,
    table: DataFrame,
    fact_key: str,
    table_key: str,
    *,
    broadcast: bool,
    salts: Mapping | None = None,
    salt_column: str = "transaction_id",
    keep_salt: bool = False,
) -> DataFrame:
    """Left outer join of ``fact`` with ``table`` on fact_key = table_key.

    ``table_key`` is dropped from the result; the table's other columns are
    added. ``salts`` maps hot keys (as longs, None for the null key) to their
    number of salts, for the shuffle strategy. With ``keep_salt``, a salted join leaves the salt in
    the column ``SALT``: rows alike in ``fact_key`` and ``salt_column`` are alike in it.
    """
    t = table.withColumnRenamed(table_key, "_lookup_key")
    if broadcast:
        joined = fact.join(F.broadcast(t), F.col(fact_key) == F.col("_lookup_key"), "left")
        return joined.drop("_lookup_key")
    if not salts:
        joined = fact.join(t, F.col(fact_key) == F.col("_lookup_key"), "left")
        return joined.drop("_lookup_key")

    fact_types = {f.name: f.dataType for f in fact.schema.fields}
    table_types = {f.name: f.dataType for f in t.schema.fields}
    keyed = {k: n for k, n in salts.items() if k is not None}
    null_salts = int(salts.get(None, 1))
    salt_map = literal_map({int(k): int(n) for k, n in keyed.items()}) if keyed else None

    def count_for(key: Column, dtype) -> Column:
        if salt_map is None:
            return F.lit(1)
        return F.coalesce(F.try_element_at(salt_map, key_as_long(key, dtype)), F.lit(1))

    fk = F.col(fact_key)
    fact_salts = F.when(fk.isNull(), F.lit(null_salts)).otherwise(count_for(fk, fact_types[fact_key]))
    salted_fact = fact.withColumn(SALT, F.pmod(F.xxhash64(F.col(salt_column)), fact_salts.cast("long")))
    table_salts = count_for(F.col("_lookup_key"), table_types["_lookup_key"])
    salted_table = t.withColumn("_lookup_salt", F.explode(F.sequence(F.lit(0).cast("long"), table_salts.cast("long") - 1)))
    joined = salted_fact.join(
        salted_table,
        (F.col(fact_key) == F.col("_lookup_key")) & (F.col(SALT) == F.col("_lookup_salt")),
        "left",
    )
    return joined.drop("_lookup_key", "_lookup_salt", *([] if keep_salt else [SALT]))


def key_copies(table: DataFrame, key: str) -> DataFrame:
    """Keys listed more than once, with how many times: (key, _copies)."""
    return (
        table.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
    )
