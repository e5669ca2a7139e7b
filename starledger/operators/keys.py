"""Keyed operators: latest version per key, and sequential keys in a global order.

``latest_per_key`` is the core of an upsert: among all versions of a key it
keeps the one with the greatest ordering value. It is a ``max_by``
aggregate, so versions are reduced map-side before the shuffle and a key
with millions of versions costs no more shuffle than a key with one.

``sequence_key`` numbers rows 1..n in a global order without funnelling the
table through one task: rows are range-partitioned on the order, each
partition numbers its rows locally, and the (small) per-partition counts
become offsets added back with a broadcast join.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.sources.storage import shared_folder


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest (compared in sequence).

    Null keys form a group of their own, as in ``groupBy``. Output columns
    are those of ``df``, in the same order.
    """
    values = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("_latest")).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in values]
    ).select(*df.columns)


def sequence_key(df: DataFrame, order_by: Sequence[str], name: str = "sequence_id",
                 partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's position 1..n when rows are sorted by ``order_by`` ascending.

    Ties take consecutive numbers in an arbitrary order. The partitioned rows
    are written once and numbered from there, because range partitioning
    samples its input and may cut it differently when it runs again.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    path = f"{shared_folder(spark)}/starledger/sequence-{uuid.uuid4().hex[:12]}"
    df.repartitionByRange(n, *order_by).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ordered = spark.read.parquet(path)
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_by))
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_offset"
    )
