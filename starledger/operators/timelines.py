"""Operators over events in time: the version in force at each event, and totals of a trailing period.

Both cut time into slices and hand every slice what it needs from before its start, so that a key with
a large share of all events is spread over many tasks. Each slice is sorted and read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 3600


def _slice_of(micros: Column, seconds: int) -> Column:
    """Start of the slice that a time lies in."""
    return micros - F.pmod(micros, F.lit(seconds * 1_000_000))


def as_of_join(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str, attributes: Sequence[str],
               slice_days: int = 90) -> DataFrame:
    """Events with the ``attributes`` of the latest version of their key at or before their time.

    Each event stays one row; its attributes are null if its key is null or has no version by then.
    Of versions equal in time, that with the greatest attributes counts. The last version of each
    slice is carried to the slices after it: one row for each key and slice that holds anything.
    """
    version = F.struct(*attributes)
    empty_event, empty_version = (F.lit(None).cast(kind) for kind in (events.schema, versions.select(version.alias("v")).schema["v"].dataType))
    known = events.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.unix_micros(event_time).alias("at"), F.lit(2).alias("turn"), F.struct(*events.columns).alias("event"), empty_version.alias("version"))
    changes = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.unix_micros(version_time).alias("at"), F.lit(1).alias("turn"), empty_event.alias("event"), version.alias("version"))
    rows = known.union(changes).withColumn("slice", _slice_of(F.col("at"), slice_days * DAY))
    newest = F.max(F.when(F.col("turn") == 1, F.struct("at", "version")))["version"]
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("key", "slice").agg(newest.alias("newest")).withColumn("version", F.last("newest", True).over(before)).where(F.col("version").isNotNull())
    carried = carried.select("key", F.lit(None).cast("long").alias("at"), F.lit(0).alias("turn"), empty_event.alias("event"), "version", "slice")
    so_far = Window.partitionBy("key", "slice").orderBy("at", "turn", "version").rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.union(carried).withColumn("version", F.last("version", True).over(so_far)).where(F.col("turn") == 2)
    unknown = events.where(F.col(key).isNull()).select("*", *(F.lit(None).cast(versions.schema[a].dataType).alias(a) for a in attributes))
    return joined.select("event.*", *(F.col("version")[a].alias(a) for a in attributes)).union(unknown)


def trailing_totals(events: DataFrame, key: str, time: str, amount: str, seconds: int, periods_in_slice: int = 7) -> DataFrame:
    """Events with the totals of their key over the ``seconds`` up to and including their time.

    Adds ``window_start`` (time of the earliest event within), ``window_rows`` and ``window_total``, the
    exact sum of the integer column ``amount``. Events at the same time are within each other's
    period, one exactly ``seconds`` earlier is not. Every event enters the running totals at its
    time and leaves them ``seconds`` later, so the work doesn't grow with the events in a period.
    A slice spans ``periods_in_slice`` periods and also gets the events of the period before it.
    """
    span, at = seconds * 1_000_000, F.unix_micros(time)
    own, last = _slice_of(at, seconds * periods_in_slice), _slice_of(at + (span - 1), seconds * periods_in_slice)
    rows = events.select("*", at.alias("_at"), own.alias("_own"), F.explode(F.array_distinct(F.array(own, last))).alias("_slice"))
    place = Window.partitionBy(key, "_slice")
    rows = rows.withColumn("_following", F.lead("_at").over(place.orderBy("_at")))
    none = F.lit(None).cast("long")
    moves = F.array(
        F.struct(F.col("_at").alias("at"), F.lit(1).alias("n"), F.col(amount).alias("amount"), F.col("_at").alias("entered"), none.alias("following")),
        F.struct((F.col("_at") + span).alias("at"), F.lit(-1).alias("n"), (-F.col(amount)).alias("amount"), none.alias("entered"), F.col("_following").alias("following")),
    )
    rows = rows.withColumn("_move", F.explode(moves)).select(*events.columns, "_own", "_slice", *(F.col("_move")[c].alias(f"_{c}") for c in ("at", "n", "amount", "entered", "following")))
    so_far = place.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce(F.max("_following").over(so_far), F.min("_entered").over(so_far))
    totals = rows.withColumns({"window_start": F.timestamp_micros(start), "window_rows": F.sum("_n").over(so_far), "window_total": F.sum("_amount").over(so_far)})
    return totals.where("_entered IS NOT NULL AND _own = _slice").select(*events.columns, "window_start", "window_rows", "window_total")
