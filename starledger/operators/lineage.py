"""Load-lineage stamps added to every silver table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = [
    "process_date", "process_timestamp", "process_year", "process_month", "process_day",
    "inserted_by", "source_system",
]


def stamp_lineage(
    df: DataFrame,
    process_date: dt.date,
    source_system: str,
    inserted_by: str = "ETL_SYSTEM",
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Append process_date, process_timestamp, process_year, process_month, process_day,
    inserted_by and source_system.

    The date parts are constants of the load date, so they fold at plan
    time. ``process_timestamp`` is the load instant: ``loaded_at`` if given,
    else the query's current timestamp.
    """
    ts = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return df.select(
        "*",
        F.lit(process_date).cast("date").alias("process_date"),
        ts.alias("process_timestamp"),
        F.lit(process_date.year).cast("int").alias("process_year"),
        F.lit(process_date.month).cast("int").alias("process_month"),
        F.lit(process_date.day).cast("int").alias("process_day"),
        F.lit(inserted_by).alias("inserted_by"),
        F.lit(source_system).alias("source_system"),
    )
