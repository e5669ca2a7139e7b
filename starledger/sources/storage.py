"""Stores written by the jobs: silver, gold, marts, audit trail, null-column archive, models.

All stores are Parquet datasets (any Spark file format name can be passed
instead; silver may be headed CSV apart from the rest). Writes run in parallel
tasks; a warehouse with ``single_files`` gets one file for each silver and gold
table and load date, and different dates are still written side by side:

- silver tables are partitioned by ``process_year``/``process_month``/
  ``process_day`` and gold tables by ``process_date``; an overwrite uses
  dynamic partition overwrite, so a rerun replaces only its own load date
  and earlier dates stay. Spark's commit protocol stages the files and
  publishes them when the job commits, so a failed run leaves the previous
  version visible.
- marts are unpartitioned. A refresh writes its marts as one set into a folder
  of its own and marks the set complete at the end; readers take the latest
  complete set, so a refresh that fails leaves the marts as they were. Earlier
  sets stay until their folders are removed by whoever runs the warehouse;
- audit records are kept per load date, table and layer, and archives per
  table and load date, so a rerun replaces its own date and the trail of
  earlier dates grows.

The warehouse lives under a shared folder. ``warehouse_for`` takes it from
the session's ``spark.checkpoint.dir``, which on a cluster names storage
every executor can reach; only a local session without that setting gets
a new private temporary folder.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.sources.csv_files import WRITING, read_csv_text
from starledger.sources.raw import conform

SILVER_PARTITIONS = ["process_year", "process_month", "process_day"]
GOLD_PARTITIONS = ["process_date"]


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    If ``spark.checkpoint.dir`` is unset, a local session gets a fresh
    temporary folder (set as its checkpoint folder); a cluster session must
    name one, since a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster session")
    folder = tempfile.mkdtemp(prefix="starledger-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


@dataclass(frozen=True)
class Warehouse:
    """Locations of every store under one root folder."""

    root: str
    fmt: str = "parquet"
    silver_format: str = "parquet"
    single_files: bool = False

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def marts(self) -> str:
        return f"{self.root}/marts"

    def audit(self) -> str:
        return f"{self.root}/audit"

    def archive(self, table: str) -> str:
        return f"{self.root}/archive/{table}"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def stream(self, name: str) -> str:
        return f"{self.root}/streams/{name}"


def warehouse_for(spark: SparkSession, name: str = "run") -> Warehouse:
    """A new warehouse folder for one run, under the session's shared folder."""
    return Warehouse(f"{shared_folder(spark)}/starledger/{name}-{uuid.uuid4().hex[:12]}")


def run_concurrently(tasks: Mapping[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent Spark jobs from a small thread pool and return their results by name.

    Spark schedules jobs submitted from several threads side by side, so
    small jobs (dimension loads, per-table writes) overlap instead of
    leaving the cluster idle between them. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def _write(df: DataFrame, path: str, mode: str, fmt: str, partitions: list[str] = [], single_files: bool = False) -> None:
    """Write a table; of a partitioned one, overwrite only the partitions that ``df`` has rows of.

    With ``single_files``, all rows of a partition go to one task and so into one file.
    """
    if single_files:
        df = df.repartition(*partitions) if partitions else df.coalesce(1)
    writer = df.write.format(fmt).mode(mode).options(**(WRITING if fmt == "csv" else {}))
    if partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
    writer.save(path)


def write_silver(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet", single_files: bool = False) -> None:
    """Write a silver table partitioned by load year, month and day.

    ``overwrite`` replaces only the load dates present in ``df``;
    ``append`` adds to them.
    """
    _write(df, path, mode, fmt, SILVER_PARTITIONS, single_files)


def clear_silver_date(empty: DataFrame, path: str, date: dt.date, fmt: str = "parquet") -> None:
    """Replace one load date by ``empty``, a table without rows: a dynamic overwrite leaves a date
    alone that has no new rows."""
    part = f"process_year={date.year}/process_month={date.month}/process_day={date.day}"
    _write(empty.drop(*SILVER_PARTITIONS), f"{path}/{part}", "overwrite", fmt)


def write_gold(df: DataFrame, path: str, fmt: str = "parquet", process_date: dt.date | None = None,
               single_files: bool = False) -> None:
    """Write a gold star table partitioned by process_date, replacing only that date.

    With ``process_date``, a table without rows clears that date.
    """
    if process_date is not None and df.isEmpty():
        _write(df.drop(*GOLD_PARTITIONS), f"{path}/process_date={process_date.isoformat()}", "overwrite", fmt)
    else:
        _write(df, path, "overwrite", fmt, GOLD_PARTITIONS, single_files)


def write_mart(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False) -> None:
    """Overwrite an unpartitioned table.

    ``single_file`` writes one file through one task (``coalesce(1)``), for
    consumers that need a single file; use it only for small results.
    """
    _write(df, path, "overwrite", fmt, single_files=single_file)


def _located(spark: SparkSession, path: str):
    """A path and its file system, in whatever store it names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    at, files = _located(spark, path)
    return files.exists(at)


COMPLETE = "_COMPLETE"


def mart_sets(spark: SparkSession, wh: Warehouse, complete: bool = True) -> list[str]:
    """Names of the mart sets written so far, oldest first; all that were begun if not ``complete``."""
    at, files = _located(spark, f"{wh.marts()}/*" + f"/{COMPLETE}" * complete)
    found = [status.getPath() for status in files.globStatus(at) or []]
    return sorted((path.getParent() if complete else path).getName() for path in found)


def publish_marts(spark: SparkSession, wh: Warehouse, marts: Mapping[str, DataFrame]) -> str:
    """Write marts as a new set and let readers see it once all of them are complete; returns its name.

    The last step creates one empty file, which every store does as a whole. A set whose writing
    failed is never read, and the next one gets a later name.
    """
    begun = mart_sets(spark, wh, complete=False)
    name = f"{int(begun[-1].split('-')[0]) + 1 if begun else 1:08d}-{uuid.uuid4().hex[:8]}"
    folder = f"{wh.marts()}/{name}"
    run_concurrently({mart: (lambda mart=mart, df=df: _write(df, f"{folder}/{mart}", "error", wh.fmt)) for mart, df in marts.items()})
    at, files = _located(spark, f"{folder}/{COMPLETE}")
    files.create(at, False).close()
    return name


def read_mart(spark: SparkSession, wh: Warehouse, mart: str, like: DataFrame | None = None, mart_set: str | None = None) -> DataFrame:
    """A mart of the latest complete set, or of the one named ``mart_set``, its rows in no order."""
    complete = [name for name in mart_sets(spark, wh) if mart_set in (None, name)]
    if not complete:
        raise FileNotFoundError(f"no complete set of marts under {wh.marts()}")
    return read_table(spark, f"{wh.marts()}/{complete[-1]}/{mart}", like, wh.fmt)


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a written table; with ``like``, use that DataFrame's schema and column order.

    CSV files hold no types: without ``like``, their columns are text.
    """
    if fmt == "csv":
        text = read_csv_text(spark, path)
        return text if like is None else conform(text, like.schema)
    reader = spark.read.format(fmt)
    if like is not None:
        return reader.schema(like.schema).load(path).select(*like.columns)
    return reader.load(path)


def silver_date_filter(process_date: dt.date):
    return (
        (F.col("process_year") == process_date.year)
        & (F.col("process_month") == process_date.month)
        & (F.col("process_day") == process_date.day)
    )


def read_silver(spark: SparkSession, path: str, process_date: dt.date, like: DataFrame | None = None,
                fmt: str = "parquet") -> DataFrame:
    """One load date of a silver table. The filter is on partition columns only, so
    Spark lists and reads just that date's folder."""
    return read_table(spark, path, like, fmt).where(silver_date_filter(process_date))


def read_gold(spark: SparkSession, path: str, process_date: dt.date, like: DataFrame | None = None,
              fmt: str = "parquet") -> DataFrame:
    """One load date of a gold table, read by partition pruning."""
    return read_table(spark, path, like, fmt).where(F.col("process_date") == F.lit(process_date))
