"""Command line: run the banking jobs for one load date.

    python -m starledger refresh --raw RAW_FOLDER --warehouse OUT_FOLDER [--date 2025-10-30]
    python -m starledger load TABLE --raw RAW_FOLDER --warehouse OUT_FOLDER [--date ...]
    python -m starledger publish --warehouse OUT_FOLDER [--date ...]

``refresh`` loads the eight silver tables, publishes the gold star and
writes the nine marts; ``load`` runs one silver load (customer, account,
employee, branch, product, channel, time or fact); ``publish`` builds gold
from silver already written. Folders may be any URI Spark can open.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from starledger.plans import jobs
from starledger.plans import model as M
from starledger.sources.storage import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starledger")
    parser.add_argument("command", choices=["refresh", "load", "publish"])
    parser.add_argument("table", nargs="?", choices=M.TABLE_ORDER)
    parser.add_argument("--raw", help="folder of raw extracts")
    parser.add_argument("--warehouse", required=True, help="root folder of the written stores")
    parser.add_argument("--date", default=M.DEFAULT_PROCESS_DATE.isoformat(), help="load date, yyyy-MM-dd")
    parser.add_argument("--as-of", default=None, help="date ages are computed at (default: the load date)")
    args = parser.parse_args(argv)
    process_date = dt.date.fromisoformat(args.date)
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else process_date
    spark = SparkSession.builder.appName(f"starledger-{args.command}").getOrCreate()
    wh = Warehouse(args.warehouse.rstrip("/"))
    if args.command == "refresh":
        jobs.refresh_all(spark, args.raw, wh, process_date, as_of).show(truncate=False)
    elif args.command == "load":
        if not args.table:
            parser.error("load needs a table")
        print(jobs.load_silver(spark, args.raw, wh, args.table, process_date).count(), "rows written")
    else:
        jobs.publish_gold(spark, wh, process_date, as_of).show(truncate=False)


if __name__ == "__main__":
    main()
