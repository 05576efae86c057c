"""Command line: ``python -m actlake <command> ...`` (usually through spark-submit).

Commands:

* ``load PERIOD`` loads ``<csv-root>/<PERIOD>.csv`` into the day-partitioned table;
  rerunning a complete month does nothing and a stopped load resumes.
* ``backfill`` loads every month of raw CSV shards stored as a lines table.
* ``compact`` rewrites day partitions holding many small files.
* ``repair`` creates the table if it is missing and registers every stored day.
* ``status`` prints the ledger's state of every load of the table.

The command builds its own Spark session with a UTC session zone and a Hive
catalog, so the table outlasts the process; cluster settings (master,
checkpoint folder, metastore) come from spark-submit.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _session(app: str) -> SparkSession:
    return SparkSession.builder.appName(app).config("spark.sql.session.timeZone", "UTC").enableHiveSupport().getOrCreate()


def _target(args):
    from actlake.store.loader import LoadTarget

    return LoadTarget(store_path=args.store, table=args.table, ledger_path=args.ledger)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="actlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("--store", required=True, help="folder of the day-partitioned Parquet store")
    parser.add_argument("--table", default="user_activity", help="catalog table name (table or schema.table)")
    parser.add_argument("--ledger", default=None, help="ledger folder (default: <store>_ledger)")
    sub = parser.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="load one month's CSV file")
    load.add_argument("period", help="month as yyyy-MM")
    load.add_argument("--csv-root", required=True, help="folder holding <yyyy-MM>.csv files")
    load.add_argument("--chunk-size", type=int, default=100_000)
    load.add_argument("--keep-repeats", action="store_true", help="store exact repeats instead of one copy")
    load.add_argument("--chunks-per-commit", type=int, default=None)

    backfill = sub.add_parser("backfill", help="load raw CSV shards kept as a lines table")
    backfill.add_argument("--lines", required=True, help="Parquet table of period, shard, line_no, line")

    sub.add_parser("compact", help="rewrite day partitions with many small files")
    sub.add_parser("repair", help="restore the table and its partitions from the stored days")
    sub.add_parser("status", help="show every load's state from the ledger")

    args = parser.parse_args(argv)
    spark = _session(f"actlake {args.command}")
    target = _target(args)

    if args.command == "load":
        from actlake.store.loader import LoadSettings, load_period

        settings = LoadSettings(
            chunk_size=args.chunk_size, dedupe=not args.keep_repeats, chunks_per_commit=args.chunks_per_commit
        )
        res = load_period(spark, args.csv_root, args.period, target, settings)
        print(f"{res.load_id}: {res.status}, {res.rows} rows, {res.chunks} chunks, {res.rows_added} rows added")
    elif args.command == "backfill":
        from actlake.plans.backfill import load_backfill_period, periods_of

        lines = spark.read.parquet(args.lines).select("period", "shard", "line_no", "line")
        for period in periods_of(lines):
            res = load_backfill_period(spark, lines, period, target)
            print(f"{res.load_id}: {res.status}, {res.rows} rows")
    elif args.command == "compact":
        from actlake.store.compaction import compact_days

        days = compact_days(spark, target.table, target.store_path)
        print(f"compacted {len(days)} day partitions")
    elif args.command == "repair":
        from actlake.store import catalog

        catalog.create_external_table(spark, target.table, target.store_path)
        catalog.recover_partitions(spark, target.table)
        print(f"{target.table}: {len(spark.sql(f'SHOW PARTITIONS {catalog.quoted_name(target.table)}').collect())} days registered")
    elif args.command == "status":
        from actlake.store.ledger import Ledger

        entries = Ledger(spark, target.ledger, target.table.lower()).read()
        entries.groupBy("load_id").agg(
            F.max(F.when(F.col("status") == "complete", F.lit(True))).alias("complete"),
            F.countDistinct(F.when(F.col("status") == "committed", F.col("chunk_id"))).alias("chunks"),
            F.max("rows").alias("rows"),
        ).orderBy("load_id").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
