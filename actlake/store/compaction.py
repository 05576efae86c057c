"""Writing days of the store anew: compaction, and the steps it shares with corrections and erasures.

Rows are written to a fresh generation folder under the store, the generation is logged for its days (see
:mod:`actlake.store.layout`), and each day's partition is then pointed at its new folder.  Each switch is a
single catalog update, so a reader of the table sees either all of the old files of a day or all of the new
ones, never a day with rows missing or doubled.  A run that stopped before its last switch is finished by
the next one.  Later loads append to the new folder.  The old files are left in place;
:func:`replaced_files` lists them for deletion.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake import fs
from actlake.schema import PARTITION_COLUMNS, STORED_COLUMNS
from actlake.store import catalog, layout
from actlake.store.sink import day_filter, read_store

_WRITE_ID = "([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*$"


def write_generation(rows: DataFrame, store_path: str, days: list[tuple], generation: str, wide_ids: bool = False) -> None:
    """Store ``rows``, which belong to ``days``, and let them replace everything stored on those days."""
    (
        rows.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("error")
        .partitionBy(*PARTITION_COLUMNS)
        .option("compression", "snappy")
        .parquet(f"{layout.compacted_root(store_path)}/{layout.GENERATION}={generation}")
    )
    layout.log_generation(rows.sparkSession, store_path, generation, days, wide_ids)


def rewrite_days(spark: SparkSession, table: str, store_path: str, days: list[tuple], rows: DataFrame,
                 generation: str | None = None) -> None:
    """Replace everything stored on ``days`` by ``rows``, and point the table at them."""
    write_generation(rows.select(*STORED_COLUMNS), store_path, days, generation or layout.next_generation(spark, store_path))
    if spark.catalog.tableExists(table):
        catalog.switch_days(spark, table, store_path, days)


def finish_switches(spark: SparkSession, table: str, store_path: str) -> None:
    """Point the table at the current files of all days that an earlier run rewrote but didn't switch."""
    if spark.catalog.tableExists(table):
        unknown = layout.generations(spark, store_path).keys() - catalog.registered_days(spark, table)
        catalog.switch_days(spark, table, store_path, [*catalog.outdated_days(spark, table), *unknown])


def compact_days(spark: SparkSession, table: str, store_path: str, min_files: int = 2) -> list[tuple]:
    """Rewrite every registered day with at least ``min_files`` files; return the days switched.

    A large day may have several files after a rewrite.  It is left alone until a load adds to it.
    """
    finish_switches(spark, table, store_path)
    files = layout.stored_files(spark, store_path).where("in_use")
    # All files of one write carry its id in their names.
    write, rewritten = F.regexp_extract("file_path", _WRITE_ID, 1), F.col("file_path").contains(f"/{layout.GENERATION}=")
    counts = files.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("files"), (F.every(rewritten) & (F.count_distinct(write) == 1)).alias("compact")
    ).where((F.col("files") >= min_files) & ~F.col("compact"))
    known = catalog.registered_days(spark, table)
    days = [day for day in (tuple(r[:3]) for r in counts.collect()) if day in known]
    if days:
        rewrite_days(spark, table, store_path, days, read_store(spark, store_path, days))
    return days


def replaced_files(spark: SparkSession, table: str, store_path: str) -> DataFrame:
    """Files that no reader needs once running queries end: year, month, day, file_path.

    Files of a day that the table has not been switched to yet are not among them.
    """
    waiting = catalog.outdated_days(spark, table) if spark.catalog.tableExists(table) else []
    replaced = layout.stored_files(spark, store_path).where("not in_use").drop("in_use")
    return replaced.where(~F.coalesce(day_filter(waiting), F.lit(False)))


def set_aside_replaced(spark: SparkSession, table: str, store_path: str) -> str | None:
    """Move all replaced files out of the store into a new folder beside it; return that folder, if any was made.

    Queries that still read the old files fail.  Nothing is deleted: that is up to the caller.
    """
    replaced = replaced_files(spark, table, store_path)
    folders = [r[0] for r in replaced.select(F.regexp_extract("file_path", "^(.*)/", 1)).distinct().collect()]
    aside = f"{store_path.rstrip('/')}_replaced/{uuid.uuid4().hex[:12]}"
    for folder in folders:
        place = "/".join(part for part in folder.split("/") if part.split("=")[0] in (layout.GENERATION, *PARTITION_COLUMNS))
        fs.mkdirs(spark, f"{aside}/{place}".rsplit("/", 1)[0])
        fs.rename(spark, folder, f"{aside}/{place}")
    return aside if folders else None
