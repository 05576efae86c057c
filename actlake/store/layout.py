"""Which files of the store are in use.

A day's files lie under ``year=Y/month=M/day=D``.  Compactions, corrections and erasures write a day anew
under ``_compacted/generation=G`` and then log G for the day: with that entry the new files take the place
of the old ones.  One entry covers all days of a rewrite, so they change together.  Reading, appending and
registering days all ask here where a day lives, so the answer outlasts the catalog, and the replaced
files can be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake import fs
from actlake.schema import PARTITION_COLUMNS

GENERATION = "generation"
_LOG_SCHEMA = "year int, month int, day int, generation string, wide_ids boolean"


def compacted_root(store_path: str) -> str:
    return f"{store_path.rstrip('/')}/_compacted"


def _log(spark: SparkSession, store_path: str) -> DataFrame | None:
    log = f"{compacted_root(store_path)}/log"
    return spark.read.schema(_LOG_SCHEMA).parquet(log) if fs.exists(spark, log) else None


def generations(spark: SparkSession, store_path: str) -> dict[tuple, str]:
    """The generation that holds each rewritten (year, month, day); other days are not in it."""
    log = _log(spark, store_path)
    if log is None:
        return {}
    return {tuple(r[:3]): r[3] for r in log.groupBy(*PARTITION_COLUMNS).agg(F.max(GENERATION)).collect()}


def logged_days(spark: SparkSession, store_path: str) -> dict[str, list[tuple]]:
    """The days that each logged generation wrote, whether or not a later one has replaced them."""
    log = _log(spark, store_path)
    days: dict[str, list[tuple]] = {}
    for r in [] if log is None else log.collect():
        days.setdefault(r[3], []).append(tuple(r[:3]))
    return days


def has_wide_ids(spark: SparkSession, store_path: str) -> bool:
    """Whether the store keeps user ids with 64 bits; files from before the change may still have 32."""
    log = _log(spark, store_path)
    return log is not None and not log.where("wide_ids").isEmpty()


def next_generation(spark: SparkSession, store_path: str) -> str:
    """A fresh name that sorts after every logged one."""
    last = max(generations(spark, store_path).values(), default="0")
    return f"{int(last.split('-')[0]) + 1:08d}-{uuid.uuid4().hex[:12]}"


def log_generation(spark: SparkSession, store_path: str, generation: str, days: list[tuple], wide_ids: bool = False) -> None:
    entries = spark.createDataFrame([(*day, generation, wide_ids) for day in days], _LOG_SCHEMA).coalesce(1)
    entries.write.mode("append").parquet(f"{compacted_root(store_path)}/log")


def day_folder(root: str, day: tuple) -> str:
    """The folder of one (year, month, day) partition; NULLs use Hive's default partition name."""
    names = ["__HIVE_DEFAULT_PARTITION__" if v is None else str(int(v)) for v in day]
    return f"{root.rstrip('/')}/" + "/".join(f"{c}={v}" for c, v in zip(PARTITION_COLUMNS, names))


def day_value(text: str) -> int | None:
    """The year, month or day that a partition folder's name gives."""
    return None if text in ("__HIVE_DEFAULT_PARTITION__", "null") else int(text)


def current_folder(store_path: str, day: tuple, moved: dict[tuple, str]) -> str:
    """Where the files of a day lie, given the store's ``generations``."""
    return day_folder(f"{compacted_root(store_path)}/{GENERATION}={moved[day]}" if day in moved else store_path, day)


def _listed(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Path and partition values of the files under ``path``, from their listing alone."""
    files = spark.read.format("binaryFile").option("basePath", base).option("pathGlobFilter", "*.parquet").load(path)
    value = lambda name, kind: (F.col(name) if name in files.columns else F.lit(None)).cast(kind).alias(name)
    return files.select(*(value(c, "int") for c in PARTITION_COLUMNS), value(GENERATION, "string"), F.col("path").alias("file_path"))


def stored_files(spark: SparkSession, store_path: str) -> DataFrame:
    """Every data file of the store: year, month, day, file_path, and whether it is in use.

    Files that a compaction has replaced, or that one left when it stopped, are not in use.
    """
    if not fs.exists(spark, store_path):
        return spark.createDataFrame([], "year int, month int, day int, file_path string, in_use boolean")
    files = _listed(spark, store_path, store_path)
    root = compacted_root(store_path)
    if fs.exists(spark, root):
        files = files.union(_listed(spark, root, f"{root}/{GENERATION}=*"))
    moved = spark.createDataFrame([(*day, g) for day, g in generations(spark, store_path).items()], "year int, month int, day int, latest string")
    same_day = [files[c].eqNullSafe(moved[c]) for c in PARTITION_COLUMNS]
    return files.join(moved, same_day, "left").select(
        *(files[c] for c in PARTITION_COLUMNS), "file_path", F.col(GENERATION).eqNullSafe(F.col("latest")).alias("in_use")
    )


def stored_days(spark: SparkSession, store_path: str) -> set[tuple]:
    """The (year, month, day) partitions that have data files in use."""
    return {tuple(r) for r in stored_files(spark, store_path).where("in_use").select(*PARTITION_COLUMNS).distinct().collect()}
