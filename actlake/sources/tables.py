"""Access to the Parquet tables of a data folder and the event views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.schema import EVENT_COLUMNS, LOG_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly activity files as parsed rows: period plus the nine event fields."""
    return read_table(spark, data_dir, "activity_log").select(*LOG_COLUMNS)


def activity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the backfill CSV shards: period, shard, line_no, line."""
    return read_table(spark, data_dir, "activity_lines").select("period", "shard", "line_no", "line")


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to run the monthly load, as submitted."""
    return read_table(spark, data_dir, "load_requests")


def stored_events(activity: DataFrame) -> DataFrame:
    """Events as the monthly loads store them: distinct rows per file, with a known time.

    Rows compare on all ten columns with NULLs equal, so a repeat inside one
    monthly file counts once and a row resent in another month's file counts
    once per file.
    """
    return activity.where(F.col("event_time").isNotNull()).select(*LOG_COLUMNS).distinct()


def event_keys(activity: DataFrame, *columns: str) -> DataFrame:
    """The distinct values of a few event columns over rows with a known time.

    Queries whose results depend only on which (user, day, product, ...)
    combinations occur, not on how often, use this instead of
    :func:`stored_events`: removing exact repeats cannot change them, and
    shuffling a few columns is far cheaper than shuffling whole rows.
    """
    return activity.where(F.col("event_time").isNotNull()).select(*columns).distinct()


def distinct_file_rows(activity: DataFrame, period: str) -> DataFrame:
    """One monthly file's distinct rows over its nine event fields."""
    return activity.where(F.col("period") == F.lit(period)).select(*EVENT_COLUMNS).distinct()
