"""Backfill of raw CSV shards: typed scan, problem lines, type inference and the load itself."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake import fs
from actlake.schema import CORRUPT_COLUMN, EVENT_COLUMNS, TABLE_COLUMNS
from actlake.session import scratch_path, unique_table_name
from actlake.sources.csv_lines import infer_column_types, parse_lines, problem_lines
from actlake.sources.tables import activity_lines
from actlake.store.loader import LoadResult, LoadSettings, LoadTarget, load_rows


def csv_scan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every backfill data line, fields bound by each shard's header names."""
    return parse_lines(activity_lines(spark, data_dir))


def quarantine_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill lines that do not parse cleanly, with the first reason that applies."""
    return problem_lines(activity_lines(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and header column, the narrowest type all its values parse as."""
    return infer_column_types(activity_lines(spark, data_dir))


def lines_fingerprint(spark: SparkSession, lines: DataFrame, period: str) -> str:
    """Fingerprint of a month of raw lines: the backing files' names, sizes and times, and the month."""
    infos = []
    for path in sorted(lines.inputFiles()):
        infos.extend((f.path.rsplit("/", 1)[-1], f.size, f.modified) for f in fs.list_data_files(spark, path))
    return hashlib.sha256(json.dumps([period, infos]).encode()).hexdigest()


def periods_of(lines: DataFrame) -> list[str]:
    return sorted(r.period for r in lines.select("period").distinct().collect())


def load_backfill_period(spark: SparkSession, lines: DataFrame, period: str, target: LoadTarget,
                         settings: LoadSettings = LoadSettings(), progress=None) -> LoadResult:
    """Load one month of raw CSV lines into the day-partitioned table, like a monthly file."""
    month = lines.where(F.col("period") == F.lit(period))
    source = lines_fingerprint(spark, lines, period)

    def read() -> DataFrame:
        parsed = parse_lines(month)
        return parsed.select(*EVENT_COLUMNS, F.col("corrupt_record").alias(CORRUPT_COLUMN))

    return load_rows(spark, read, period, source, target, settings, progress)


def backfill_csv_shards(spark: SparkSession, data_dir: str, target: LoadTarget | None = None) -> DataFrame:
    """Load every month of the raw backfill shards and return the table's rows.

    Without a target, a fresh store and table are made under the shared
    checkpoint folder, so each call is independent.
    """
    if target is None:
        target = LoadTarget(store_path=scratch_path(spark, "backfill") + "/store", table=unique_table_name())
    lines = activity_lines(spark, data_dir)
    for period in periods_of(lines):
        load_backfill_period(spark, lines, period, target)
    return spark.table(target.table).select(*TABLE_COLUMNS)
