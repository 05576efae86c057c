"""Appending events as day-partitioned Snappy Parquet."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actlake import fs
from actlake.schema import CHUNK_ID, CORRUPT_COLUMN, LOAD_ID, PARTITION_COLUMNS, STORED_COLUMNS, TABLE_FIELDS
from actlake.store import layout

#: Column that tells which commit a row belongs to while it is staged.
COMMIT = "commit"

STORED_SCHEMA = T.StructType(
    [T.StructField("event_time", T.TimestampType(), True)]
    + [T.StructField(n, t, True) for n, t in TABLE_FIELDS[:9]]
    + [
        T.StructField(CORRUPT_COLUMN, T.StringType(), True),
        T.StructField(LOAD_ID, T.StringType(), True),
        T.StructField(CHUNK_ID, T.LongType(), True),
    ]
    + [T.StructField(n, T.IntegerType(), True) for n in PARTITION_COLUMNS]
)


def stored_schema(spark: SparkSession, store_path: str) -> T.StructType:
    """The columns of the data files; user ids have 64 bits once the store has been widened."""
    if not layout.has_wide_ids(spark, store_path):
        return STORED_SCHEMA
    return T.StructType([T.StructField(f.name, T.LongType()) if f.name == "user_id" else f for f in STORED_SCHEMA])


def append_days(df: DataFrame, store_path: str, rebalance: bool = True, days: list[tuple] | None = None) -> None:
    """Append rows to the folders of their days; never overwrites a day.

    Rows of a compacted day join its compacted files.  ``days``, if the caller
    knows them, are the only ones in ``df``.

    The rebalance hint groups each day's rows into few tasks (few files per
    day) while adaptive execution splits a day that is too large for one task.
    Callers whose rows are already clustered by time (range-partitioned on the
    event time, as the loader's are) pass ``rebalance=False``: each task then
    covers a short stretch of time and writes to few days, with no shuffle.
    """
    id_type = stored_schema(df.sparkSession, store_path)["user_id"].dataType
    shaped = df.withColumn("user_id", F.col("user_id").cast(id_type)).select(*STORED_COLUMNS)
    moved = layout.generations(df.sparkSession, store_path)
    if days is not None:
        moved = {day: moved[day] for day in days if day in moved}
    targets = [(shaped, store_path, PARTITION_COLUMNS)]
    if moved:
        placed = shaped.withColumn(layout.GENERATION, F.coalesce(*(F.when(day_filter(own), F.lit(g)) for g, own in _by_generation(moved).items())))
        new, old = placed.where(F.col(layout.GENERATION).isNull()), placed.where(F.col(layout.GENERATION).isNotNull())
        targets = [
            (new.drop(layout.GENERATION), store_path, PARTITION_COLUMNS),
            (old, layout.compacted_root(store_path), [layout.GENERATION, *PARTITION_COLUMNS]),
        ]
    for rows, path, columns in targets:
        if rebalance:
            rows = rows.hint("rebalance", *PARTITION_COLUMNS)
        rows.write.mode("append").partitionBy(*columns).option("compression", "snappy").parquet(path)


@contextmanager
def staged_days(df: DataFrame, store_path: str) -> Iterator[Callable[[int], None]]:
    """Write the files of many commits in one job, and yield a function that adds one commit's files to the store.

    ``df`` has the stored columns and the number of each row's ``commit``.  Until they are added, no reader
    sees the files.  Like :func:`append_days`, this never overwrites a day, and rows of a compacted day join
    its compacted files.  Files of commits that were not added are deleted at the end.
    """
    spark = df.sparkSession
    id_type = stored_schema(spark, store_path)["user_id"].dataType
    shaped = df.withColumn("user_id", F.col("user_id").cast(id_type)).select(*STORED_COLUMNS, COMMIT)
    moved = layout.generations(spark, store_path)
    with fs.staged_files(shaped, store_path, COMMIT, PARTITION_COLUMNS) as staged:

        def add(commit: int) -> None:
            for path, name in staged.files.get(commit, []):
                day = tuple(layout.day_value(part.split("=", 1)[1]) for part in path.split("/")[-4:-1])
                staged.move(path, layout.current_folder(store_path, day, moved), name)

        yield add


def _by_generation(moved: dict[tuple, str]) -> dict[str, list[tuple]]:
    days: dict[str, list[tuple]] = {}
    for day, generation in moved.items():
        days.setdefault(generation, []).append(day)
    return days


def read_store(spark: SparkSession, store_path: str, days: list[tuple] | None = None, with_file: bool = False) -> DataFrame:
    """Stored rows by path, with the stored columns and partition values (none if absent).

    Files that a compaction replaced are left out.  With ``days``, only the
    month folders holding those days are listed and read (then pruned to the
    days), so the cost does not grow with the number of months already in the
    store.  ``with_file`` adds each row's ``file_path``.
    """
    file_path = [F.col("_metadata.file_path").alias("file_path")] * with_file
    moved = layout.generations(spark, store_path)
    schema = stored_schema(spark, store_path)
    if days is None:
        paths = [store_path] if fs.exists(spark, store_path) else []
        wanted = ~F.coalesce(day_filter(list(moved)), F.lit(False))
    else:
        plain = [day for day in days if day not in moved]
        paths = [p for p in sorted({layout.day_folder(store_path, d).rsplit("/", 1)[0] for d in plain}) if fs.exists(spark, p)]
        wanted = day_filter(plain)
        moved = {day: moved[day] for day in days if day in moved}
    parts = []
    if paths:
        parts.append(spark.read.schema(schema).option("basePath", store_path).parquet(*paths).where(wanted).select(*STORED_COLUMNS, *file_path))
    rewritten = read_generations(spark, store_path, moved, schema)
    if rewritten is not None:
        parts.append(rewritten.select(*STORED_COLUMNS, *file_path))
    if not parts:
        empty = spark.createDataFrame([], schema).select(*STORED_COLUMNS)
        return empty.withColumn("file_path", F.lit(None).cast("string")) if with_file else empty
    return reduce(DataFrame.unionByName, parts)


def read_generations(spark: SparkSession, store_path: str, moved: dict[tuple, str], schema: T.StructType) -> DataFrame | None:
    """Current rows of rewritten days, given their generations; None if no file is there."""
    months = {layout.current_folder(store_path, day, moved).rsplit("/", 1)[0] for day in moved}
    months = sorted(month for month in months if fs.exists(spark, month))
    if not months:
        return None
    with_generation = T.StructType([*schema.fields, T.StructField(layout.GENERATION, T.StringType())])
    rows = spark.read.schema(with_generation).option("basePath", layout.compacted_root(store_path)).parquet(*months)
    return rows.where(reduce(or_, ((F.col(layout.GENERATION) == g) & day_filter(own) for g, own in _by_generation(moved).items())))


def day_filter(days: list[tuple]) -> "F.Column":
    """A predicate on the partition columns selecting the given (year, month, day) triples.

    Days are listed per month, and months are joined as a balanced tree, so that thousands of days
    neither deepen the expression nor keep the table from being pruned.
    """
    months: dict[tuple, set] = {}
    for year, month, day in days:
        months.setdefault((year, month), set()).add(day)
    terms = [F.lit(False)] if not months else [
        F.col("year").isNull() & F.col("month").isNull() & F.col("day").isNull() if year is None
        else (F.col("year") == year) & (F.col("month") == month) & F.col("day").isin(sorted(own))
        for (year, month), own in months.items()
    ]
    while len(terms) > 1:
        terms = [reduce(or_, terms[i : i + 2]) for i in range(0, len(terms), 2)]
    return terms[0]
