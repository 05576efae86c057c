"""Global row numbering without funnelling rows through one task.

A window ``row_number()`` with no partitioning sends every row to a single task.
Here rows are range-partitioned on the full sort key (Spark samples the key to
pick balanced boundaries, so even a key value that holds a third of the rows
spreads over several tasks once the remaining columns break ties), sorted
within each range, and numbered locally.  A tiny table of per-range counts turns
the local numbers into global positions; it has one row per range, so
collecting and broadcasting it is bounded by the number of partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actlake.session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def order_columns(columns: list[str]) -> list[Column]:
    """Ascending, NULLs-first sort expressions; strings compare by code point."""
    return [F.col(c).asc_nulls_first() for c in columns]


def number_rows(df: DataFrame, order: list[Column], num_partitions: int | None = None,
                position: str = "position", persist: bool = False, distinct: bool = False) -> DataFrame:
    """Add ``position``, the 0-based rank of each row in ``order``.

    The order must be total for positions to be reproducible; ties among
    identical rows are harmless.  With ``distinct`` (the order must then cover
    every column), exact repeats are dropped after the range shuffle: equal
    rows share a range, so no separate hash shuffle is needed.  The ranged rows
    are read twice, so they are written once to the shared checkpoint folder.
    With ``persist`` they are cached instead, and the caller must free them with
    :func:`release_numbering`.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(max(1, num_partitions), *order)
    if distinct:
        ranged = ranged.distinct()
    ranged = ranged.sortWithinPartitions(*order)
    rid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_rid", rid).withColumn("_range", F.shiftright(F.col("_rid"), _LOCAL_BITS))
    tagged = tagged.withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    tagged = tagged.drop("_rid")
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK) if persist else stored(tagged, "numbered-rows")
    # One row per range: collected once (this also fills the cache) and turned
    # into cumulative offsets, so later actions need no extra jobs for them.
    sizes = sorted(
        (int(r["_range"]), int(r["_n"]))
        for r in tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    running, rows = 0, []
    for rng, n in sizes:
        rows.append((rng, running))
        running += n
    offsets = spark.createDataFrame(rows, "_range bigint, _offset bigint")
    out = tagged.join(F.broadcast(offsets), "_range").withColumn(
        position, (F.col("_offset") + F.col("_local")).cast("bigint")
    )
    out = out.drop("_range", "_local", "_offset")
    out._numbering_cache = tagged if persist else None
    return out


def release_numbering(df: DataFrame) -> None:
    """Free the cached ranged rows behind a frame from :func:`number_rows` (or one derived by withColumns)."""
    cache = getattr(df, "_numbering_cache", None)
    if cache is not None:
        cache.unpersist()
