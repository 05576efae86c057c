"""Neighbours in a sorted order, computed without one task per group.

A window ``lag`` over ``PARTITION BY key`` sends a whole key to one task; when
one key (a crawler's session, a popular product) holds a large share of the
rows, that task becomes the job.  Here the rows are cut into ranges of the
global order (group columns first), which split large groups.  Each range looks
back within itself, and only its first row needs the last row of the range
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actlake.operators.ordering import order_columns
from actlake.session import stored


def with_previous(df: DataFrame, group: list[str], order: list[str], carry: list[str],
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each column in ``carry``: its value on the previous row of the same group.

    Rows are ordered by ``group`` then ``order`` (ascending, NULLs first); the
    first row of each group gets NULLs.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = order_columns(group + order)
    ranged = df.repartitionByRange(max(1, num_partitions), *sort).withColumn("_range", F.spark_partition_id())
    within = Window.partitionBy("_range").orderBy(*sort)
    row = F.struct(*[F.col(g).alias(f"g{i}") for i, g in enumerate(group)], *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
    looked = ranged.select(
        "*", F.lag(row).over(within).alias("_before"), F.when(F.lead("_range").over(within).isNull(), row).alias("_last")
    )
    looked = stored(looked, "looked-back")
    # One row per range, so what the driver holds is bounded by the number of partitions.
    lasts = looked.where(F.col("_last").isNotNull()).select("_range", "_last").orderBy("_range").collect()
    ends = spark.createDataFrame(
        [(after["_range"], before["_last"]) for before, after in zip(lasts, lasts[1:])],
        looked.select("_range", F.col("_last").alias("_end")).schema,
    )
    joined = looked.join(F.broadcast(ends), "_range", "left").withColumn("_before", F.coalesce("_before", "_end"))
    same = F.col("_before").isNotNull()
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_before.g{i}"))
    return joined.select(*df.columns, *[F.when(same, F.col(f"_before.c{i}")).alias(f"prev_{c}") for i, c in enumerate(carry)])
