"""Reports over the stored files of a target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.schema import LOAD_ID, PARTITION_COLUMNS
from actlake.store.sink import read_store


def day_profile(spark: SparkSession, store_path: str) -> DataFrame:
    """Rows and data files each load wrote per day partition.

    Used to size partitions, decide which days to compact and spot hot days.
    Only the load tag and partition values are read, plus each row's file name
    from the scan's metadata, so the scan touches two small columns.
    """
    stored = read_store(spark, store_path, with_file=True)
    return stored.groupBy(F.col(LOAD_ID).alias("load_id"), *PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("file_path").alias("files")
    )
