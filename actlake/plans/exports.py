"""Writing the activity log back out as monthly CSV files in the load's input layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actlake.schema import CORRUPT_COLUMN, EVENT_FIELDS
from actlake.session import scratch_path
from actlake.sources.monthly_csv import CSV_READ_OPTIONS, write_monthly_csv
from actlake.sources.tables import activity_log

# Read-back schema: user_id as 64-bit so values beyond the 32-bit range survive.
READ_BACK_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType() if n == "user_id" else t, True) for n, t in EVENT_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)


def read_monthly_back(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every ``<period>.csv`` under ``root``, with the period taken from the file path."""
    df = spark.read.schema(READ_BACK_SCHEMA).options(**CSV_READ_OPTIONS).csv(f"{root.rstrip('/')}/*.csv")
    period = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)\.csv(/[^/]*)?$", 1)
    return df.withColumn("period", period)


def export_monthly_csv(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write one ``<period>.csv`` per month and return the data lines written per period.

    The counts are read back from the written files, which also proves they
    parse with the declared columns.
    """
    out_root = out_root or scratch_path(spark, "monthly-csv")
    write_monthly_csv(spark, activity_log(spark, data_dir), out_root)
    back = read_monthly_back(spark, out_root)
    return back.groupBy("period").agg(F.count(F.lit(1)).alias("rows"))


EXPORT_MONTHLY_CSV_SQL = "SELECT period, count(*) AS rows FROM activity_log GROUP BY period"
