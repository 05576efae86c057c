"""Streaming jobs over activity rows arriving as Parquet files in a watched folder.

Every job keeps its progress and state in its own checkpoint folder, so it can
be stopped at any point and started again with the same checkpoint without
losing or recounting rows.  Sinks are idempotent per micro-batch: aggregate
jobs write each batch's changed rows (or full snapshot) into a folder named
after the batch id, replacing it if the batch is replayed, and readers take
the latest value per key.  No watermark is set, because rows may arrive
arbitrarily late and must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from actlake import fs
from actlake.functions.money import cents
from actlake.plans.common import is_type, kst_date
from actlake.schema import EVENT_COLUMNS, LOG_COLUMNS

ACTIVITY_SCHEMA = T.StructType(
    [T.StructField("period", T.StringType(), True)]
    + [
        T.StructField(n, T.LongType() if n == "user_id" else t, True)
        for n, t in [
            ("event_time", T.TimestampType()),
            ("event_type", T.StringType()),
            ("product_id", T.IntegerType()),
            ("category_id", T.LongType()),
            ("category_code", T.StringType()),
            ("brand", T.StringType()),
            ("price", T.DoubleType()),
            ("user_id", T.LongType()),
            ("user_session", T.StringType()),
        ]
    ]
)

# Spark's session windows merge an event exactly one gap after the previous one;
# a gap one microsecond shorter makes exactly 30 minutes open a new session.
SESSION_GAP = "1799999999 microseconds"


def activity_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity rows (period plus nine fields) from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(ACTIVITY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id:012d}")

    return write


def _start(df: DataFrame, mode: str, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(out))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def latest_per_key(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The latest value written for each key across all batch folders of an update-mode sink."""
    if not fs.exists(spark, out):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(out)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


def latest_snapshot(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The newest full snapshot written by a complete-mode sink."""
    if not fs.exists(spark, out):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(out)
    last = df.agg(F.max("batch_id")).collect()[0][0]
    return df.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def daily_event_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Events per KST day and event type, every row counted (repeats included)."""
    rows = stream.where(F.col("event_time").isNotNull())
    agg = rows.groupBy(kst_date().alias("kst_date"), "event_type").agg(F.count(F.lit(1)).alias("events"))
    return _start(agg, "update", out, checkpoint, available_now)


DAILY_EVENT_COUNTS_SCHEMA = "kst_date date, event_type string, events bigint"


def read_daily_event_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["kst_date", "event_type"], DAILY_EVENT_COUNTS_SCHEMA).select(
        "kst_date", "event_type", "events"
    )


def session_windows(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each user's activity sessions, closed by 30 minutes without an event.

    Session windows allow only complete or append output; since rows may
    arrive arbitrarily late the job keeps every session and writes complete
    snapshots.
    """
    rows = stream.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    agg = rows.groupBy("user_id", F.session_window("event_time", SESSION_GAP).alias("w")).agg(
        F.count(F.lit(1)).alias("events")
    )
    shaped = agg.select(
        "user_id",
        F.col("w.start").alias("window_start"),
        (F.col("w.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("window_end"),
        "events",
    )
    return _start(shaped, "complete", out, checkpoint, available_now)


SESSION_WINDOWS_SCHEMA = "user_id bigint, window_start timestamp, window_end timestamp, events bigint"


def read_session_windows(spark: SparkSession, out: str) -> DataFrame:
    return latest_snapshot(spark, out, SESSION_WINDOWS_SCHEMA)


def dedupe_events(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct nine-field row on once, whichever monthly file it arrives in.

    The Parquet file sink commits each batch through the checkpoint's log, so a
    replayed batch never adds its rows twice.
    """
    rows = stream.select(*EVENT_COLUMNS).dropDuplicates(EVENT_COLUMNS)
    w = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format("parquet")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(out)


def hourly_purchase_revenue(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Purchases and revenue per UTC hour, exact repeats of a row counted once."""
    rows = stream.where(F.col("event_time").isNotNull() & is_type("purchase")).dropDuplicates(LOG_COLUMNS)
    agg = rows.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum(cents("price")), F.lit(0)).cast("bigint").alias("revenue_cents"),
    )
    shaped = agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "purchases", "revenue_cents"
    )
    return _start(shaped, "update", out, checkpoint, available_now)


HOURLY_REVENUE_SCHEMA = "window_start timestamp, window_end timestamp, purchases bigint, revenue_cents bigint"


def read_hourly_purchase_revenue(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["window_start"], HOURLY_REVENUE_SCHEMA).select(
        "window_start", "window_end", "purchases", "revenue_cents"
    )
