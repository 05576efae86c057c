"""A table of daily sales that follows the loads: only days whose rows changed are computed again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actlake.schema import LOAD_ID, PARTITION_COLUMNS
from actlake.store import layout
from actlake.store.compaction import write_generation
from actlake.store.ledger import Ledger
from actlake.store.loader import LoadTarget
from actlake.store.sink import read_generations, read_store

_SALES = T.StructType([
    T.StructField(name, kind)
    for kind, names in (
        (T.DateType(), ["kst_date"]), (T.StringType(), ["category"]),
        (T.LongType(), ["purchases", "buyers", "revenue_cents"]), (T.StringType(), ["last_load"]),
        (T.IntegerType(), PARTITION_COLUMNS),
    )
    for name in names
])


def _sales(rows: DataFrame) -> DataFrame:
    """Sales per day and category; ``last_load`` is the latest load with a row of any type on the day."""
    day = [*PARTITION_COLUMNS, F.make_date("year", "month", "day").alias("kst_date")]
    last = rows.groupBy(*PARTITION_COLUMNS).agg(F.max(LOAD_ID).alias("last_load"))
    sold = rows.where("event_type = 'purchase'").groupBy(*day, F.substring_index("category_code", ".", 1).alias("category")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.countDistinct("user_id").alias("buyers"),
        F.coalesce(F.sum(F.round(F.col("price") * 100).cast("bigint")), F.lit(0)).alias("revenue_cents"),
    )
    return sold.join(last, PARTITION_COLUMNS).select(*_SALES.names)


def refresh_daily_sales(spark: SparkSession, target: LoadTarget, sales_path: str) -> list[tuple]:
    """Bring the sales stored at ``sales_path`` up to date with the table; return the days computed again.

    These are the days of every load, correction and erasure since the last refresh.  Rows of unfinished
    loads and rows without a time don't count.  The changes taken in are recorded together with the new
    figures, so a refresh that stops is repeated whole.
    """
    store = target.store_path
    entries = target.open_ledger(spark).current().where(F.col("status").isin("complete", "erased"))
    changes = {(r.load_id, r.generation) for r in entries.select("load_id", "generation").distinct().collect()}
    record = Ledger(spark, f"{sales_path.rstrip('/')}_ledger", target.table.lower(), sales_path)
    known = record.read().where(F.col("generation").isNull() | F.col("generation").isin(list(layout.logged_days(spark, sales_path))))
    new = changes - {(r.load_id, r.source) for r in known.select("load_id", "source").collect()}
    if not new:
        return []
    rewritten = layout.logged_days(spark, store)
    days = {day for _, generation in new if generation for day in rewritten[generation]}
    if loads := [load for load, generation in new if not generation]:
        days |= {tuple(r) for r in read_store(spark, store).where(F.col(LOAD_ID).isin(loads)).select(*PARTITION_COLUMNS).distinct().collect()}
    days = sorted(day for day in days if day[0] is not None)
    generation = layout.next_generation(spark, sales_path) if days else None
    record.append([{"load_id": load, "source": change, "status": "complete", "generation": generation} for load, change in new])
    if days:
        complete = [r.load_id for r in entries.where("status = 'complete'").select("load_id").distinct().collect()]
        rows = read_store(spark, store, days).where(F.col(LOAD_ID).isin(complete))
        write_generation(_sales(rows), sales_path, days, generation)
    return days


def read_daily_sales(spark: SparkSession, sales_path: str) -> DataFrame:
    """The current sales: kst_date, category, purchases, buyers, revenue_cents, last_load."""
    sales = read_generations(spark, sales_path, layout.generations(spark, sales_path), _SALES)
    return (spark.createDataFrame([], _SALES) if sales is None else sales).drop(*PARTITION_COLUMNS, layout.GENERATION)
