"""File-level views of the monthly activity files: counts, repeats, late rows and the load order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actlake.functions.localtime import local_calendar
from actlake.operators.ordering import number_rows, order_columns
from actlake.operators.relational import except_distinct, limit_rows
from actlake.operators.relational import row_range_slice as slice_rows
from actlake.plans.common import SQL_EVENTS, SQL_KST_DATE, is_type, kst_date, utc_date
from actlake.schema import EVENT_COLUMNS, LOG_COLUMNS
from actlake.session import require_utc
from actlake.sources.tables import activity_log, distinct_file_rows, stored_events



def load_order():
    """The load's fixed row order: the nine event fields ascending, NULLs first."""
    return order_columns(EVENT_COLUMNS)


LOAD_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in EVENT_COLUMNS)


def period_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each monthly file, repeats and rows with bad values included."""
    log = activity_log(spark, data_dir)
    return log.groupBy("period").agg(F.count(F.lit(1)).alias("rows"))


PERIOD_ROW_COUNTS_SQL = "SELECT period, count(*) AS rows FROM activity_log GROUP BY period"


def distinct_rows_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each identical row within each monthly file; rows resent in other files stay."""
    return activity_log(spark, data_dir).distinct()


DISTINCT_ROWS_PER_PERIOD_SQL = "SELECT DISTINCT * FROM activity_log"


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per monthly file whose UTC month is before or after the file's month, or unknown."""
    log = activity_log(spark, data_dir)
    month = F.date_format(utc_date(), "yyyy-MM")
    return log.groupBy("period").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(month < F.col("period"), 1)).alias("late_rows"),
        F.count(F.when(month > F.col("period"), 1)).alias("early_rows"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("null_time_rows"),
    )


LATE_ROWS_REPORT_SQL = """
SELECT period, count(*) AS total_rows,
       count(*) FILTER (WHERE strftime(event_time, '%Y-%m') < period) AS late_rows,
       count(*) FILTER (WHERE strftime(event_time, '%Y-%m') > period) AS early_rows,
       count(*) FILTER (WHERE event_time IS NULL) AS null_time_rows
FROM activity_log GROUP BY period
"""


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: rows, distinct rows, repeats inside the file and rows already sent earlier.

    A distinct row's earliest period comes from a window over identical rows;
    such a group holds at most one row per monthly file.
    """
    log = activity_log(spark, data_dir)
    totals = log.groupBy("period").agg(F.count(F.lit(1)).alias("rows"))
    distinct = log.select(*LOG_COLUMNS).distinct()
    same_row = Window.partitionBy(*[F.col(c) for c in EVENT_COLUMNS])
    first = distinct.withColumn("_first", F.min("period").over(same_row))
    per = first.groupBy("period").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("period") > F.col("_first"), 1)).alias("resent_rows"),
    )
    out = totals.join(per, "period")
    return out.select(
        "period", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeats_within"), "resent_rows"
    )


DUPLICATE_ROWS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM activity_log),
     f AS (SELECT *, min(period) OVER (PARTITION BY event_time, event_type, product_id, category_id, category_code,
                                        brand, price, user_id, user_session) AS first_period FROM d),
     t AS (SELECT period, count(*) AS rows FROM activity_log GROUP BY period)
SELECT period, rows, count(*) AS distinct_rows, rows - count(*) AS repeats_within,
       count(*) FILTER (WHERE period > first_period) AS resent_rows
FROM f JOIN t USING (period) GROUP BY period, rows
"""


def shared_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """KST days that receive events from two or more monthly files, with each file's row count."""
    ev = stored_events(activity_log(spark, data_dir))
    per = ev.groupBy(kst_date().alias("kst_date"), "period").agg(F.count(F.lit(1)).alias("rows"))
    files = F.count(F.lit(1)).over(Window.partitionBy("kst_date"))
    return per.withColumn("_files", files).where(F.col("_files") >= 2).drop("_files")


SHARED_DAY_PARTITIONS_SQL = f"""
WITH p AS (SELECT {SQL_KST_DATE} AS kst_date, period, count(*) AS rows FROM {SQL_EVENTS} e GROUP BY ALL)
SELECT kst_date, period, rows FROM p
WHERE kst_date IN (SELECT kst_date FROM p GROUP BY kst_date HAVING count(*) >= 2)
"""


def viewers_without_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, UTC date) pairs with a view but no purchase, as a NULL-safe set difference."""
    log = activity_log(spark, data_dir)
    pairs = log.select("user_id", utc_date().alias("utc_date"), "event_type")
    views = pairs.where(is_type("view")).select("user_id", "utc_date")
    buys = pairs.where(is_type("purchase")).select("user_id", "utc_date")
    return except_distinct(views, buys)


VIEWERS_WITHOUT_PURCHASE_SQL = """
SELECT user_id, CAST(event_time AS DATE) AS utc_date FROM activity_log WHERE event_type = 'view'
EXCEPT
SELECT user_id, CAST(event_time AS DATE) AS utc_date FROM activity_log WHERE event_type = 'purchase'
"""


def local_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity row with its Seoul wall-clock time and calendar year, month and day."""
    require_utc(spark)
    return activity_log(spark, data_dir).withColumns(local_calendar("event_time"))


LOCAL_CALENDAR_COLUMNS_SQL = f"""
SELECT *, timezone('Asia/Seoul', event_time) AS event_time_kst,
       CAST(year(timezone('Asia/Seoul', event_time)) AS INTEGER) AS year,
       CAST(month(timezone('Asia/Seoul', event_time)) AS INTEGER) AS month,
       CAST(day(timezone('Asia/Seoul', event_time)) AS INTEGER) AS day
FROM activity_log
"""


def assign_chunks(spark: SparkSession, data_dir: str, period: str = "2023-11", chunk_size: int = 3000) -> DataFrame:
    """One monthly file's distinct rows numbered in the load order and cut into fixed-size chunks."""
    rows = distinct_file_rows(activity_log(spark, data_dir), period)
    numbered = number_rows(rows, load_order())
    return numbered.select(
        "position", F.floor(F.col("position") / F.lit(chunk_size)).cast("bigint").alias("chunk_id"), *EVENT_COLUMNS
    )


def _load_order_sql(period: str, where: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT {', '.join(EVENT_COLUMNS)} FROM activity_log WHERE period = '{period}'),
     n AS (SELECT row_number() OVER (ORDER BY {LOAD_ORDER_SQL}) - 1 AS position, * FROM d)
SELECT {{select}} FROM n WHERE {where}
"""


ASSIGN_CHUNKS_SQL = _load_order_sql("2023-11", "true").replace(
    "{select}", "position, position // 3000 AS chunk_id, " + ", ".join(EVENT_COLUMNS)
)


def row_range_slice(spark: SparkSession, data_dir: str, period: str = "2023-11", start: int = 3000,
                    end: int = 6000) -> DataFrame:
    """Distinct rows of one monthly file at load-order positions start to end - 1."""
    if not 0 <= start <= end:
        raise ValueError("need 0 <= start <= end")
    rows = distinct_file_rows(activity_log(spark, data_dir), period)
    return slice_rows(rows, load_order(), start, end).select("position", *EVENT_COLUMNS)


ROW_RANGE_SLICE_SQL = _load_order_sql("2023-11", "position >= 3000 AND position < 6000").replace(
    "{select}", "position, " + ", ".join(EVENT_COLUMNS)
)


def first_rows_in_load_order(spark: SparkSession, data_dir: str, period: str = "2023-11", n: int = 1000) -> DataFrame:
    """The first ``n`` distinct rows of one monthly file in the load order, with positions."""
    rows = distinct_file_rows(activity_log(spark, data_dir), period)
    return limit_rows(rows, load_order(), n).select("position", *EVENT_COLUMNS)


FIRST_ROWS_IN_LOAD_ORDER_SQL = _load_order_sql("2023-11", "position < 1000").replace(
    "{select}", "position, " + ", ".join(EVENT_COLUMNS)
)


PROFILE_MONTHLY_COLUMNS_SQL = """
WITH v AS (
  UNPIVOT (SELECT period, COLUMNS(* EXCLUDE (period))::VARCHAR FROM activity_log)
  ON COLUMNS(* EXCLUDE (period)) INTO NAME column_name VALUE value
), seen AS (SELECT column_name, value, min(period) AS first_period FROM v GROUP BY ALL),
known AS (
  SELECT period, column_name, count(*) AS filled, count(DISTINCT value) AS distinct_values,
         count(DISTINCT CASE WHEN period = first_period THEN value END) AS new_values
  FROM v JOIN seen USING (column_name, value) GROUP BY ALL
), files AS (SELECT period, count(*) AS rows FROM activity_log GROUP BY period),
names AS (SELECT unnest(['event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand', 'price',
                         'user_id', 'user_session']) AS column_name)
SELECT period, column_name, rows, rows - coalesce(filled, 0) AS nulls, coalesce(distinct_values, 0) AS distinct_values,
       coalesce(new_values, 0) AS new_values
FROM files CROSS JOIN names LEFT JOIN known USING (period, column_name)
"""


def profile_monthly_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and values never seen before, per monthly file and column, to spot tracking faults."""
    as_text = {"event_time": F.unix_micros("event_time"), "price": F.col("price") + F.lit(0.0)}
    fields = F.array(*(F.struct(F.lit(c).alias("column_name"), as_text.get(c, F.col(c)).cast("string").alias("value")) for c in EVENT_COLUMNS))
    values = activity_log(spark, data_dir).select("period", F.inline(fields)).groupBy("period", "column_name", "value").agg(F.count("*").alias("n"))
    # A value has at most one row per month here, so no window grows with the data.
    first = F.min("period").over(Window.partitionBy("column_name", "value"))
    return values.withColumn("is_new", F.col("value").isNotNull() & (F.col("period") == first)).groupBy("period", "column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.count_if("is_new").alias("new_values"),
    )
