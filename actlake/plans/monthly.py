"""Per-month views on the Korean calendar: active users, cohorts and top sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actlake.functions.money import cents
from actlake.functions.text import brand_key
from actlake.plans.common import SQL_CENTS, SQL_EVENTS, SQL_KST, is_type, kst_date, kst_month
from actlake.sources.tables import activity_log, stored_events

SQL_KST_MONTH = f"strftime({SQL_KST}, '%Y-%m')"


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users and first-time users per KST month."""
    log = activity_log(spark, data_dir).where(F.col("event_time").isNotNull())
    months = log.select(kst_month().alias("kst_month"), "user_id").distinct()
    months = months.withColumn("first_month", F.min("kst_month").over(Window.partitionBy("user_id")))
    return months.groupBy("kst_month").agg(
        F.count("user_id").alias("active_users"),
        F.count(F.when(F.col("kst_month") == F.col("first_month"), F.col("user_id"))).alias("new_users"),
    )


MONTHLY_ACTIVE_USERS_SQL = f"""
WITH m AS (SELECT DISTINCT {SQL_KST_MONTH} AS kst_month, user_id FROM activity_log WHERE event_time IS NOT NULL),
     f AS (SELECT user_id, min(kst_month) AS first_month FROM m WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT kst_month, count(m.user_id) AS active_users,
       count(CASE WHEN kst_month = first_month THEN m.user_id END) AS new_users
FROM m LEFT JOIN f USING (user_id) GROUP BY kst_month
"""


def monthly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by the KST month of their first event, and how many are active in later months."""
    log = activity_log(spark, data_dir).where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    d = kst_date()
    months = log.select("user_id", (F.year(d) * 12 + F.month(d) - 1).alias("m")).distinct()
    months = months.withColumn("cohort", F.min("m").over(Window.partitionBy("user_id")))
    counts = months.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    cohort_text = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"))
    return counts.select(
        cohort_text.alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "active_users",
        (F.col("active_users") / size).cast("double").alias("retention"),
    )


MONTHLY_RETENTION_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, year({SQL_KST}) * 12 + month({SQL_KST}) - 1 AS m
           FROM activity_log WHERE event_time IS NOT NULL AND user_id IS NOT NULL),
     c AS (SELECT user_id, min(m) AS cohort FROM m GROUP BY user_id),
     a AS (SELECT cohort, m - cohort AS months_since, count(*) AS active_users FROM m JOIN c USING (user_id) GROUP BY ALL)
SELECT printf('%04d-%02d', CAST(floor(cohort / 12) AS INTEGER), CAST(cohort % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(months_since AS INTEGER) AS months_since, active_users,
       active_users / max(active_users) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS retention
FROM a
"""


def _top_ten(sales: DataFrame, key: str) -> DataFrame:
    """Ranks 1-10 by revenue within each month; ties by the key ascending.

    Spark plans the ``rank <= 10`` filter as a window group limit, so each task
    keeps only its ten best rows per month before the shuffle.
    """
    w = Window.partitionBy("kst_month").orderBy(F.col("revenue_cents").desc(), F.col(key).asc())
    ranked = sales.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= 10).select(
        "kst_month", F.col("rank").cast("int"), key, "revenue_cents", "purchases"
    )


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest purchase revenue in each KST month."""
    ev = stored_events(activity_log(spark, data_dir)).where(is_type("purchase") & F.col("product_id").isNotNull())
    sales = ev.groupBy(kst_month().alias("kst_month"), "product_id").agg(
        F.coalesce(F.sum(cents("price")), F.lit(0)).cast("bigint").alias("revenue_cents"),
        F.count(F.lit(1)).alias("purchases"),
    )
    return _top_ten(sales, "product_id")


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH s AS (SELECT {SQL_KST_MONTH} AS kst_month, product_id, CAST(coalesce(sum({SQL_CENTS}), 0) AS BIGINT) AS revenue_cents,
                  count(*) AS purchases
           FROM {SQL_EVENTS} e WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY kst_month ORDER BY revenue_cents DESC, product_id) AS INTEGER) AS rank FROM s)
SELECT kst_month, rank, product_id, revenue_cents, purchases FROM r WHERE rank <= 10
"""


def top_brands_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten brands with the highest purchase revenue per KST month, spellings merged by case and padding."""
    ev = stored_events(activity_log(spark, data_dir)).where(is_type("purchase"))
    ev = ev.withColumn("brand", brand_key("brand")).where(F.col("brand").isNotNull())
    sales = ev.groupBy(kst_month().alias("kst_month"), "brand").agg(
        F.coalesce(F.sum(cents("price")), F.lit(0)).cast("bigint").alias("revenue_cents"),
        F.count(F.lit(1)).alias("purchases"),
    )
    return _top_ten(sales, "brand")


TOP_BRANDS_BY_REVENUE_SQL = f"""
WITH e AS (SELECT *, lower(trim(brand)) AS bkey FROM {SQL_EVENTS} e WHERE event_type = 'purchase'),
     s AS (SELECT {SQL_KST_MONTH} AS kst_month, bkey AS brand, CAST(coalesce(sum({SQL_CENTS}), 0) AS BIGINT) AS revenue_cents,
                  count(*) AS purchases
           FROM e WHERE bkey IS NOT NULL AND bkey <> '' GROUP BY ALL),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY kst_month ORDER BY revenue_cents DESC, brand) AS INTEGER) AS rank FROM s)
SELECT kst_month, rank, brand, revenue_cents, purchases FROM r WHERE rank <= 10
"""
