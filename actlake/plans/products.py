"""Product, category and brand views: conversion, prices, co-carting, rankings and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.functions.money import cents
from actlake.functions.text import brand_key
from actlake.operators.graph import page_rank
from actlake.operators.pairs import pairs_in_groups
from actlake.operators.sequences import with_previous
from actlake.plans.common import SQL_CENTS, SQL_EVENTS, is_type
from actlake.sources.tables import activity_log, stored_events


def product_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers and buyers per product and the share of viewers who bought."""
    log = activity_log(spark, data_dir).where(F.col("event_time").isNotNull() & F.col("product_id").isNotNull())
    keys = log.select("product_id", "user_id", "event_type").distinct()
    out = keys.groupBy("product_id").agg(
        F.countDistinct(F.when(is_type("view"), F.col("user_id"))).alias("viewers"),
        F.countDistinct(F.when(is_type("purchase"), F.col("user_id"))).alias("buyers"),
    )
    return out.withColumn("conversion", F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers")).cast("double"))


PRODUCT_CONVERSION_RATES_SQL = f"""
SELECT product_id, count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END) AS viewers,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers,
       CASE WHEN viewers > 0 THEN buyers / viewers END AS conversion
FROM {SQL_EVENTS} e WHERE product_id IS NOT NULL GROUP BY product_id
"""


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of each product's price over time, with the old and new price.

    The predecessor of each (time, price) pair comes from a global order rather
    than a per-product window, so a product with a huge history is spread over
    many tasks.
    """
    log = activity_log(spark, data_dir).where(
        F.col("event_time").isNotNull() & F.col("product_id").isNotNull() & F.col("price").isNotNull()
    )
    pairs = log.select("product_id", "event_time", "price").distinct()
    seq = with_previous(pairs, ["product_id"], ["event_time", "price"], ["price"])
    changed = seq.where(F.col("prev_price").isNotNull() & (F.col("prev_price") != F.col("price")))
    return changed.select(
        "product_id", F.col("event_time").alias("changed_at"), F.col("prev_price").alias("old_price"),
        F.col("price").alias("new_price"),
    )


PRODUCT_PRICE_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT product_id, event_time, price FROM activity_log
           WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL),
     l AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_time, price) AS old_price FROM p)
SELECT product_id, event_time AS changed_at, old_price, price AS new_price FROM l
WHERE old_price IS NOT NULL AND old_price <> price
"""


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue overall and per one-, two- and three-level category path."""
    ev = stored_events(activity_log(spark, data_dir)).where(is_type("purchase"))
    parts = F.split(F.col("category_code"), r"\.", -1)
    paths = F.array(
        F.struct(F.lit(0).alias("level"), F.lit(None).cast("string").alias("path")),
        *[
            F.struct(
                F.lit(k).alias("level"),
                F.when(F.size(parts) >= k, F.array_join(F.slice(parts, 1, k), ".")).alias("path"),
            )
            for k in (1, 2, 3)
        ],
    )
    rows = ev.select(F.explode(paths).alias("p"), cents("price").alias("c")).select("p.level", "p.path", "c")
    rows = rows.where((F.col("level") == 0) | F.col("path").isNotNull())
    # A row that stands for no purchase keeps the overall line when there are none.
    none = spark.createDataFrame([(0, None, None, 0)], "level int, path string, c long, n int")
    return rows.withColumn("n", F.lit(1)).unionByName(none).groupBy("level", "path").agg(
        F.sum("n").alias("purchases"), F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("revenue_cents")
    ).select(F.col("level").cast("int"), "path", "purchases", "revenue_cents")


CATEGORY_REVENUE_ROLLUP_SQL = f"""
WITH p AS (SELECT category_code, string_split(category_code, '.') AS parts, {SQL_CENTS} AS c
           FROM {SQL_EVENTS} e WHERE event_type = 'purchase'),
     x AS (SELECT k AS level, array_to_string(parts[1:k], '.') AS path, c
           FROM p, (VALUES (1), (2), (3)) t(k) WHERE category_code IS NOT NULL AND len(parts) >= k)
SELECT 0 AS level, NULL AS path, count(*) AS purchases, CAST(coalesce(sum(c), 0) AS BIGINT) AS revenue_cents FROM p
UNION ALL
SELECT CAST(level AS INTEGER) AS level, path, count(*) AS purchases, CAST(coalesce(sum(c), 0) AS BIGINT) AS revenue_cents
FROM x GROUP BY level, path
"""


def co_cart_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions in which both products of a pair were carted or bought."""
    log = activity_log(spark, data_dir).where(is_type("cart") | is_type("purchase"))
    pairs = pairs_in_groups(log, "user_session", "product_id")
    return pairs.groupBy(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


CO_CART_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT user_session, product_id FROM activity_log
           WHERE user_session IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('cart', 'purchase'))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions
FROM s a JOIN s b ON a.user_session = b.user_session AND a.product_id < b.product_id
GROUP BY ALL
"""


def price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum, lower median and maximum event price per category.

    ``percentile_disc`` keeps a map from distinct price to count per group and
    merges partial maps, so memory follows the number of distinct prices of a
    category, not its number of rows.
    """
    ev = stored_events(activity_log(spark, data_dir)).where(
        F.col("category_id").isNotNull() & F.col("price").isNotNull()
    )
    return ev.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("price").alias("min_price"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("median_price"),
        F.max("price").alias("max_price"),
    )


PRICE_QUANTILES_BY_CATEGORY_SQL = f"""
SELECT category_id, count(*) AS events, min(price) AS min_price,
       quantile_disc(price, 0.5) AS median_price, max(price) AS max_price
FROM {SQL_EVENTS} e WHERE category_id IS NOT NULL AND price IS NOT NULL GROUP BY category_id
"""


def approx_price_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile price per category from bounded-size quantile sketches.

    ``percentile_approx`` with accuracy A has rank error at most n / A, well
    inside 1% of n for A = 10,000, and always returns a price of the group.
    """
    ev = stored_events(activity_log(spark, data_dir)).where(
        F.col("category_id").isNotNull() & F.col("price").isNotNull()
    )
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    out = ev.groupBy("category_id").agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
    return out.select(
        "category_id", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitter_products(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Products holding at least ``share`` of all views, with their view counts.

    Counts are exact: a grouped count with map-side partial aggregation keeps
    one counter per product per task, and only products above the threshold
    are returned.
    """
    ev = stored_events(activity_log(spark, data_dir)).where(is_type("view") & F.col("product_id").isNotNull())
    counts = ev.groupBy("product_id").agg(F.count(F.lit(1)).alias("views")).persist()
    total = counts.agg(F.sum("views")).collect()[0][0] or 0
    return counts.where(F.col("views") >= F.lit(share * total))


HEAVY_HITTER_PRODUCTS_SQL = f"""
WITH v AS (SELECT product_id, count(*) AS views FROM {SQL_EVENTS} e
           WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, views FROM v WHERE views >= 0.005 * (SELECT sum(views) FROM v)
"""


def product_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-walk rank of products over in-session moves from one product to another.

    Within each session, events with a product are ordered by time, product and
    type; each consecutive pair of different products adds one to the edge
    weight.  Rows equal in those columns only differ elsewhere and can only form
    a product's pair with itself, so they are merged first.
    """
    log = activity_log(spark, data_dir).where(
        F.col("event_time").isNotNull() & F.col("user_session").isNotNull() & F.col("product_id").isNotNull()
    )
    steps = log.select("user_session", "event_time", "product_id", "event_type").distinct()
    seq = with_previous(steps, ["user_session"], ["event_time", "product_id", "event_type"], ["product_id"])
    moves = seq.where(F.col("prev_product_id").isNotNull() & (F.col("prev_product_id") != F.col("product_id")))
    edges = moves.groupBy(F.col("prev_product_id").alias("a"), F.col("product_id").alias("b")).agg(
        F.count(F.lit(1)).alias("w")
    )
    ranks = page_rank(edges, "a", "b", "w")
    return ranks.select(F.col("a").cast("int").alias("product_id"), F.col("rank").cast("double"))


def category_code_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes carried by two or more category ids."""
    log = activity_log(spark, data_dir).where(F.col("category_code").isNotNull() & F.col("category_id").isNotNull())
    pairs = log.select("category_code", "category_id").distinct()
    return pairs.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("ids"), F.sort_array(F.collect_list("category_id")).alias("category_ids")
    ).where(F.col("ids") >= 2)


CATEGORY_CODE_SHARING_SQL = """
SELECT category_code, count(DISTINCT category_id) AS ids, list_sort(list(DISTINCT category_id)) AS category_ids
FROM activity_log WHERE category_code IS NOT NULL AND category_id IS NOT NULL
GROUP BY category_code HAVING count(DISTINCT category_id) >= 2
"""


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands written in several ways that differ only in case or surrounding white space."""
    log = activity_log(spark, data_dir).where(F.col("brand").isNotNull())
    keyed = log.select(brand_key("brand").alias("brand_key"), "brand").where(F.col("brand_key").isNotNull())
    spellings = keyed.groupBy("brand_key", "brand").agg(F.count(F.lit(1)).alias("_rows"))
    return spellings.groupBy("brand_key").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sort_array(F.collect_list("brand")).alias("spellings"),
        F.sum("_rows").cast("bigint").alias("rows"),
    ).where(F.col("variants") >= 2)


BRAND_SPELLING_VARIANTS_SQL = """
WITH k AS (SELECT lower(trim(brand)) AS brand_key, brand FROM activity_log WHERE brand IS NOT NULL)
SELECT brand_key, count(DISTINCT brand) AS variants, list_sort(list(DISTINCT brand)) AS spellings, count(*) AS rows
FROM k WHERE brand_key <> '' GROUP BY brand_key HAVING count(DISTINCT brand) >= 2
"""
