"""Per-user and per-session views: lifetimes, RFM scores, heavy accounts, sessions and shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.functions.money import cents
from actlake.operators.graph import connected_components
from actlake.operators.ordering import number_rows
from actlake.operators.sessions import sessionize
from actlake.plans.common import SQL_CENTS, SQL_EVENTS, SQL_KST_DATE, is_type, kst_date
from actlake.sources.tables import activity_log, stored_events


def user_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first and last activity, active KST days, events, purchases and revenue."""
    ev = stored_events(activity_log(spark, data_dir)).where(F.col("user_id").isNotNull())
    bought = is_type("purchase")
    return ev.groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.countDistinct(kst_date()).alias("active_days"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(bought, 1)).alias("purchases"),
        F.coalesce(F.sum(F.when(bought, cents("price"))), F.lit(0)).cast("bigint").alias("revenue_cents"),
    )


USER_LIFETIME_SQL = f"""
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT {SQL_KST_DATE}) AS active_days, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum({SQL_CENTS}) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS revenue_cents
FROM {SQL_EVENTS} e WHERE user_id IS NOT NULL GROUP BY user_id
"""


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 of every buyer.

    Scores come from each buyer's rank among all N buyers.  Ranks are global
    positions from range-partitioned sorts, so no single task sorts all buyers.
    """
    ev = stored_events(activity_log(spark, data_dir))
    latest = ev.agg(F.max(kst_date())).collect()[0][0]
    buys = ev.where(is_type("purchase") & F.col("user_id").isNotNull())
    buyers = buys.groupBy("user_id").agg(
        F.max(kst_date()).alias("last_buy"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(cents("price")), F.lit(0)).cast("bigint").alias("monetary_cents"),
    ).withColumn("recency_days", F.datediff(F.lit(latest), F.col("last_buy")).cast("int"))
    buyers = buyers.select("user_id", "recency_days", "frequency", "monetary_cents")
    n = buyers.count()
    if n == 0:
        return buyers.select("*", *[F.lit(None).cast("int").alias(s) for s in ("r_score", "f_score", "m_score")])

    def score(df: DataFrame, key, name: str) -> DataFrame:
        ranked = number_rows(df, [key, F.col("user_id").asc()], position="_pos")
        return ranked.withColumn(name, (F.floor(F.col("_pos") * 5 / F.lit(n)) + 1).cast("int")).drop("_pos")

    out = score(buyers, F.col("recency_days").desc(), "r_score")
    out = score(out, F.col("frequency").asc(), "f_score")
    out = score(out, F.col("monetary_cents").asc(), "m_score")
    return out


USER_RFM_SCORES_SQL = f"""
WITH e AS {SQL_EVENTS},
     latest AS (SELECT max({SQL_KST_DATE}) AS d FROM e),
     b AS (SELECT user_id, max({SQL_KST_DATE}) AS last_buy, count(*) AS frequency,
                  CAST(coalesce(sum({SQL_CENTS}), 0) AS BIGINT) AS monetary_cents
           FROM e WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id),
     r AS (SELECT user_id, CAST(date_diff('day', last_buy, latest.d) AS INTEGER) AS recency_days, frequency, monetary_cents
           FROM b, latest),
     n AS (SELECT count(*) AS n FROM r)
SELECT user_id, recency_days, frequency, monetary_cents,
       CAST(floor((row_number() OVER (ORDER BY recency_days DESC, user_id) - 1) * 5 / n) + 1 AS INTEGER) AS r_score,
       CAST(floor((row_number() OVER (ORDER BY frequency, user_id) - 1) * 5 / n) + 1 AS INTEGER) AS f_score,
       CAST(floor((row_number() OVER (ORDER BY monetary_cents, user_id) - 1) * 5 / n) + 1 AS INTEGER) AS m_score
FROM r, n
"""


def heavy_users(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Accounts that alone produce at least ``share`` of all events, such as crawlers."""
    ev = stored_events(activity_log(spark, data_dir))
    per_user = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_type("view"), 1)).alias("views"),
        F.count(F.when(is_type("purchase"), 1)).alias("purchases"),
    ).persist()
    total = per_user.agg(F.sum("events")).collect()[0][0] or 0
    return per_user.where(F.col("user_id").isNotNull() & (F.col("events") >= F.lit(share * total))).select(
        "user_id", "events", (F.col("events") / F.lit(float(total) if total else 1.0)).alias("share"), "views", "purchases"
    )


HEAVY_USERS_SQL = f"""
WITH e AS {SQL_EVENTS}, t AS (SELECT count(*) AS t FROM e),
     u AS (SELECT user_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
                  count(*) FILTER (WHERE event_type = 'purchase') AS purchases FROM e GROUP BY user_id)
SELECT user_id, events, events / t AS share, views, purchases FROM u, t
WHERE user_id IS NOT NULL AND events >= 0.05 * t
"""


def sessionize_by_inactivity(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's sessions rebuilt from event times: a gap over 30 minutes starts a new one."""
    ev = stored_events(activity_log(spark, data_dir)).where(F.col("user_id").isNotNull())
    return sessionize(ev.select("user_id", "event_time"), "user_id", "event_time", gap_seconds, strict=True)


SESSIONIZE_BY_INACTIVITY_SQL = f"""
WITH t AS (SELECT user_id, event_time, count(*) AS n FROM {SQL_EVENTS} e WHERE user_id IS NOT NULL GROUP BY ALL),
     g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                            OR epoch(event_time) - epoch(lag(event_time) OVER w) > 1800 THEN 1 ELSE 0 END AS s
           FROM t WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
     s AS (SELECT *, CAST(sum(s) OVER (PARTITION BY user_id ORDER BY event_time) AS INTEGER) AS session_no FROM g)
SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end, CAST(sum(n) AS BIGINT) AS events
FROM s GROUP BY user_id, session_no
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopping session's users, time span, event counts by type and purchase value."""
    ev = stored_events(activity_log(spark, data_dir)).where(F.col("user_session").isNotNull())
    out = ev.groupBy("user_session").agg(
        F.countDistinct("user_id").alias("users"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_type("view"), 1)).alias("views"),
        F.count(F.when(is_type("cart"), 1)).alias("carts"),
        F.count(F.when(is_type("purchase"), 1)).alias("purchases"),
        F.coalesce(F.sum(F.when(is_type("purchase"), cents("price"))), F.lit(0)).cast("bigint").alias("revenue_cents"),
    )
    duration = (F.unix_seconds(F.col("last_event")) - F.unix_seconds(F.col("first_event"))).cast("bigint")
    return out.select(
        "user_session", "users", "first_event", "last_event", duration.alias("duration_seconds"),
        "events", "views", "carts", "purchases", "revenue_cents",
    )


SESSION_SUMMARY_SQL = f"""
SELECT user_session, count(DISTINCT user_id) AS users, min(event_time) AS first_event, max(event_time) AS last_event,
       CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum({SQL_CENTS}) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS revenue_cents
FROM {SQL_EVENTS} e WHERE user_session IS NOT NULL GROUP BY user_session
"""


def session_user_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids that appear under more than one user.

    Users per session are counted first; only conflicting sessions collect
    their (distinct) user ids into a list.
    """
    log = activity_log(spark, data_dir).where(F.col("user_session").isNotNull() & F.col("user_id").isNotNull())
    per_pair = log.groupBy("user_session", "user_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_pair.groupBy("user_session").agg(
        F.count(F.lit(1)).alias("users"),
        F.sort_array(F.collect_list("user_id")).alias("user_ids"),
        F.sum("_rows").cast("bigint").alias("rows"),
    ).where(F.col("users") >= 2).select("user_session", "users", "user_ids", "rows")


SESSION_USER_CONFLICTS_SQL = """
SELECT user_session, count(DISTINCT user_id) AS users, list_sort(list(DISTINCT user_id)) AS user_ids, count(*) AS rows
FROM activity_log WHERE user_session IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_session HAVING count(DISTINCT user_id) >= 2
"""


def user_session_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts linked, directly or through others, by shared session ids."""
    log = activity_log(spark, data_dir).where(F.col("user_session").isNotNull() & F.col("user_id").isNotNull())
    comp = connected_components(log.select("user_id", "user_session"), "user_id", "user_session")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    out = comp.join(sizes, "component").where(F.col("component_size") >= 2)
    return out.select("user_id", F.col("component").alias("component_id"), "component_size")


def view_to_purchase_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from a user's first view of a product to their first purchase of it.

    The earliest view at or before the first purchase exists exactly when the
    earliest view overall is at or before it, so one partial aggregation per
    (user, product) gives both times.
    """
    log = activity_log(spark, data_dir).where(
        F.col("event_time").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    firsts = log.groupBy("user_id", "product_id").agg(
        F.min(F.when(is_type("view"), F.col("event_time"))).alias("first_view"),
        F.min(F.when(is_type("purchase"), F.col("event_time"))).alias("first_purchase"),
    )
    found = firsts.where(F.col("first_purchase").isNotNull() & (F.col("first_view") <= F.col("first_purchase")))
    seconds = (F.unix_seconds(F.col("first_purchase")) - F.unix_seconds(F.col("first_view"))).cast("bigint")
    return found.select("user_id", "product_id", "first_view", "first_purchase", seconds.alias("seconds"))


VIEW_TO_PURCHASE_LATENCY_SQL = """
WITH p AS (SELECT user_id, product_id, min(event_time) AS first_purchase FROM activity_log
           WHERE event_type = 'purchase' AND event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
           GROUP BY ALL),
     v AS (SELECT p.user_id, p.product_id, min(a.event_time) AS first_view, p.first_purchase
           FROM p JOIN activity_log a ON a.user_id = p.user_id AND a.product_id = p.product_id
           WHERE a.event_type = 'view' AND a.event_time <= p.first_purchase GROUP BY ALL)
SELECT user_id, product_id, first_view, first_purchase, CAST(epoch(first_purchase) - epoch(first_view) AS BIGINT) AS seconds
FROM v
"""


OPEN_CART_ITEMS_SQL = """
WITH e AS (
  SELECT user_id, product_id, event_time, event_type, price FROM activity_log
  WHERE event_type IN ('cart', 'remove_from_cart', 'purchase')
    AND event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY event_time = max(event_time) OVER (PARTITION BY user_id, product_id)
)
SELECT user_id, product_id, max(event_time) AS carted_at, min(price) AS price
FROM e GROUP BY user_id, product_id HAVING bool_and(event_type = 'cart')
"""


def open_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that each shopper left in the cart, neither removed nor bought since, for reminders."""
    rows = activity_log(spark, data_dir).where(
        F.col("event_type").isin("cart", "remove_from_cart", "purchase")
        & F.col("event_time").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    # The largest of these is the latest; at one time, leaving the cart counts before a low price, and any price before none.
    last = F.max(F.struct("event_time", (F.col("event_type") != "cart").alias("left"), (-F.col("price")).alias("discount")))
    return rows.groupBy("user_id", "product_id").agg(last.alias("last")).where("not last.left").select(
        "user_id", "product_id", F.col("last.event_time").alias("carted_at"), (-F.col("last.discount")).alias("price")
    )
