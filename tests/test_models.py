from pyspark.sql import functions as F

from actlake.plans import models


def test_segments_cover_every_user(spark, sf001):
    seg = models.user_segments_kmeans(spark, sf001, k=4)
    users = spark.read.parquet(f"{sf001}/activity_log.parquet").where("event_time IS NOT NULL AND user_id IS NOT NULL")
    assert seg.count() == users.select("user_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_propensity_scores_every_session(spark, sf001):
    scored = models.purchase_propensity_model(spark, sf001)
    sessions = spark.read.parquet(f"{sf001}/activity_log.parquet").where(
        "event_time IS NOT NULL AND user_session IS NOT NULL").select("user_session").distinct()
    assert scored.count() == sessions.count()
    bad = scored.where((F.col("purchase_probability") < 0) | (F.col("purchase_probability") > 1)).count()
    assert bad == 0


def test_session_features_do_not_look_ahead(spark):
    # Made-up sessions: "late" buys after the first minute, "early" within it.
    seen = [("late", "2024-01-01 15:30:00", "view", 1), ("late", "2024-01-01 15:30:50", "cart", 1), ("early", "2024-01-01 01:00:00", "purchase", 2)]
    later = [("late", "2024-01-01 15:32:00", "purchase", 1), ("late", "2024-01-01 15:33:00", "view", 3)]

    def features(rows):
        events = spark.createDataFrame(rows, "user_session string, t string, event_type string, product_id int").selectExpr(
            "*", "cast(t as timestamp) as event_time", "cast(5 as double) as price")
        return {r.user_session: r.asDict() for r in models.session_features(events).drop("end").collect()}

    before, after = features(seen), features(seen + later)
    assert (before["late"].pop("label"), after["late"].pop("label")) == (0, 1)
    assert before == after
    assert after["late"]["start_hour"] == 0 and not after["late"]["decided"]
    assert after["early"]["start_hour"] == 10 and after["early"]["decided"]


def test_propensity_ranks_buyers_first(spark):
    # Made-up sessions: nine of ten that fill a cart in the first minute buy later, one of ten others does.
    number = F.col("id")
    fills = number % 3 == 0
    sessions = spark.range(600).select(
        number.cast("string").alias("user_session"), fills.alias("fills"),
        F.when(number % 10 == 0, ~fills).otherwise(fills).alias("buys"),
        F.timestamp_seconds(1_700_000_000 + number * 3600).alias("start"),
    )
    steps = F.array(
        F.struct(F.lit("view").alias("event_type"), F.lit(0).alias("after")),
        F.struct(F.when(F.col("fills"), "cart").otherwise("view").alias("event_type"), F.lit(30).alias("after")),
        F.struct(F.when(F.col("buys"), "purchase").otherwise("view").alias("event_type"), F.lit(300).alias("after")),
    )
    events = sessions.select("user_session", "start", F.inline(steps)).select(
        "user_session", "event_type", F.lit(1).alias("product_id"), F.lit(5.0).alias("price"),
        (F.col("start") + F.make_interval(secs="after")).alias("event_time"))
    scored = models.purchase_propensity(events).collect()
    assert len(scored) == 600 and scored[0].test_auc > 0.8
    assert all(r.split is None for r in scored if r.is_open)


def test_recommendations_are_unseen_and_ranked(spark, sf001):
    recs = models.product_recommendations(spark, sf001, n=5)
    seen = spark.read.parquet(f"{sf001}/activity_log.parquet").where(
        "event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL "
        "AND event_type IN ('view', 'cart', 'purchase')").select("user_id", "product_id").distinct()
    assert recs.join(seen, ["user_id", "product_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("top"))
    assert per_user.where((F.col("n") > 5) | (F.col("n") != F.col("top"))).count() == 0


def test_segments_read_the_events_once(spark, sf001):
    from actlake.plans.models import user_segments_kmeans

    plan = user_segments_kmeans(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan
