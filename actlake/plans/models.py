"""Models over shopper behaviour, trained with Spark ML on distributed features.

These have no single right answer; each plan documents its features and
settings, uses a fixed seed, and returns per-entity results that can be
checked for shape, coverage and held-out quality.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.functions.money import cents
from actlake.operators.matches import best_unseen_items
from actlake.operators.ordering import number_rows
from actlake.plans.common import has_type, is_type, kst_date, kst_hour
from actlake.session import stored
from actlake.sources.tables import activity_log, stored_events

SEED = 7


def user_features(events: DataFrame) -> DataFrame:
    """Per-user behaviour: activity counts by type, spend, active days, sessions and typical KST hour."""
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.count(F.when(is_type("view"), 1)).cast("double").alias("views"),
        F.count(F.when(is_type("cart"), 1)).cast("double").alias("carts"),
        F.count(F.when(is_type("purchase"), 1)).cast("double").alias("purchases"),
        F.coalesce(F.sum(F.when(is_type("purchase"), cents("price"))), F.lit(0)).cast("double").alias("spend_cents"),
        F.countDistinct(kst_date()).cast("double").alias("active_days"),
        F.approx_count_distinct("user_session").cast("double").alias("sessions"),
        F.avg(kst_hour()).alias("mean_hour"),
    )


def user_segments_kmeans(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Shopper segments from k-means on log-scaled, standardised behaviour features.

    Returns user_id, segment and the raw features, so segments can be profiled.  The features are
    stored once, since scaling, clustering and the result all read them.
    """
    feats = stored(user_features(stored_events(activity_log(spark, data_dir))), "user-features")
    cols = ["events", "views", "carts", "purchases", "spend_cents", "active_days", "sessions"]
    logged = feats.select("user_id", "mean_hour", *cols, *[F.log1p(c).alias(f"log_{c}") for c in cols])
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in cols] + ["mean_hour"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment", maxIter=30)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(logged)
    out = model.transform(logged)
    return out.select(
        "user_id", F.col("segment").cast("int"), *[F.col(c).cast("bigint").alias(c) for c in cols], "mean_hour"
    )


def session_features(events: DataFrame, early_seconds: int = 60) -> DataFrame:
    """Per-session features from the events of its first ``early_seconds``, as known when they have passed.

    ``label`` tells whether the session ever holds a purchase, and ``decided`` whether the early events
    already do.  The features of all other sessions don't depend on what comes later.
    """
    sessions = events.where(F.col("user_session").isNotNull())
    bounds = sessions.groupBy("user_session").agg(
        F.min("event_time").alias("start"),
        F.max("event_time").alias("end"),
        F.coalesce(F.max(has_type("purchase")).cast("int"), F.lit(0)).alias("label"),
    )
    early_end = F.col("start") + F.make_interval(secs=F.lit(early_seconds))
    early = sessions.join(bounds, "user_session").where(F.col("event_time") <= early_end)
    feats = early.groupBy("user_session").agg(
        F.count(F.when(is_type("view"), 1)).cast("double").alias("early_views"),
        F.count(F.when(is_type("cart"), 1)).cast("double").alias("early_carts"),
        F.count(F.when(is_type("remove_from_cart"), 1)).cast("double").alias("early_removes"),
        F.approx_count_distinct("product_id").cast("double").alias("early_products"),
        F.coalesce(F.avg(F.nanvl("price", F.lit(None))), F.lit(0.0)).alias("early_mean_price"),
        (F.count(F.when(is_type("purchase"), 1)) > 0).alias("decided"),
        F.min(F.when(F.col("event_time") == F.col("start"), kst_hour())).cast("double").alias("start_hour"),
    )
    return bounds.join(feats, "user_session")


def purchase_propensity(events: DataFrame, early_seconds: int = 60) -> DataFrame:
    """Probability that a session ends in a purchase, learned from its first minute.

    Sessions are split 80/20 by a hash of their id; a logistic regression is
    trained on the 80% and its area under the ROC curve on the rest is reported
    with every row.  Two kinds of session are in neither part, and their
    ``split`` is NULL: those that bought within the first minute, whose
    probability is 1, and open ones (last event within 30 minutes of the newest
    event, no purchase yet), whose outcome is unknown and which are there to be
    acted upon.  Where one outcome is missing from the training sessions, the
    probability is the share of buyers among them; without both outcomes in the
    other part, the area is NULL.
    """
    cols = ["early_views", "early_carts", "early_removes", "early_products", "early_mean_price", "start_hour"]
    feats = stored(session_features(events, early_seconds), "session-features")
    newest = feats.agg(F.max("end")).first()[0]
    is_open = (F.col("label") == 0) & (F.col("end") >= F.lit(newest) - F.expr("INTERVAL 30 MINUTES"))
    part = F.when(F.pmod(F.xxhash64("user_session"), F.lit(10)) < 8, F.lit("train")).otherwise(F.lit("test"))
    data = feats.withColumn("is_open", is_open).withColumn("split", F.when(~F.col("is_open") & ~F.col("decided"), part))
    sizes = {(r.split, r.label): r["count"] for r in data.where("split IS NOT NULL").groupBy("split", "label").count().collect()}
    auc = None
    if sizes.get(("train", 0)) and sizes.get(("train", 1)):
        assembler = VectorAssembler(inputCols=cols, outputCol="features")
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
        scored = Pipeline(stages=[assembler, lr]).fit(data.where(F.col("split") == "train")).transform(data)
        if sizes.get(("test", 0)) and sizes.get(("test", 1)):
            auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
                scored.where(F.col("split") == "test")
            )
        chance = vector_to_array("probability")[1]
    else:
        scored, chance = data, F.lit(1.0 if sizes.get(("train", 1)) else 0.0)
    return scored.select(
        "user_session",
        F.when(F.col("decided"), F.lit(1.0)).otherwise(chance).alias("purchase_probability"),
        F.col("label").cast("int").alias("purchased"),
        "is_open",
        "split",
        F.lit(auc).cast("double").alias("test_auc"),
    )


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a purchase in every session of the activity log, to act upon the open ones."""
    return purchase_propensity(stored_events(activity_log(spark, data_dir)))


EVENT_WEIGHTS = {"view": 1.0, "cart": 3.0, "purchase": 5.0}


def product_recommendations(spark: SparkSession, data_dir: str, n: int = 10, rank: int = 16) -> DataFrame:
    """Ten unseen products per user from implicit-feedback ALS over views, carts and purchases.

    Interactions are weighted view 1, cart 3, purchase 5.  User ids may exceed
    the 32-bit range ALS needs, so users get dense indexes from a distributed
    ranking.  Seen products are left out before each user's best n are taken,
    so n remain whenever the catalogue allows.
    """
    log = activity_log(spark, data_dir).where(
        F.col("event_time").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    w = F.lit(0.0)
    for kind, weight in EVENT_WEIGHTS.items():
        w = F.when(is_type(kind), F.lit(weight)).otherwise(w)
    inter = stored_events(log).groupBy("user_id", "product_id").agg(F.sum(w).alias("strength"))
    inter = inter.where(F.col("strength") > 0)
    users = number_rows(inter.select("user_id").distinct(), [F.col("user_id").asc()], position="user_ix")
    users = users.withColumn("user_ix", F.col("user_ix").cast("int")).persist()
    ratings = inter.join(users, "user_id").persist()
    als = ALS(
        userCol="user_ix", itemCol="product_id", ratingCol="strength", implicitPrefs=True, rank=rank,
        maxIter=10, regParam=0.1, alpha=10.0, seed=SEED, coldStartStrategy="drop",
    )
    model = als.fit(ratings)
    seen = ratings.select(F.col("user_ix").alias("user"), F.col("product_id").alias("item"))
    recs = best_unseen_items(model.userFactors, model.itemFactors, seen, n)
    return recs.join(users, F.col("user") == F.col("user_ix")).select(
        "user_id", "rank", F.col("item").alias("product_id"), F.col("score").cast("double")
    )
