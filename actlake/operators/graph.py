"""Iterative graph algorithms as DataFrame jobs.

Both algorithms iterate joins and aggregations; the working frame is written
under the shared checkpoint folder every round or every few rounds, which cuts
the lineage so that plans stay small and a lost executor recomputes little.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actlake.session import ensure_checkpoint_dir, stored


def _cut(df: DataFrame, round_no: int, every: int) -> DataFrame:
    if round_no % every == 0:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def component_labels(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of an undirected graph: ``node`` and ``component``, the smallest node reachable.

    Alternates two steps that hang nodes on smaller neighbours until only stars are left: first every
    node links its larger neighbours to its smallest one, then its smaller neighbours and itself.  The
    rounds needed grow with the logarithm of the longest chain, and the loop ends only when a round
    changes nothing.  Nodes without an edge to another node are left out.
    """
    ends = [F.greatest(a, b).alias("u"), F.least(a, b).alias("v")]
    stars = stored(edges.select(*ends).where("u > v").distinct(), "stars")
    before = None
    while before != (now := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())):
        before = now
        both = stars.union(stars.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        stars = stored(smaller.select("e.*").where("u > v").distinct(), "stars")
    leaves = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.union(stars.select("v", "v").distinct())


def connected_components(memberships: DataFrame, node: str, link: str) -> DataFrame:
    """Components of nodes that share a link value, as ``node`` and ``component`` (the smallest node).

    Each link ties its nodes to its smallest one, so a link with many nodes makes no more edges than it
    has nodes.  Null nodes and links, and nodes that share no link with another, are left out.
    """
    pairs = memberships.select(F.col(node).alias("a"), F.col(link).alias("l")).dropna()
    smallest = pairs.groupBy("l").agg(F.min("a").alias("b"), F.max("a").alias("most")).where("b < most").select("l", "b")
    return component_labels(pairs.join(smallest, "l").select("a", "b")).withColumnRenamed("node", node)


def page_rank(edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
              rel_tol: float = 5e-4, checkpoint_every: int = 5) -> DataFrame:
    """Random-walk rank of a weighted directed graph (power iteration).

    rank(b) = (1 - d) / N + d * (sum over a->b of rank(a) * w(a, b) / W(a) + D / N),
    where W(a) is a's total out-weight and D the rank held by nodes without
    out-edges.  Each round costs one job: the new ranks, their L1 change and
    the next round's dangling mass come from one pass.  The remaining error
    after a round with L1 change delta is at most delta * d / (1 - d); rounds
    stop once that bound falls below ``rel_tol`` times the smallest possible
    rank, (1 - d) / N.  The change shrinks by the factor d each round, so the
    loop always ends.  Returns node, rank.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("a").agg(F.sum("w").alias("w_total"))
    norm = e.join(out_w, "a").select("a", "b", (F.col("w") / F.col("w_total")).alias("p")).checkpoint(eager=True)
    nodes = e.select(F.col("a").alias("node")).union(e.select(F.col("b").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("a").alias("node"), F.lit(True).alias("has_out")), "node", "left")
    nodes = nodes.select("node", F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out")).checkpoint(eager=True)
    stats = nodes.agg(F.count(F.lit(1)), F.count(F.when(~F.col("has_out"), 1))).collect()[0]
    n, n_dangling = int(stats[0]), int(stats[1])
    if n == 0:
        return spark.createDataFrame([], f"{src} int, rank double")
    tol = rel_tol * (1 - damping) / n * (1 - damping) / damping
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    dangling = n_dangling / n
    cached = ranks
    for round_no in count(1):
        contrib = norm.join(ranks.select(F.col("node").alias("a"), "rank"), "a").groupBy("b").agg(
            F.sum(F.col("p") * F.col("rank")).alias("in_rank")
        )
        nxt = ranks.join(contrib.withColumnRenamed("b", "node"), "node", "left").select(
            "node",
            "has_out",
            (
                F.lit((1 - damping) / n)
                + F.lit(damping) * (F.coalesce(F.col("in_rank"), F.lit(0.0)) + F.lit(dangling / n))
            ).alias("rank"),
            F.col("rank").alias("old"),
        )
        nxt = _cut(nxt, round_no, checkpoint_every)
        row = nxt.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum(F.when(~F.col("has_out"), F.col("rank")))
        ).collect()[0]
        delta, dangling = row[0] or 0.0, row[1] or 0.0
        cached.unpersist()
        cached = nxt
        ranks = nxt.drop("old")
        if delta < tol:
            break
    return ranks.select(F.col("node").alias(src), "rank")
