"""Unordered pairs of items that occur together in a group.

Pairs come from a self-join on the group.  A group with k items yields k(k-1)/2
pairs, and a plain join on the group key computes all of them in one task.
Here each group is cut into blocks of items by hash; a group with k items gets
B = ceil(k / block_items) blocks, and block pair (i, j) is joined in its own
task.  Small groups keep B = 1 and cost exactly a plain self-join; a hot group's
pairs spread over B * B tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def pairs_in_groups(items: DataFrame, group: str, item: str, block_items: int = 2000) -> DataFrame:
    """Distinct (group, item_a, item_b) with item_a < item_b for items sharing a group."""
    distinct = items.select(group, item).where(F.col(group).isNotNull() & F.col(item).isNotNull()).distinct()
    sizes = distinct.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
    big = sizes.where(F.col("_k") > block_items).select(
        group, F.ceil(F.col("_k") / F.lit(block_items)).cast("int").alias("_b")
    )
    tagged = distinct.join(big, group, "left")
    tagged = tagged.withColumn("_b", F.coalesce(F.col("_b"), F.lit(1)))
    tagged = tagged.withColumn("_blk", F.pmod(F.xxhash64(F.col(item)), F.col("_b")).cast("int"))
    fan = F.explode(F.sequence(F.lit(0), F.col("_b") - 1))
    left = tagged.select(group, F.col("_blk").alias("_i"), fan.alias("_j"), F.col(item).alias("item_a"))
    right = tagged.select(group, fan.alias("_i"), F.col("_blk").alias("_j"), F.col(item).alias("item_b"))
    pairs = left.join(right, [group, "_i", "_j"]).where(F.col("item_a") < F.col("item_b"))
    return pairs.select(group, "item_a", "item_b")
