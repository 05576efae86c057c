"""Sessionizing events by inactivity gaps.

Events of one user form a session until a gap longer than the limit.  A plain
window over each user's whole history would put a crawler's millions of
events into one task.  Instead time is cut into buckets as wide as the gap:
an event's predecessor within the gap can only lie in its own bucket or the
one before, so ``lag`` runs per (user, bucket) and the previous bucket's last
time comes from a small per-bucket table.  Session numbers are running counts
of session starts, again carried across buckets through the per-bucket table,
whose size grows with the time span, not with the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, user: str, time: str, gap_seconds: int, strict: bool = True,
               weight: str | None = None) -> DataFrame:
    """Number each user's sessions from 1 in time order.

    ``events`` has ``user``, ``time`` and optionally a ``weight`` column (event
    count per row, default 1).  A new session starts when the time since the
    user's previous event exceeds ``gap_seconds`` (``strict``) or reaches it
    (not ``strict``).  Events at the same time share a session.  Returns one
    row per session: user, session_no, session_start, session_end, events.
    """
    gap = int(gap_seconds) * 1_000_000
    w_col = F.col(weight) if weight else F.lit(1)
    times = events.groupBy(user, time).agg(F.sum(w_col).cast("bigint").alias("_n"))
    times = times.withColumn("_us", F.unix_micros(F.col(time))).withColumn(
        "_bucket", F.floor(F.col("_us") / F.lit(gap)).cast("bigint")
    )
    in_bucket = Window.partitionBy(user, "_bucket").orderBy("_us")
    times = times.withColumn("_prev", F.lag("_us").over(in_bucket))
    last_of_bucket = times.groupBy(user, "_bucket").agg(F.max("_us").alias("_prev_bucket_last"))
    last_of_bucket = last_of_bucket.withColumn("_bucket", F.col("_bucket") + 1)
    times = times.join(last_of_bucket, [user, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    far = (F.col("_us") - prev > gap) if strict else (F.col("_us") - prev >= gap)
    times = times.withColumn("_start", F.when(prev.isNull() | far, 1).otherwise(0))
    starts = times.groupBy(user, "_bucket").agg(F.sum("_start").alias("_starts"))
    before = Window.partitionBy(user).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_offset", F.coalesce(F.sum("_starts").over(before), F.lit(0)))
    times = times.join(starts.select(user, "_bucket", "_offset"), [user, "_bucket"])
    running = Window.partitionBy(user, "_bucket").orderBy("_us").rowsBetween(Window.unboundedPreceding, 0)
    times = times.withColumn("session_no", (F.col("_offset") + F.sum("_start").over(running)).cast("int"))
    return times.groupBy(user, "session_no").agg(
        F.min(time).alias("session_start"), F.max(time).alias("session_end"), F.sum("_n").cast("bigint").alias("events")
    )
