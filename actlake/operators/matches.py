"""The items whose vectors give the largest inner products with each user's vector."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actlake.session import stored

#: Items with the longest vectors that every user is compared with first.
HEAD_ITEMS = 10_000
#: Users whose scores for a pack of items are held at once.
_ROWS = 128


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(size, -1)


def _packed(vectors: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Rows with similar values of ``order`` in packs: the columns' bytes, the least and the largest ``order``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = [_matrix(c, batch.num_rows) if pa.types.is_list(c.type) else c.to_numpy(zero_copy_only=False) for c in batch.columns]
                ends = [values[0].min(), values[0].max()]
                yield pa.RecordBatch.from_arrays([*(pa.array([e], pa.float64()) for e in ends), *(pa.array([v.tobytes()], pa.binary()) for v in values[1:])], names=["low", "high", *columns])

    ranged = vectors.select(order, *columns).repartitionByRange(order).sortWithinPartitions(order)
    return ranged.mapInArrow(run, "low double, high double, " + ", ".join(f"{c} binary" for c in columns))


def best_unseen_items(users: DataFrame, items: DataFrame, seen: DataFrame, n: int) -> DataFrame:
    """The ``n`` items with the largest inner products per user, without those that the user has seen.

    ``users`` and ``items`` have an int ``id`` and ``features``, ``seen`` has ``user`` and ``item``.  Returns
    user, item, score and rank.  Comparing each user with the items of the longest vectors gives a score to beat.
    An inner product is at most the product of both lengths, so only items with long enough vectors are
    compared after that; packs of users and items of like reach and length leave out most of the others.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    items = stored(items.select("id", "features", length.alias("length")), "item-vectors")
    head = items.orderBy(F.desc("length"), "id").limit(HEAD_ITEMS).toArrow().combine_chunks()
    if not head.num_rows:
        return users.sparkSession.createDataFrame([], "user int, item int, score float, rank int")
    ids = head["id"].to_numpy()
    order = np.argsort(ids)
    shared = users.sparkSession.sparkContext.broadcast((ids[order], _matrix(head["features"].combine_chunks(), len(ids))[order]))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                scores = _matrix(part.column(1), part.num_rows) @ vectors.T
                for row, known in zip(scores, part.column(3)):
                    known = np.asarray(known.values) if known.is_valid else ids[:0]
                    place = np.minimum(np.searchsorted(ids, known), len(ids) - 1)
                    row[place[ids[place] == known]] = -np.inf
                best = np.argpartition(-scores, min(n, len(ids)) - 1, axis=1)[:, :n]
                found = np.take_along_axis(scores, best, axis=1)
                beat = found.min(axis=1) if len(ids) >= n else np.full(part.num_rows, -np.inf, np.float32)
                # Scores are rounded, so the reach is set a little lower than their bound.  Nothing beats a score of 0 without a length.
                own = part.column(2).to_numpy()
                reach = np.where((own == 0) & (beat >= 0), np.inf, beat / np.maximum(own, 1e-30) * np.where(beat > 0, 0.9999, 1.0001))
                lists = [pa.array(list(x), pa.list_(t)) for x, t in ((ids[best], pa.int32()), (found, pa.float32()))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(beat), pa.array(reach.astype(np.float64)), *lists], names=["id", "features", "beat", "reach", "items", "scores"])

    known = seen.groupBy(F.col("user").alias("id")).agg(F.collect_list("item").alias("known"))
    asked = users.select("id", "features", length.alias("length")).join(known, "id", "left").select("id", "features", "length", "known")
    asked = stored(asked.mapInArrow(first, "id int, features array<float>, beat float, reach double, items array<int>, scores array<float>"), "scores-to-beat")
    top = asked.select(F.col("id").alias("user"), F.explode(F.arrays_zip("items", "scores")).alias("r")).select("user", F.col("r.items").alias("item"), F.col("r.scores").alias("score")).where(F.col("score") > float("-inf"))

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, features, beat, item, others in zip(*(c.to_pylist() for c in batch.columns)):
                own, item, beat = np.frombuffer(own, np.int32), np.frombuffer(item, np.int32), np.frombuffer(beat, np.float32)
                features, others = (np.frombuffer(x, np.float32).reshape(size, -1) for x, size in ((features, len(own)), (others, len(item))))
                for at in range(0, len(own), _ROWS):
                    scores = features[at:at + _ROWS] @ others.T
                    row, column = np.divmod(np.flatnonzero(scores > beat[at:at + _ROWS, None]), len(item))
                    yield pa.RecordBatch.from_arrays([pa.array(own[at + row]), pa.array(item[column]), pa.array(scores[row, column])], names=["user", "item", "score"])

    user_packs = _packed(asked, "reach", ["id", "features", "beat"]).select(F.col("low").alias("reach"), "id", "features", "beat")
    others = items.join(F.broadcast(users.sparkSession.createDataFrame([(int(i),) for i in ids], "id int")), "id", "left_anti")
    item_packs = _packed(others, "length", ["id", "features"]).select(F.col("high").alias("length"), F.col("id").alias("item"), F.col("features").alias("others"))
    pairs = stored(user_packs, "user-packs").join(stored(item_packs, "item-packs"), F.col("length") >= F.col("reach"))
    more = pairs.select("id", "features", "beat", "item", "others").mapInArrow(rest, "user int, item int, score float")
    found = top.unionByName(more.join(seen.select("user", "item"), ["user", "item"], "left_anti"))
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return found.withColumn("rank", place.cast("int")).where(F.col("rank") <= n)
