"""Exact search for the best unseen items."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from actlake.operators import matches


@pytest.mark.parametrize("head", [7, 10_000])
def test_best_unseen_items_equal_a_full_comparison(spark, monkeypatch, head):
    monkeypatch.setattr(matches, "HEAD_ITEMS", head)
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(40, 4)).astype(np.float32), rng.normal(size=(300, 4)).astype(np.float32)
    users[0] = 0
    seen = {(u, i) for u in range(40) for i in rng.choice(300, 5 * u, replace=False).tolist()} | {(39, i) for i in range(296)}
    frame = lambda vectors: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id int, features array<float>")
    found = matches.best_unseen_items(frame(users), frame(items), spark.createDataFrame(sorted(seen), "user int, item int"), 10).collect()
    scores = users @ items.T
    for u in range(40):
        own = sorted((r for r in found if r.user == u), key=lambda r: r["rank"])
        left = [i for i in range(300) if (u, i) not in seen]
        assert not {r.item for r in own} - set(left) and len({r.item for r in own}) == len(own)
        assert np.allclose([r.score for r in own], np.sort(scores[u, left])[::-1][:10], atol=1e-5)


def test_each_user_is_compared_with_few_of_the_short_vectors(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(matches, "HEAD_ITEMS", 20)
    monkeypatch.setattr(matches, "stored", lambda frame, name: compared.append((name, frame)) or frame)
    items = spark.createDataFrame([(i, [10.0 if i < 20 else 0.1, 0.0]) for i in range(500)], "id int, features array<float>")
    users = spark.createDataFrame([(i, [1.0, 0.5]) for i in range(30)], "id int, features array<float>")
    seen = spark.createDataFrame([(1, 2)], "user int, item int")
    assert matches.best_unseen_items(users, items, seen, 10).count() == 300
    packs = dict(compared)
    assert packs["user-packs"].join(packs["item-packs"], F.col("length") >= F.col("reach")).count() == 0
