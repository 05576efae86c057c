import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from actlake.operators.graph import connected_components, page_rank
from actlake.operators.pairs import pairs_in_groups
from actlake.operators.relational import limit_rows
from actlake.operators.sequences import with_previous
from actlake.operators.sessions import sessionize
from actlake.plans import products, users
from tests.compare import duck


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for n, link in pairs:
        by_link.setdefault(link, []).append(n)
    for nodes in by_link.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), set()).add(n)
    return {n: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for n in c}


def test_components_match_union_find(spark):
    pairs = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (5, "e"), (6, "e"), (7, "e"), (9, "z"), (9, "a")]
    df = spark.createDataFrame(pairs, "u long, s string")
    comp = connected_components(df, "u", "s")
    got = {r.u: r.component for r in comp.collect()}
    want = union_find(pairs)
    assert {n: c for n, (c, _) in want.items()} == got


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i * 7919 % 5003, s) for i in range(500) for s in (i, i + 1)], "u long, s long")
    assert {r.component for r in connected_components(chain, "u", "s").collect()} == {0}
    assert connected_components(chain.limit(0), "u", "s").count() == 0


def test_user_components_on_real_rows(spark, odd):
    log = pd.read_parquet(f"{odd}/activity_log.parquet")
    log = log.dropna(subset=["user_id", "user_session"])
    want = union_find(list(zip(log.user_id.astype("int64"), log.user_session)))
    got = {r.user_id: (r.component_id, r.component_size) for r in users.user_session_components(spark, odd).collect()}
    assert got == want


def numpy_rank(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[ix[b], ix[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dang = r[out == 0].sum()
        r = (1 - d) / n + d * (m @ np.divide(r, out, out=np.zeros(n), where=out > 0) + dang / n)
    return dict(zip(nodes, r))


def test_page_rank_matches_power_iteration(spark):
    edges = [(1, 2, 1), (2, 3, 2), (3, 1, 1), (3, 4, 1), (5, 4, 3), (4, 6, 1)]
    df = spark.createDataFrame(edges, "a int, b int, w long")
    got = {r.a: r.rank for r in page_rank(df, "a", "b", "w").collect()}
    want = numpy_rank(edges)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) / want[k] < 1e-4
    assert abs(sum(got.values()) - 1) < 1e-6


def test_transition_rank_on_real_rows(spark, sf001):
    con = duck(sf001)
    steps = con.execute("""
        WITH s AS (SELECT DISTINCT user_session, event_time, product_id, event_type FROM activity_log
                   WHERE event_time IS NOT NULL AND user_session IS NOT NULL AND product_id IS NOT NULL),
             l AS (SELECT lag(product_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id, event_type) AS a,
                          product_id AS b FROM s)
        SELECT a, b, count(*) FROM l WHERE a IS NOT NULL AND a <> b GROUP BY ALL""").fetchall()
    want = numpy_rank(steps)
    got = {r.product_id: r.rank for r in products.product_transition_rank(spark, sf001).collect()}
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) / want[k] < 1e-3


def test_with_previous_and_pairs_on_a_hot_group(spark):
    rows = [("g", i, i % 7) for i in range(500)] + [("h", 1, 1), ("h", 2, 2)]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    prev = {(r.g, r.t): r.prev_v for r in with_previous(df, ["g"], ["t"], ["v"], num_partitions=7).collect()}
    for g, t, v in rows:
        earlier = [x for x in rows if x[0] == g and x[1] < t]
        assert prev[(g, t)] == (max(earlier, key=lambda x: x[1])[2] if earlier else None)
    items = spark.createDataFrame([("s", i) for i in range(60)] + [("t", 1), ("t", 2)], "s string, p int")
    pairs = pairs_in_groups(items, "s", "p", block_items=7)
    assert pairs.count() == 60 * 59 // 2 + 1
    assert pairs.distinct().count() == pairs.count()


def test_previous_rows_with_missing_values_and_across_empty_ranges(spark):
    rows = [(None, 1, None), (None, 2, 5), ("g", None, 3), ("g", 1, None), ("g", 2, 4), ("h", 1, 6)]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    want = {(None, 1): None, (None, 2): None, ("g", None): None, ("g", 1): 3, ("g", 2): None, ("h", 1): None}
    for parts in (1, 3, 20):
        assert {(r.g, r.t): r.prev_v for r in with_previous(df, ["g"], ["t"], ["v"], parts).collect()} == want
    assert with_previous(df.limit(0), ["g"], ["t"], ["v"]).count() == 0


def test_first_rows_are_the_same_by_either_way_and_nothing_stays_cached(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"))
    cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    for top_rows in (10, 1000):
        got = limit_rows(df, [F.col("v").asc()], 300, top_rows).collect()
        assert sorted((r.position, r.v) for r in got) == [(i, i) for i in range(300)]
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == cached


def test_sessionize_strict_and_inclusive_gaps(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    times = [0, 1800, 3601, 3601, 10000]
    df = spark.createDataFrame([(1, t0 + dt.timedelta(seconds=s)) for s in times], "u long, t timestamp")
    strict = sorted((r.session_no, r.events) for r in sessionize(df, "u", "t", 1800, strict=True).collect())
    assert strict == [(1, 2), (2, 2), (3, 1)]
    loose = sorted((r.session_no, r.events) for r in sessionize(df, "u", "t", 1800, strict=False).collect())
    assert loose == [(1, 1), (2, 1), (3, 2), (4, 1)]


def test_approx_percentiles_rank_bounds(spark, sf001):
    con = duck(sf001)
    prices = {}
    for cid, price in con.execute(
        "SELECT category_id, price FROM (SELECT DISTINCT * FROM activity_log WHERE event_time IS NOT NULL) "
        "WHERE category_id IS NOT NULL AND price IS NOT NULL").fetchall():
        prices.setdefault(cid, []).append(price)
    for r in products.approx_price_percentiles(spark, sf001).collect():
        ps = sorted(prices[r.category_id])
        n = len(ps)
        assert r.events == n and r.p50 <= r.p90 <= r.p99
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, p in enumerate(ps) if p == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
