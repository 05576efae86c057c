import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from actlake.llm import prefixes
from actlake.llm.prefixes import prefix_tree


def _by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes from a dictionary of beginnings."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [a for a in below if not any(b[:-1] == a for b in below if b)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _made_up(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations of few different turns, so that beginnings repeat; many are equal, and some are long."""
    rng = random.Random(seed)
    turns = [("user", "é"), ("user", ""), ("assistant", "ok"), ("", "a" * 30), ("user", "ok")]
    made = {i: rng.choices(turns, weights=(9, 1, 1, 1, 1), k=rng.choice((0, 1, 2, 3, 5, 40))) for i in range(n)}
    return made | {n + i: turns[:2] for i in range(n)}


def _tree(spark, conversations):
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(c, "x") for c in conversations], "conv_id long, path string")
    return sorted(map(tuple, prefix_tree(turns, ids).collect()), key=repr)


@pytest.mark.parametrize("size", [3, 60, 500_000])
def test_nodes_match_a_dictionary_of_beginnings_for_any_cut_into_ranges(spark, monkeypatch, size):
    monkeypatch.setattr(prefixes, "RANGE_SIZE", size)
    monkeypatch.setattr(prefixes, "JOINED_IDS", 7)
    conversations = _made_up(120, size)
    assert _tree(spark, conversations) == _by_hand(conversations)


def test_odd_rows(spark):
    assert _tree(spark, {5: []}) == _by_hand({5: []})
    assert _tree(spark, {1: [("user", "a")] * 2, 2: [("user", "a")]}) == _by_hand({1: [("user", "a")] * 2, 2: [("user", "a")]})
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree(none).isEmpty()
    # Made up for the test: a null turn comes first, and a row without conv_id counts nowhere.
    rows = spark.createDataFrame([(1, 0, "user", "b"), (1, None, None, None), (None, 0, "user", "b")], none.schema)
    assert sorted(map(tuple, prefix_tree(rows).collect()), key=repr) == _by_hand({1: [("", ""), ("user", "b")]})


def test_role_and_text_are_kept_apart(spark):
    rows = spark.createDataFrame([(1, 0, "user", "1:a"), (2, 0, "user1", ":a")], "conv_id long, turn int, role string, text string")
    assert prefix_tree(rows).where(F.col("depth") == 1).count() == 2
