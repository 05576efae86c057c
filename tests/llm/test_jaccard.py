import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from actlake.llm import jaccard, words


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(docs):
    sets, label = {i: shingles(t) for i, t in docs}, {i: i for i, _ in docs}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while any(label[a] != label[b] for a, b in linked):
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return {(i, len(s), label[i]) for i, s in sets.items()}


def made_up(seed, copies, passages=True):
    draw = random.Random(seed)
    word = lambda: f"w{draw.randint(0, 400)}"
    bases = [[word() for _ in range(draw.randint(3, 120))] for _ in range(12)]
    shared, texts = [word() for _ in range(30)], []
    for base in bases:
        for _ in range(draw.randint(1, copies)):
            text = list(base)
            for _ in range(draw.randint(0, max(1, len(text) // 25))):
                text[draw.randrange(len(text))] = word()
            texts.append(" ".join(text[draw.randint(0, 3):] + shared * (passages and draw.random() < 0.3)))
    odd = [None, "", " \n", "One two", "one  TWO", "one two three", "a b c d e", "a b c d e f", "x " * 3000, "x " * 20]
    texts += odd
    draw.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("seed,tree_sets", [(1, 2000), (2, 2)])
def test_groups_match_brute_force(spark, monkeypatch, seed, tree_sets):
    monkeypatch.setattr(jaccard, "TREE_SETS", tree_sets)
    docs = made_up(seed, 14)
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n int").repartition(3)
    assert {tuple(r) for r in jaccard.similar_groups(frame).collect()} == brute_force(docs)


def test_tree_finds_the_groups_of_all_pairs():
    draw = random.Random(9)
    import numpy as np

    for _ in range(30):
        base = draw.sample(range(200), 30)
        sets = [np.array(sorted(set(draw.sample(base, draw.randint(22, 30)) + draw.sample(range(200), draw.randint(0, 6))))) for _ in range(25)]
        tree = jaccard.PrefixTree(75)
        for s in sets:
            tree.add(s)
        similar = lambda a, b: 100 * len({*a} & {*b}) >= 75 * len({*a} | {*b})
        assert all(similar(sets[a], sets[b]) for a, b in tree.links)
        for a in range(len(sets)):
            for b in range(a):
                if similar(sets[a], sets[b]):
                    assert tree._group(a) == tree._group(b)


def test_empty_table_and_rows_without_id(spark):
    frame = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert jaccard.similar_groups(frame.limit(0)).count() == 0
    assert sorted(r.component_id for r in jaccard.similar_groups(frame).collect() if r.doc_id) == [1, 1, 1]


def test_texts_stay_in_place_while_few_have_a_partner(spark, monkeypatch):
    plans, stored = {}, jaccard.stored

    def noted(frame, name):
        plans[name] = frame._jdf.queryExecution().executedPlan().toString()
        return stored(frame, name)

    monkeypatch.setattr(jaccard, "stored", noted)
    docs = made_up(3, 4)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {tuple(r) for r in jaccard.similar_groups(frame).collect()} == brute_force(docs)
    assert "BroadcastHashJoin" in plans["ngram-sets"] and "SortMergeJoin" not in plans["ngram-sets"]


def test_a_large_batch_is_taken_in_slices_without_losing_a_row():
    batches = [pa.record_batch({"doc_id": pa.array(range(n), pa.int64())}) for n in (1_300, 0, 1, 500)]
    slices = list(words.small_batches(iter(batches)))
    assert max(b.num_rows for b in slices) == words.SMALL_ROWS
    assert pa.Table.from_batches(slices) == pa.Table.from_batches(batches)


def test_no_task_counts_much_more_than_its_share(spark):
    buckets = spark.range(jaccard._bucket_count(500_000_000, 51)).select(F.col("id").cast("int").alias("bucket"))
    sizes = [r["count"] for r in buckets.repartition(51, "bucket").groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 2.5 * sum(sizes) / 51
