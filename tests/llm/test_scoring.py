import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from actlake.llm import scoring

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.fixture(params=[(10_000_000, 1_000_000), (60, 30), (10_000_000, 30), (1, 1)])
def rarity(request, monkeypatch):
    """With every word and pair in the automaton, with most of them outside it, with most pairs outside, and with all outside."""
    monkeypatch.setattr(scoring, "WORD_RARITY", request.param[0])
    monkeypatch.setattr(scoring, "PAIR_RARITY", request.param[1])
    monkeypatch.setattr(scoring, "PAIR_SAMPLE", 1)


def brute_force(training, text):
    counts = Counter(t for x in training for t in tokens_of(x))
    total, distinct = sum(counts.values()), len(counts)
    own = lambda w: (counts[w] - 0.7) / total if counts[w] else 0.7 * distinct / total
    pairs = Counter((a, b) for x in training for a, b in zip(tokens_of(x), tokens_of(x)[1:]))
    asked = tokens_of(text)
    score = math.log10(own(asked[0]))
    for before, word in zip(asked, asked[1:]):
        score += math.log10((pairs[before, word] + scoring.SMOOTHING * own(word)) / (counts[before] + scoring.SMOOTHING))
    base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in asked)
    return len(asked), sum(counts[w] > 0 for w in asked), total, base, score


def scored(spark, training, asked, extra="k"):
    """Scores of texts under a model of others."""
    rows = [(i, t, i >= len(asked), extra) for i, t in enumerate([*asked, *training])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, trains boolean, group string")
    found = scoring.with_scores(documents.repartition(3), F.col("trains")).where("not trains").orderBy("doc_id")
    assert found.columns == ["doc_id", "trains", "group", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return found.collect()


def test_matches_brute_force(spark, rarity):
    draw = random.Random(2)
    text = lambda: " ".join(draw.choice("the The of x of é cat sat mat on a zz".split(" ")) + draw.choice(["", "", ",", str(draw.randint(0, 9))]) for _ in range(draw.randint(0, 12)))
    training = [text() for _ in range(80)] + [None, "", "the cat sat " * 30]
    asked = training[-5:] + [text() for _ in range(20)] + ["never seen words", "the cat " * 200, "never never never"]
    got = scored(spark, training, asked)
    assert len(got) == len(asked)
    for row, t in zip(got, asked):
        want = brute_force(training, t)
        assert (row.n_tokens, row.n_known, row.train_tokens, row.group) == (*want[:3], "k")
        assert (row.base_score, row.score) == pytest.approx(want[3:])


def test_groups_are_whole_across_batches(spark, monkeypatch):
    for name, value in (("WORD_RARITY", 1), ("PAIR_RARITY", 1), ("BUCKET_TOKENS", 40)):
        monkeypatch.setattr(scoring, name, value)
    training = [f"w{i % 7} w{i % 5} w{i % 3}" for i in range(200)]
    asked = ["w1 w1 w1", "w6 w4 w2", "w2 unseen w0"]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = scored(spark, training, asked)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.score for r in got] == pytest.approx([brute_force(training, t)[4] for t in asked])


def test_texts_spread_over_blocks_and_buckets(spark, monkeypatch):
    for name, value in (("WORD_RARITY", 1), ("PAIR_RARITY", 1), ("BUCKET_TOKENS", 40), ("BLOCK_BITS", 2)):
        monkeypatch.setattr(scoring, name, value)
    training = [f"w{i % 7} w{i % 5} w{i % 3}" for i in range(60)]
    got = scored(spark, training, training)
    assert [r.score for r in got] == pytest.approx([brute_force(training, t)[4] for t in training])


def test_buckets_send_rows_per_block_of_texts(spark, monkeypatch):
    sent = []
    gathered = scoring._gathered
    monkeypatch.setattr(scoring, "_gathered", lambda packed, *rest: sent.append(packed) or gathered(packed, *rest))
    for name, value in (("WORD_RARITY", 1), ("PAIR_RARITY", 1), ("BUCKET_TOKENS", 300)):
        monkeypatch.setattr(scoring, name, value)
    texts = [f"w{i} w{i % 11} w{i % 13}" for i in range(300)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert scoring.with_scores(documents, F.lit(True)).count() == 300
    to_buckets, to_texts = sent
    assert to_texts.count() == to_buckets.select("bucket").distinct().count() > 1


def test_probabilities_add_up_to_one(spark):
    words = ["a", "b", "c", "d", "unseen"]
    rows = scored(spark, ["a b a b a c", "a b", "b b a d"], ["", *words, *(f"a {w}" for w in words)])
    score = [r.score for r in rows]
    end, alone, after = 10 ** score[0], score[1:6], score[6:]
    counts = {"a": 5, "b": 5, "c": 1, "d": 1}
    own = [(counts[w] - 0.7) / 15 if w in counts else 0.7 * 5 / 15 for w in words]
    assert end + sum(own) == pytest.approx(1)
    steps = [10 ** (pair - word) * p / own[0] for pair, word, p in zip(after, alone, own)]
    to_end = 10 ** alone[0] / own[0]
    assert to_end + sum(steps) == pytest.approx(1)


def test_without_documents_or_training(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert scoring.with_scores(empty, F.lit(True)).count() == 0
    (row,) = scored(spark, [], ["word"])
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (2, 0, 0, 0.0, 0.0)


def test_repeated_rows_and_clashing_names(spark):
    documents = spark.createDataFrame([(1, "a b", 5.0, 1, 2), (1, "a b", 5.0, 1, 2), (None, None, None, None, None)], "doc_id long, text string, score double, _row int, _kept int")
    rows = scoring.with_scores(documents, F.col("doc_id") == 1).collect()
    want = brute_force(["a b", "a b"], "a b")
    assert sorted(((r.doc_id or 0, r._row, r._kept, r.n_tokens) for r in rows), key=str) == [(0, None, None, 1), (1, 1, 2, 3), (1, 1, 2, 3)]
    assert [r.score for r in rows if r.doc_id] == pytest.approx([want[4]] * 2)
