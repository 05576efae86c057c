import random

import numpy as np
import pytest

from actlake.llm import toxicity

# Invented words stand for insults here.
BAD = ["gruzzo", "flimbak", "snorvex", "plokket"]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(1)
    made = []
    for i in range(600):
        words = [f"w{draw.randint(0, 300)}" for _ in range(draw.randint(5, 80))]
        if i % 6 == 0:
            words[1:1] = [draw.choice(BAD) + draw.choice(["", "s", "ing"]) for _ in range(2)]
        made.append((i, " ".join(words), int(i % 6 == 0)))
    return made


def test_held_out_accuracy(spark, rows):
    docs = spark.createDataFrame([(i, t, 0.3) for i, t, _ in rows] + [(9001, None, None), (9002, "", 0.1), (9003, "word " * 50_000 + "GRUZZO snorvex", 0.1)], "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(None, 1), (1, None), (7777, 1)], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, toxicity.fit(docs, labels)).collect()}
    held_out = [(scored[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0]
    assert np.mean(held_out) > 0.97
    assert scored[9001] == scored[9002] < 0.5 < scored[9003]


def test_wide_vocabularies_are_learned_whole(spark):
    # Invented words stand for insults here too; each is in four toxic documents and has three starts.
    bad = [f"{i:03}" + "".join(chr(97 + i * k % 26) for k in (3, 5, 7, 11)) + "x" for i in range(200)]
    made = [(i, f"plain words w{i % 7} {bad[i % 200] if i < 800 else ''}", int(i < 800)) for i in range(2_400)]
    docs = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(i, f"plain words w{i % 7} {w}") for i, w in enumerate(bad)], "doc_id long, text string")
    scores = [r.toxicity for r in toxicity.with_toxicity(asked, toxicity.fit(docs, docs.select("doc_id", "toxic"))).collect()]
    assert min(scores) > 0.5


def test_label_model_discounts_repeating_voters():
    draw = np.random.default_rng(2)
    truth = draw.random(4000) < 0.2
    good = [np.where(truth, draw.random(4000) < 0.7, draw.random(4000) < 0.01) for _ in range(5)]
    noise = draw.random(4000) < 0.05
    votes = np.array([*good, *[noise] * 4], dtype=np.float32).T
    known = np.where(draw.random(4000) < 0.1, truth, np.nan)
    posterior = toxicity.label_model(votes, known)
    assert np.mean((posterior > 0.5) == truth) > 0.97


@pytest.mark.parametrize("label", [None, 0, 1])
def test_labels_of_one_kind_or_none(spark, label):
    docs = spark.createDataFrame([(i, "some words") for i in range(5)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i in range(5)], "doc_id long, toxic int")
    scores = {r.toxicity for r in toxicity.with_toxicity(docs, toxicity.fit(docs, labels)).collect()}
    assert len(scores) == 1 and (scores.pop() > 0.5) == (label == 1)
    assert toxicity.with_toxicity(docs.limit(0), toxicity.fit(docs.limit(0), labels.limit(0))).count() == 0
