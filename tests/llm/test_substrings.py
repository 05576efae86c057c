import random
from collections import Counter
from hashlib import sha256

import pytest

from actlake.llm import substrings


def brute_force(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + window] for t in data for i in range(len(t) - window + 1))
    found = []
    for t in data:
        gone = [False] * (len(t) + 1)
        for i in range(len(t) - window + 1):
            if seen[t[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        kept = bytes(b for b, g in zip(t, gone) if not g)
        found.append((len(t), sum(gone), sum(a and not b for a, b in zip(gone, gone[1:])), sha256(kept).hexdigest()))
    return found


def made_up(seed):
    draw = random.Random(seed)
    text = lambda n: "".join(draw.choice("abé") for _ in range(n))
    passages = [text(draw.randint(30, 120)) for _ in range(6)]
    texts = ["".join(draw.choice([text(draw.randint(1, 60)), draw.choice(passages)]) for _ in range(draw.randint(0, 8))) for _ in range(40)]
    return texts + texts[:3] + [None, "", "x" * 300, "x" * 41, "xy" * 40, "b" * 39, "q" * 40]


@pytest.mark.parametrize("seed,most", [(1, 20_000), (2, 1)])
def test_matches_brute_force(spark, monkeypatch, seed, most):
    monkeypatch.setattr(substrings, "BUCKET_STRETCHES", most)
    monkeypatch.setattr(substrings, "_SLICE", 150)
    texts = made_up(seed)
    frame = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string").repartition(3)
    rows = {r.doc_id: r for r in substrings.without_repeats(frame, window=40, landmark=8).collect()}
    assert len(rows) == len(texts)
    assert [(rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, rows[i].kept_sha256) for i in range(len(texts))] == brute_force(texts, 40)


def test_suffix_buckets_match_counting():
    draw = random.Random(4)
    for window in (25, 40, 66):
        texts = [bytes(draw.choices(b"ab", k=draw.randint(0, 50)) + [97] * draw.randint(0, 90)) for _ in range(12)]
        texts += [t[draw.randint(0, 9):] for t in texts]
        seen = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
        for text, found in zip(texts, substrings.repeated_windows(texts, window)):
            assert found.tolist() == [seen[text[i:i + window]] > 1 for i in range(len(text) - window + 1)]


def test_repeated_rows_and_empty_table(spark):
    row = (1, "abcdefghij" * 5 + "0123456789" * 5)
    frame = spark.createDataFrame([row, row, (None, "unique" + "z" * 30)], "doc_id long, text string")
    found = substrings.without_repeats(frame, window=40, landmark=8)
    assert sorted((r.n_removed, r.text) for r in found.collect()) == [(0, "unique" + "z" * 30), (100, ""), (100, "")]
    assert substrings.without_repeats(frame.limit(0)).count() == 0
