import random

import numpy as np

from actlake.llm import language


def test_gradients_match_differences():
    tagger = language.ByteTagger(["a", "b", "c"], width=3)
    tagger.weights = [w.astype(np.float64) for w in tagger.weights]
    rows, _, lengths = language.segments([b"some text", b"xy", b"longer text here"], size=8)
    labels = np.array([0, 1, 2, 0, 1])[:len(rows)]
    _, slopes = tagger.gradients(rows, lengths, labels)
    draw = np.random.default_rng(0)
    for weight, slope in zip(tagger.weights, slopes):
        for _ in range(6):
            at = tuple(draw.integers(0, n) for n in weight.shape) if weight.shape[0] != 256 else (int(rows[0, 2]), int(draw.integers(0, weight.shape[1])))
            old, step = weight[at], 1e-2
            weight[at] = old + step
            up = tagger.gradients(rows, lengths, labels)[0]
            weight[at] = old - step
            down = tagger.gradients(rows, lengths, labels)[0]
            weight[at] = old
            assert abs((up - down) / (2 * step) - slope[at]) < 2e-3


def test_held_out_accuracy_and_odd_rows(spark):
    draw = random.Random(4)
    stems = {"x": ["tion", "the", "ing", "wh"], "y": ["sch", "ein", "ung", "pf"], "z": ["eau", "que", "ére", "oi"]}
    text = lambda lang, n: " ".join("".join(draw.choices(stems[lang], k=draw.randint(1, 3))) for _ in range(n))
    rows = [(i, text("xyz"[i % 3], draw.randint(8, 80)), "xyz"[i % 3], "k") for i in range(300)]
    odd = [(900, None, "x", "k"), (901, "", None, "k"), (902, "12 -- 3_", "y", None), (903, text("y", 60_000), None, "k")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, lang_score string")
    found = {r.doc_id: (r.lang_pred, r.lang_score) for r in language.with_language(docs, language.fit(docs.filter("doc_id % 4 != 2"))).collect()}
    assert np.mean([found[i][0] == lang for i, _, lang, _ in rows if i % 4 == 2]) > 0.97
    assert [found[i] for i in (900, 901, 902)] == [("und", 0.0)] * 3 and found[903][0] == "y"
    assert all(0 <= score <= 1 for _, score in found.values())
    empty = docs.limit(0)
    assert language.with_language(empty, language.fit(empty)).count() == 0
    assert {r.lang_pred for r in language.with_language(docs, language.fit(empty)).collect()} == {"und"}


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 40)
    rows = [(i, "the thing", "x") for i in range(1_000)] + [(i, "eine ung", "y") for i in range(2_000, 2_003)]
    assert language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string")).languages == ["x", "y"]
