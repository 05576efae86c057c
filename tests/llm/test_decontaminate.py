import random
import re

import pytest

from actlake.llm.decontaminate import with_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        item_words = words_of(item_text)
        size = min(window, len(item_words))
        windows = {tuple(item_words[i:i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                if item is not None:
                    found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("block_words", [10, 100_000])
def test_matches_brute_force(spark, block_words):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["a", "B", "c", "É", "é-d"]) for _ in range(n))
    items = [(i, text(draw.randint(0, 9))) for i in range(8)] + [(3, "a, a! a"), (None, "c c c"), (9, None), (2, "zz")]
    docs = [(i, text(draw.randint(0, 60)), "x") for i in range(60)] + [(60, None, None), (61, "", "x"), (61, "ZZ", None), (62, "a " * 20_000, "x")]
    found = with_contamination(
        spark.createDataFrame(docs, "doc_id long, text string, n_words string"),
        spark.createDataFrame(items, "item_id long, text string"), window=4, block_words=block_words,
    )
    got = sorted((r.doc_id, r.text or "", r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found.collect())
    assert got == sorted((i, t or "", *brute_force(t, items, 4)) for i, t, _ in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.n_items, r.contaminated) for r in with_contamination(docs, items).collect()] == [(2, 0, 0, False)]
    assert with_contamination(docs.limit(0), items).count() == 0
