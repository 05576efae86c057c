import random
from itertools import permutations

import pandas as pd

from actlake.llm import fingerprint as fp


def test_order_of_paragraphs_does_not_matter():
    parts = ["one small step", "", "é" * 300, "one small step"]
    assert len({fp.fingerprint("\n".join(p)) for p in permutations(parts)}) == 1
    assert fp.fingerprint("\n".join(parts)) != fp.fingerprint("\n".join(parts[:3]))


def test_revision_equals_fresh_fingerprint():
    old = fp.fingerprint("a b c\nlong paragraph with words\nlast")
    assert fp.revise(old, inserted=["new", "x"], deleted=["last"]) == fp.fingerprint("a b c\nnew\nlong paragraph with words\nx")


def test_columns_and_likeness(spark):
    base = "".join(f"word{i * 7919 % 1000} " for i in range(400))
    rows = [(1, base, base[:-500] + "".join(f"new{i} " for i in range(80)), "k"), (2, base, None, None), (3, None, "", "k"), (4, base, "".join(f"other{i} " for i in range(400)), "k")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint_note string")
    marked = fp.with_fingerprints(texts, {"text": "a", "other": "b"})
    assert marked.columns == ["doc_id", "fingerprint_note", "a", "b"]
    got = {r.doc_id: r for r in marked.withColumn("near", fp.likeness("a", "b")).collect()}
    assert got[1].a == got[2].a == fp.fingerprint(base)
    assert got[1].near > 0.7 and got[2].near == 0 and got[3].near == 1 and got[4].near < 0.4
    assert fp.with_fingerprints(texts.limit(0), {"text": "a"}).count() == 0


def test_a_repeated_string_doesnt_drown_the_rest():
    rng = random.Random(4)
    text = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(400))
    kept = text[: len(text) * 3 // 4]
    near, = fp.likeness.func(pd.Series([fp.fingerprint(text)]), pd.Series([fp.fingerprint(kept + "-" * (len(text) // 4))]))
    assert near > 0.7


def test_columns_of_the_new_names_are_replaced(spark):
    rows = spark.createDataFrame([("a\nb", "old"), (None, "old")], "text string, mark string")
    assert [r.mark for r in fp.with_fingerprints(rows, {"text": "mark"}).collect()] == [fp.fingerprint("a\nb"), fp.fingerprint("")]
