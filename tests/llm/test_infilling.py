import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from actlake.llm.infilling import UNITS, WaveletMatrix, _CLASSES, cut_places, infilled_documents, original_text, with_middle_last

# Made up for the test: no line end, only line ends, signs outside the basic plane, markers in the text.
ODD_TEXTS = ["", "\n", "\n\n\n", "one", "one\n", "a\r\nb\n\nc", "😀\n漢字。é\n", "x <M> y\nz", None, "word. " * 4000, "line\n" * 5000 + "end"]


def _by_hand(doc_id: int, text: str) -> tuple:
    """The example as the rules state it, with a regular expression for the lines."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, text
    if h4 % 100 < 50:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_follow_the_rules_and_read_back(spark):
    texts = ODD_TEXTS * 3
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, n int")
    made = with_middle_last(docs)
    found = made.select("doc_id", *(f"infilling.{c}" for c in ("n", "form", "prefix_chars", "middle_chars", "output"))).collect()
    assert sorted(map(tuple, found)) == [_by_hand(i, t) for i, t in enumerate(texts)]
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert made.columns == ["doc_id", "text", "n", "infilling"]
    back = made.select(F.coalesce("text", F.lit("")).alias("text"), original_text(F.col("infilling.output"), F.col("infilling.form")).alias("back"))
    assert back.where("not text <=> back").isEmpty()
    assert with_middle_last(docs.limit(0)).isEmpty()


def test_whole_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    want = [(*row[:5], sha256(row[5].encode()).hexdigest(), sha256((text or "").encode()).hexdigest())
            for doc_id, text in docs for row in [_by_hand(doc_id, text)]]
    assert sorted(map(tuple, infilled_documents(spark, odd).collect()), key=repr) == sorted(want, key=repr)


def test_share_of_cut_texts(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = {r.form: r["count"] for r in with_middle_last(docs, percent=40, suffix_first_percent=25).groupBy("infilling.form").count().collect()}
    assert abs(forms["plain"] - 1200) < 120 and abs(forms["spm"] - 200) < 60


@pytest.mark.parametrize("unit", list(UNITS))
def test_cuts_fall_after_whole_units(unit):
    ends = "".join(_CLASSES[kind] for kind in UNITS[unit])
    texts = [t or "" for t in ODD_TEXTS]
    first, second = np.arange(len(texts)) * 7919, np.arange(len(texts)) * 104729
    for text, h1, h2, n, a, b in zip(texts, first, second, *cut_places(texts, first, second, unit)):
        units = re.findall(f"[^{ends}]*[{ends}]|[^{ends}]+", text)
        low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        assert (n, a, b) == (len(units), len("".join(units[:low])), len("".join(units[:high])))


def test_counts_before_every_place():
    classes = np.random.default_rng(1).integers(0, 4, 300).astype(np.uint8)
    matrix = WaveletMatrix(classes)
    for kind in range(4):
        assert matrix.rank(kind, np.arange(301)).tolist() == [int((classes[:i] == kind).sum()) for i in range(301)]
