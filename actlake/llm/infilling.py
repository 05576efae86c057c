"""Turning texts into fill-in-the-middle examples: a text is cut twice, and the middle is moved to the end.

Cuts fall between units, such as lines.  Every character belongs to a class (line end, closing mark, blank
or other), and a wavelet matrix over the classes of many texts counts any of them before any place.  A unit
ends with a character of certain classes, so the sum of their counts numbers the units, and bisection on
that sum finds where the chosen ones end, in all texts at once.

Which cuts and which form a text gets depends on its doc_id and the seed alone.  A null text counts as
empty, and an empty text stays plain, like one that holds a marker itself.  Rows that repeat are changed
alike.  All other columns are kept.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.llm.words import text_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_BLANK, _MARK, _LINE_END = 1, 2, 3
_CLASSES = {_BLANK: " \t\u00a0\u3000", _MARK: ".!?。！？", _LINE_END: "\n"}
#: The classes of the characters that end a unit; what follows the last of them is a unit too.
UNITS = {"lines": (_LINE_END,), "sentences": (_MARK, _LINE_END), "words": (_BLANK, _LINE_END)}


class WaveletMatrix:
    """Counts of each of four classes before any place of a sequence, with about three bits a character."""

    def __init__(self, classes: np.ndarray):
        self._levels = []
        for bit in (1, 0):
            ones = (classes >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(classes) // 64 + 1, dtype="<u8")
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words[:-1]), dtype=np.int64)))
            self._levels.append((bit, words, before, len(classes) - int(ones.sum())))
            classes = np.concatenate((classes[~ones], classes[ones]))

    def rank(self, wanted: int, ends: np.ndarray) -> np.ndarray:
        """How many characters of a class stand before each of ``ends``."""
        first, ends = np.zeros(1, dtype=np.int64), np.asarray(ends, dtype=np.int64)
        for bit, words, before, zeros in self._levels:
            places = []
            for at in (first, ends):
                below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones = before[at >> 6] + np.bitwise_count(words[at >> 6] & below)
                places.append(zeros + ones if wanted >> bit & 1 else at - ones)
            first, ends = places
        return ends - first


def cut_places(texts: list[str], first: np.ndarray, second: np.ndarray, unit: str = "lines") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of units n of each text, and its two cuts in characters.

    The cuts fall after ``first`` and ``second`` modulo n + 1 units, the earlier one first.
    """
    signs = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")
    classes = np.zeros(len(signs), dtype=np.uint8)
    for kind, members in _CLASSES.items():
        for member in members:
            classes[signs == ord(member)] = kind
    matrix = WaveletMatrix(classes)
    counted = lambda places: sum(matrix.rank(kind, places) for kind in UNITS[unit])

    ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))
    starts = np.concatenate(([0], ends[:-1]))
    before = counted(starts)
    closed = counted(ends) - before
    open_end = (ends > starts) & (counted(np.maximum(ends - 1, 0)) - before == closed)
    n = closed + open_end
    cuts = []
    for units in np.sort((first % (n + 1), second % (n + 1)), axis=0):
        low, high = starts.copy(), ends.copy()  # the first place that has enough ended units before it
        while (low < high).any():
            middle = (low + high) // 2
            enough = counted(middle) - before >= units
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        cuts.append(low - starts)
    return n, *cuts


def _cuts(unit: str):
    @F.pandas_udf("n long, prefix_chars long, middle_chars long")
    def cuts(text: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        texts, found = text.tolist(), []
        for a, b in text_chunks(texts):
            n, start, end = cut_places(texts[a:b], first.to_numpy()[a:b], second.to_numpy()[a:b], unit)
            found.append(np.column_stack((n, start, end - start)))
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 3), np.int64), columns=["n", "prefix_chars", "middle_chars"])

    return cuts


def with_middle_last(documents: DataFrame, unit: str = "lines", seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Add ``infilling``: the number of units ``n``, the ``form``, the ``output`` and the characters of prefix and middle.

    ``percent`` of the texts are cut; the others keep the form ``plain``.  The form ``psm`` gives prefix,
    suffix and middle, each after its marker; ``spm``, which ``suffix_first_percent`` of the cut texts get,
    begins with the suffix.  A column of the name ``infilling`` is replaced.
    """
    text = F.coalesce(documents["text"], F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(documents["doc_id"].cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    found = _cuts(unit)(text, draws[0], draws[1])
    marked = F.greatest(*(F.instr(text, marker) for marker in (PREFIX, SUFFIX, MIDDLE))) > 0
    form = (
        F.when((text == "") | marked | (draws[2] % 100 >= percent), "plain")
        .when(draws[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    rows = documents.withColumn("infilling", F.struct(found["n"].alias("n"), form.alias("form"), found["prefix_chars"].alias("a"), found["middle_chars"].alias("b")))
    n, form, a, b = (F.col("infilling")[name] for name in ("n", "form", "a", "b"))
    prefix, middle, suffix = F.substring(text, F.lit(1), a), F.substring(text, a + 1, b), F.substring(text, a + b + 1, F.length(text))
    output = (
        F.when(form == "plain", text)
        .when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    cut = lambda chars: F.when(form != "plain", chars)
    return rows.withColumn("infilling", F.struct(n.alias("n"), form.alias("form"), output.alias("output"), cut(a).alias("prefix_chars"), cut(b).alias("middle_chars")))


def original_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example over lines, with digests of it and of the text read back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    made = with_middle_last(docs).select("doc_id", "infilling.*")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
