"""Removal of long byte strings that occur more than once in a corpus.

Sorting every suffix of a corpus would move many times its size, so suffixes are sorted only where it
matters, bucket by bucket:

1. The windows of the wanted length are cut into runs that share one landmark, a short string that only
   the windows' bytes determine.  Equal windows always have equal landmarks.
2. A run whose whole stretch occurs twice is settled, and so is one whose landmark occurs once.
3. The rest goes to suffix buckets, one per landmark, with each different stretch once.  A bucket's
   suffixes are sorted with a difference cover: a few positions in each period are ranked beforehand,
   and long ties between any two suffixes are resolved by the ranks at a distance where both have one.

A landmark with very many different stretches gets no bucket; Spark counts its windows instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.llm.words import SMALL_CHUNK, RangeHasher, text_bytes, text_chunks
from actlake.session import stored, stored_result

WINDOW, LANDMARK = 400, 64
#: Different stretches that one suffix bucket holds at most.
BUCKET_STRETCHES = 20_000
#: Stretches that are sorted at once, on average.
SORTED_TOGETHER = 2_000
#: A landmark or stretch counts as hot from one in so many runs on; no more than this number can be.
HOT_RARITY = 10_000
#: Differences of these numbers give every remainder modulo the period.
PERIOD, COVER = 13, (0, 1, 3, 9)
_SLICE = 4_000_000
_RUN = "doc long, text_key long, start long, end long, landmark long, stretch long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by minima running from both ends of blocks."""
    n = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    return np.minimum(left, np.minimum.accumulate(blocks, axis=1).ravel()[width - 1:width - 1 + n])


def window_runs(texts: list[bytes], window: int, landmark: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one landmark: text, first and last window, landmark and stretch hashes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hasher = RangeHasher(data)
    at = np.arange(len(data) - landmark + 1)
    ranked = hasher(at, at + landmark) & np.uint64(0xFFFFFFFFFF000000) | at.astype(np.uint64)
    chosen = (_sliding_minimum(ranked, window - landmark + 1) & np.uint64(0xFFFFFF)).astype(np.int64)
    start = np.arange(len(chosen))
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[:len(chosen)]
    inside = start + window <= ends[text]
    start, chosen, text = start[inside], chosen[inside], text[inside]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(start)), bool), (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]))))
    last = np.append(first[1:], len(start))[:len(first)] - 1
    low, high, mark, text = start[first], start[last], chosen[first], text[first]
    stretch = hasher(low, high + window) * np.uint64(31) + (mark - low).astype(np.uint64)
    base = (ends - [len(t) for t in texts])[text]
    return text, low - base, high - base, hasher(mark, mark + landmark), stretch


def repeated_windows(texts: list[bytes], window: int) -> list[np.ndarray]:
    """For every window of every text, whether its bytes also start elsewhere in these texts.

    Classes of equal strings at the cover's positions are built by doubling.  Two windows are equal if
    their classes are equal at a distance where both stand on the cover, and the few bytes around that.
    """
    steps = (window - PERIOD + 1) // PERIOD
    if steps < 1:
        raise ValueError(f"windows need at least {2 * PERIOD - 1} bytes")
    size = sum(map(len, texts))
    data = np.frombuffer(b"".join(texts) + bytes(window + PERIOD), np.uint8)
    lengths = np.array([len(t) for t in texts])
    counts = np.maximum(0, lengths - window + 1)
    starts = np.repeat(np.cumsum(lengths) - lengths - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())

    def classes(*keys: np.ndarray) -> np.ndarray:
        order = np.lexsort(keys)
        new = np.zeros(len(order), bool)
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        found = np.empty(len(order), np.int64)
        found[order] = np.cumsum(new)
        return found

    def words(at: np.ndarray, offsets: list[int]) -> list[np.ndarray]:
        """The bytes at some distances from each position, eight to a key."""
        keys = []
        for k in range(0, len(offsets), 8):
            key = np.zeros(len(at), np.uint64)
            for o in offsets[k:k + 8]:
                key = key << np.uint64(8) | data[at + o]
            keys.append(key)
        return keys

    position = np.arange(size)
    sample = position[np.isin(position % PERIOD, COVER)]
    where = np.full(len(data), -1)
    where[sample] = np.arange(len(sample))

    def later(rank: np.ndarray, periods: int) -> np.ndarray:
        there = where[np.minimum(sample + periods * PERIOD, len(data) - 1)]
        return np.where(there >= 0, rank[there], -1)

    rank, covered = classes(*words(sample, list(range(PERIOD)))), 1
    while covered < steps:
        more = min(covered, steps - covered)
        rank, covered = classes(rank, later(rank, more)), covered + more
    repeated = np.zeros(len(starts), bool)
    for distance in range(PERIOD):
        own = np.flatnonzero(np.isin((starts + distance) % PERIOD, COVER))
        at = starts[own]
        around = [*range(distance), *range(distance + steps * PERIOD, window)]
        found = classes(rank[where[at + distance]], *words(at, around)) if len(at) else at
        repeated[own] |= np.bincount(found, minlength=1)[found] > 1
    return np.split(repeated, np.cumsum(counts)[:-1])


def _identified(documents: DataFrame) -> DataFrame:
    """Rows told apart by id and text; rows equal in both are equal in all that follows."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64(text).alias("text_key"), "text")


def _runs(documents: DataFrame, window: int, landmark: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, key = (batch.column(i).to_numpy() for i in (0, 1))
            slices = [(row, a, text[a:a + _SLICE + window - 1]) for row, text in enumerate(text_bytes(batch.column(2))) for a in range(0, max(1, len(text) - window + 1), _SLICE)]
            for i, j in text_chunks([s for _, _, s in slices], SMALL_CHUNK):
                text, first, last, mark, stretch = window_runs([s for _, _, s in slices[i:j]], window, landmark)
                row, base = (np.array([s[k] for s in slices[i:j]], np.int64)[text] for k in (0, 1))
                columns = [doc[row], key[row], base + first, base + last + window, mark.view(np.int64), stretch.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc", "text_key", "start", "end", "landmark", "stretch"])

    return documents.mapInArrow(run, _RUN)


def _cut_out(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of each wanted stretch, with its landmark."""
    lists = wanted.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "end", "landmark", "single", "many")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, key, text, parts in zip(*(batch.column(i) for i in range(2)), text_bytes(batch.column(2)), batch.column(3)):
                rows = [(doc.as_py(), key.as_py(), p["start"], p["landmark"], p["single"], p["many"], text[p["start"]:p["end"]]) for p in parts.as_py()]
                names = ["doc", "text_key", "start", "landmark", "single", "many", "bytes"]
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=pa.schema(list(zip(names, [*[pa.int64()] * 4, *[pa.bool_()] * 2, pa.binary()]))))

    return documents.join(lists, ["doc", "text_key"]).mapInArrow(run, "doc long, text_key long, start long, landmark long, single boolean, many boolean, bytes binary")


def _bucket_spans(stretches: DataFrame, window: int) -> DataFrame:
    """Spans of repeated windows in stretches that occur once, by sorting the landmarks' suffix buckets.

    Small buckets are sorted together, as windows of different landmarks are never equal.
    """
    few = stretches.where("not many")
    groups = max(1, few.count() // SORTED_TOGETHER)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        spans = []
        for doc, key, start, single, repeated in zip(group.doc, group.text_key, group.start, group.single, repeated_windows(list(group.bytes), window)):
            if single:
                edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).reshape(-1, 2)
                spans += [(doc, key, start + a, start + b - 1 + window) for a, b in edges.tolist()]
        return pd.DataFrame(spans, columns=["doc", "text_key", "start", "end"], dtype="int64")

    return few.groupBy(F.pmod("landmark", F.lit(groups))).applyInPandas(run, "doc long, text_key long, start long, end long")


def _among(runs: DataFrame, counts: DataFrame, on: list[str]) -> DataFrame:
    """Runs whose key is in ``counts``, which has the number ``n`` of runs of each.

    Hot keys are few and looked up where the runs lie, so that no task gets all runs of one.
    """
    hot = F.broadcast(counts.where(F.col("n") * HOT_RARITY >= runs.count()).select(*on))
    return runs.join(hot, on, "left_semi").unionByName(runs.join(hot, on, "left_anti").join(counts.select(*on), on, "left_semi"))


def _counted_spans(stretches: DataFrame, window: int) -> DataFrame:
    """The same for landmarks with too many stretches for a bucket: every window is counted by its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = np.arange(len(row["bytes"]) - window + 1)
                codes = RangeHasher(np.frombuffer(row["bytes"], np.uint8))(at, at + window)
                same = [np.full(len(at), row[c]) for c in ("doc", "text_key")]
                columns = [*same, at + row["start"], codes.view(np.int64)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.full(len(at), row["single"]))], names=["doc", "text_key", "start", "code", "single"])

    codes = stretches.where("many").mapInArrow(run, "doc long, text_key long, start long, code long, single boolean")
    twice = codes.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").select("code")
    return codes.where("single").join(twice, "code", "left_semi").select("doc", "text_key", "start", (F.col("start") + window).alias("end"))


def _repeated_spans(documents: DataFrame, window: int, landmark: int) -> DataFrame:
    """The spans of each text that repeated windows cover: doc, text_key and a list of start and end."""
    rows = _identified(documents)

    def shared() -> DataFrame:
        runs = stored(_runs(rows, window, landmark), "window-runs")
        again = stored(runs.groupBy("landmark").agg(F.count("*").alias("n")).where("n > 1"), "repeated-landmarks")
        return _among(runs, again, ["landmark"])

    runs = stored_result(shared, "shared-landmarks")
    stretches = runs.groupBy("landmark", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("doc", "text_key", "start", "end")).alias("one"))
    stretches = stored(stretches, "stretches")
    whole = _among(runs, stretches.where("n > 1"), ["landmark", "stretch"]).select("doc", "text_key", "start", "end")
    crowded = stretches.groupBy("landmark").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    wanted = stretches.join(crowded, "landmark").select("one.*", "landmark", (F.col("n") == 1).alias("single"), (F.col("kinds") > BUCKET_STRETCHES).alias("many"))
    texts = stored(_cut_out(rows, wanted), "stretch-texts")
    spans = whole.union(_bucket_spans(texts, window)).union(_counted_spans(texts, window)).distinct()
    return spans.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))


def without_repeats(documents: DataFrame, window: int = WINDOW, landmark: int = LANDMARK) -> DataFrame:
    """Cut every byte out of ``text`` that lies in a string of ``window`` bytes which also starts elsewhere.

    Elsewhere is any other place in any text, the same one included; strings are judged on the texts as
    given, so all copies go.  Matches never cross texts.  Adds ``n_bytes``, ``n_removed``, ``n_spans``
    (removed stretches) and ``kept_sha256`` (of the bytes left).  A null text has no bytes and stays
    null.  A cut inside a character leaves its other bytes out of ``text``, not out of the digest.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    names = [c for c in documents.columns if c not in added]
    spans = stored_result(lambda: _repeated_spans(documents, window, landmark), "repeated-spans")
    schema = documents.select(*names, *(F.lit(0).cast("long").alias(c) for c in added[:3]), F.lit("").alias("kept_sha256")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, figures = [], []
            for text, spans, given in zip(text_bytes(batch.column("text")), batch.column("_spans"), batch.column("text").is_valid().to_pylist()):
                parts, reached, n_spans = [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    if start > reached or not n_spans:
                        parts.append(text[reached:start])
                        n_spans += 1
                    reached = max(reached, end)
                left = b"".join([*parts, text[reached:]])
                kept.append(left.decode(errors="ignore") if given else None)
                figures.append((len(text), len(text) - len(left), n_spans, sha256(left).hexdigest()))
            new = {"text": pa.array(kept, pa.string())} | {c: pa.array(v) for c, v in zip(added, zip(*figures))}
            if figures:
                yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in schema.names], names=schema.names)

    keyed = documents.select(*names).withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), "_key": F.xxhash64(F.coalesce("text", F.lit("")))})
    marked = keyed.join(spans, (F.col("_doc") == F.col("doc")) & (F.col("_key") == F.col("text_key")), "left").select(*names, "_spans")
    return marked.mapInArrow(run, schema)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
