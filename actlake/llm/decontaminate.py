"""Benchmark decontamination with a generalised suffix automaton of the test items.

Documents stream through the automaton word by word.  It tracks the longest string of words that
ends at each word and occurs in any item, so every occurrence of an item's window is found in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actlake.llm.words import alnum_words, text_bytes
from actlake.session import scratch_path

WINDOW = 13
BLOCK_WORDS = 100_000


class ItemAutomaton:
    """All substrings of many word lists, with the items whose windows each of them holds.

    An item's windows are its strings of ``window`` words; a shorter item is one window as a whole.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.arcs: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in items if words]
        for _, codes in coded:
            state = 0
            for code in codes:
                state = self._extend(state, code)
        self.shortest = min((min(len(c), window) for _, c in coded), default=window)
        #: By state: the items that have a window among the state's strings, as (words, item).
        self.windows: dict[int, set[tuple[int, str | None]]] = {}
        for item, codes in coded:
            size, state = min(len(codes), window), 0
            for n, code in enumerate(codes, 1):
                state = self.arcs[state][code]
                if n >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows.setdefault(state, set()).add((size, item))
        #: By state: itself or the nearest state up the links that has windows, -1 if none.
        self.nearest = [-1] * len(self.arcs)
        for state in sorted(range(1, len(self.arcs)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]

    def _extend(self, last: int, code: int) -> int:
        if code in self.arcs[last]:
            there = self.arcs[last][code]
            return there if self.length[there] == self.length[last] + 1 else self._split(last, code, there)
        new = len(self.arcs)
        self.arcs.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        state = last
        while state != -1 and code not in self.arcs[state]:
            self.arcs[state][code] = new
            state = self.link[state]
        if state != -1:
            there = self.arcs[state][code]
            self.link[new] = there if self.length[there] == self.length[state] + 1 else self._split(state, code, there)
        return new

    def _split(self, state: int, code: int, there: int) -> int:
        """A copy of ``there`` for its strings of up to one word more than those of ``state``."""
        copy = len(self.arcs)
        self.arcs.append(dict(self.arcs[there]))
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[there])
        self.link[there] = copy
        while state != -1 and self.arcs[state].get(code) == there:
            self.arcs[state][code] = copy
            state = self.link[state]
        return copy

    def scan(self, words: list[bytes]) -> tuple[list[int], set[str | None]]:
        """Spans of the words inside occurrences of windows, as flat starts and ends, and their items."""
        codes = np.fromiter((self.vocabulary.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        edges = np.flatnonzero(np.diff(codes >= 0, prepend=False, append=False))
        runs = edges.reshape(-1, 2)
        covered = np.zeros(len(words) + 1, dtype=np.int64)
        items: set[str | None] = set()
        for first, end in runs[runs[:, 1] - runs[:, 0] >= self.shortest].tolist():
            state = matched = 0
            for after, code in enumerate(codes[first:end].tolist(), first + 1):
                while state and code not in self.arcs[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if code in self.arcs[state]:
                    state = self.arcs[state][code]
                    matched += 1
                holder = self.nearest[state] if matched >= self.shortest else -1
                while holder > 0:
                    for size, item in self.windows[holder]:
                        if size <= matched:
                            items.add(item)
                            covered[after - size] += 1
                            covered[after] -= 1
                    holder = self.nearest[self.link[holder]]
        if not items:
            return [], items
        hit = np.cumsum(covered)[:-1] > 0
        return np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist(), items


def _automata(benchmark: DataFrame, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata over blocks of items, each with at most ``block_words`` words and one more item."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = alnum_words((text or "").encode())
        block.append((item, words))
        size += len(words)
        if size >= block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
    if block:
        yield ItemAutomaton(block, window)


def _scan(documents: DataFrame, automaton: ItemAutomaton) -> DataFrame:
    """Append each document's spans and items of one automaton to its lists of them."""
    shared = documents.sparkSession.sparkContext.broadcast(automaton)
    schema = documents.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = shared.value.scan
        for batch in batches:
            spans, items = batch.column("_spans").to_pylist(), batch.column("_items").to_pylist()
            counts = []
            for at, text in enumerate(text_bytes(batch.column("text"))):
                words = alnum_words(text)
                more_spans, more_items = scan(words)
                counts.append(len(words))
                spans[at] += more_spans
                items[at] += more_items
            new = {"_spans": pa.array(spans, pa.list_(pa.int64())), "_items": pa.array(items, pa.list_(pa.string())), "_words": pa.array(counts, pa.int64())}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(i)) for i, n in enumerate(schema.names)], names=schema.names)

    return documents.mapInArrow(run, schema)


@F.udf(T.LongType())
def _union_length(spans: list[int]) -> int:
    total = reached = 0
    for start, end in sorted(zip(spans[::2], spans[1::2])):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Add to each document how much of it stands in the benchmark.

    Words are runs of ASCII letters and digits and of other characters, A-Z in lower case.  A document
    word is hit if it lies inside an occurrence of ``window`` consecutive words of an item, or of a
    whole shorter item.  New columns, which replace others of these names: ``n_words``, ``n_hit``,
    ``n_items`` (distinct items with occurring windows), ``item_ids`` (sorted as strings) and
    ``contaminated`` (some words are hit, and at least ``percent`` in a hundred).  Items without id or words count
    for ``n_hit`` or for nothing.  A document without words has no hits.

    The benchmark is taken in blocks of about ``block_words`` words, so the automaton that each task
    holds is bounded; each block beyond the first takes one more pass over the documents.
    """
    names = [c for c in documents.columns if c not in ("n_words", "n_hit", "n_items", "item_ids", "contaminated")]
    spark = documents.sparkSession
    found = documents.select(
        *names, F.array().cast("array<long>").alias("_spans"), F.array().cast("array<string>").alias("_items"), F.lit(None).cast("long").alias("_words")
    )
    scanned = 0
    for automaton in _automata(benchmark, window, block_words):
        if scanned:
            found.write.parquet(path := scratch_path(spark, "contamination"))
            found = spark.read.parquet(path)
        found, scanned = _scan(found, automaton), scanned + 1
    if not scanned:
        found = _scan(found, ItemAutomaton([], window))
    n_hit = F.when(F.size("_spans") == 0, F.lit(0).cast("long")).otherwise(_union_length("_spans"))
    items = F.array_sort(F.array_distinct(F.filter("_items", lambda i: i.isNotNull())))
    return (
        found.select(*names, F.col("_words").alias("n_words"), n_hit.alias("n_hit"), items.alias("item_ids"))
        .withColumn("n_items", F.size("item_ids").cast("long"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document overlaps the benchmark, with a digest of the items it holds."""
    found = with_contamination(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
