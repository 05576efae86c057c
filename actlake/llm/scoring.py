"""Language-model scores of whole texts from a weighted backoff automaton.

The model is a smoothed bigram model of the corpus.  Each word is a state with arcs for all words that
follow it in training; where a state has no arc for the next word, a failure arc leads to the start
state, at a price, and the word's own probability counts.  After a word v, a word w has the probability
(n(v, w) + S p(w)) / (n(v) + S): the pairs counted in training, smoothed by S occurrences that follow the
words' own probabilities p.  All unseen words together are one word of the model.

A text's score is a sum over its tokens.  Frequent words and pairs are held in memory, where a traversal
adds up all that they decide.  Every other occurrence is sent to where all others of its pair or word
meet, is counted there, and sends back what it adds.  So each pair of the corpus counts, and no table of
all pairs is ever stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.llm.words import mix, text_bytes, text_chunks, word_ranges
from actlake.session import stored, temporary_tables

#: A word or pair is held in memory from one in so many tokens on, which bounds how many there can be.
WORD_RARITY, PAIR_RARITY = 2_000_000, 1_000_000
#: Candidates for frequent pairs come from one in so many texts; the pairs themselves are counted in all.
PAIR_SAMPLE = 32
#: How many occurrences the words' own probabilities weigh after each word.
SMOOTHING = 20.0
#: About so many occurrences are counted at once.
BUCKET_TOKENS = 1_000_000
#: What a bucket adds to neighbouring texts travels together, for up to two to the power of so many texts.
BLOCK_BITS = 12
#: What each seen word gives up for unseen ones.
DISCOUNT = 0.7
END = np.uint64(0)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words, with an end after each text, of each with the word before it, and each token's text.

    Keys of words are even and those of pairs odd; a text's first token has no pair, which is 0.
    """
    hasher, starts, ends, first = word_ranges(texts)
    words = np.insert(hasher(starts, ends) & ~np.uint64(1), first[1:], END)
    owner = np.insert(np.repeat(np.arange(len(texts)), np.diff(first)), first[1:], np.arange(len(texts)))
    pairs = np.zeros(len(words), np.uint64)
    pairs[1:] = np.where(owner[1:] == owner[:-1], pair_keys(words[:-1], words[1:]), 0)
    return words, pairs, owner


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One odd hash for each word and the word before it."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words) | np.uint64(1)


def _positions(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in a sorted table, -1 if it doesn't."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _found(table: np.ndarray, values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a sorted table has, and their values there, 0 for all others."""
    at = _positions(table, keys)
    out = np.zeros(len(keys))
    out[at >= 0] = values[at[at >= 0]]
    return at >= 0, out


def _summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Each distinct key with the sums of its values."""
    keys, at = np.unique(keys, return_inverse=True)
    return [keys, *(np.bincount(at, weights=v, minlength=len(keys)) for v in values)]


def _counted(texts: DataFrame, wanted: np.ndarray | None, most: int = 3_000_000) -> DataFrame:
    """How often each word and each wanted pair (None: every pair) occurs, in training texts (n) and in all (seen)."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def rows(part: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for a in range(0, len(part[0]), 100_000):
            keys, *counts = (c[a:a + 100_000] for c in part)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *(pa.array(c.astype(np.int64)) for c in counts)], names=["key", "n", "seen"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = []
        for batch in batches:
            texts, trained = text_bytes(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
            for a, b in text_chunks(texts):
                words, pairs, owner = tokens(texts[a:b])
                kept = np.flatnonzero(pairs if shared.value is None else _positions(shared.value, pairs) >= 0)
                training = trained[a:b][np.concatenate((owner, owner[kept]))]
                parts.append(_summed(np.concatenate((words, pairs[kept])), training, np.ones(len(training))))
                if sum(len(p[0]) for p in parts) > most:
                    parts = [_summed(*map(np.concatenate, zip(*parts)))]
                    if len(parts[0][0]) > most // 2:
                        yield from rows(parts[0])
                        parts = []
        if parts:
            yield from rows(_summed(*map(np.concatenate, zip(*parts))))

    return texts.mapInArrow(run, "key long, n long, seen long").groupBy("key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


@dataclass
class BackoffAutomaton:
    """Training counts of frequent words and pairs, and the figures that turn any count into a probability."""

    total: int
    distinct: int
    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    smoothing: float
    #: An odd number, so that both even and odd keys spread over all buckets.
    buckets: int = 1

    def base(self, counts: np.ndarray) -> np.ndarray:
        """The log10 probability that the unigram base gives words seen so often in training."""
        return np.log10((counts + 0.1) / (self.total + 0.1 * (self.distinct + 1)))

    def own(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words seen so often, whatever comes before; unseen ones share what the others give up."""
        if not self.total:
            return np.ones(len(counts))
        return np.where(counts > 0, counts - DISCOUNT, DISCOUNT * self.distinct) / self.total

    def failure(self, counts: np.ndarray) -> np.ndarray:
        """The price of the failure arc that leaves words seen so often, as a log10 probability."""
        return np.log10(self.smoothing / (counts + self.smoothing))

    def arc(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What an arc taken so often adds over the failure arc, to a word seen so often."""
        return np.log10(1 + pairs / (self.smoothing * self.own(counts)))

    def traverse(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, base score and score of each text, and what has to be counted elsewhere.

        The latter are the keys of the group and pair of each such occurrence, its word's count (0 for
        a word outside the automaton, which counts as never seen here) and its text.
        """
        words, pairs, owner = tokens(texts)
        inside, counts = _found(self.words, self.word_counts, words)
        taken, arcs = _found(self.pairs, self.pair_counts, pairs)
        sums = lambda values: np.bincount(owner, weights=values, minlength=len(texts))
        base = self.base(counts)
        score = np.log10(self.own(counts)) + self.arc(arcs, counts) + np.where(words == END, 0, self.failure(counts))
        rest = np.flatnonzero((~inside | ((pairs != 0) & ~taken & (counts > 0))) & (self.total > 0))
        group = np.where(inside, pairs, words)[rest], np.where(inside, 0, pairs)[rest]
        return np.bincount(owner, minlength=len(texts)), sums(counts > 0).astype(np.int64), sums(base), sums(score), *group, counts[rest].astype(np.int64), owner[rest]

    def settle(self, group: np.ndarray, pair: np.ndarray, count: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, ...]:
        """What occurrences add to their texts' known tokens, base score and score, given all others of their groups."""
        def seen(keys: np.ndarray) -> np.ndarray:
            _, at = np.unique(keys, return_inverse=True)
            return np.bincount(at, weights=trained)[at]

        rare = count == 0
        counts = np.where(rare, seen(group), count)
        pairs = np.where(rare & (pair == 0), 0, seen(np.where(rare, pair, group)))
        none = np.zeros(1)
        base = np.where(rare, self.base(counts) - self.base(none), 0)
        alone = np.where(rare, np.log10(self.own(counts) / self.own(none)) + self.failure(counts), 0)
        return (rare & (counts > 0)).astype(np.int64), base, alone + self.arc(pairs, counts)


def train(documents: DataFrame, training: Column) -> BackoffAutomaton:
    """Count all words and the frequent pairs of the documents for which ``training`` holds.

    What is frequent is judged over all documents, so that no group of the others gets large.
    """
    texts = documents.select("text", F.coalesce(training, F.lit(False)).alias("training"))
    sample = stored(_counted(texts.where(F.pmod(F.xxhash64("text"), F.lit(PAIR_SAMPLE)) == 0), None), "sampled-pairs")
    is_pair = F.col("key").bitwiseAND(F.lit(1)) == 1
    size = sample.where(~is_pair).agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    often = sample.where(is_pair & (F.col("seen") * PAIR_RARITY >= size)).select("key").toArrow()
    counts = stored(_counted(texts, np.sort(often.column(0).to_numpy().view(np.uint64))), "word-counts")
    known = ~is_pair & (F.col("n") > 0)
    total, distinct, size = counts.agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)), F.count(F.when(known, 1)), F.coalesce(F.sum(F.when(~is_pair, F.col("seen"))), F.lit(0))
    ).first()
    held = counts.where((F.col("seen") * WORD_RARITY >= size) | (F.col("key") == 0)).select("key", "n").toArrow()
    keys, n = held.column(0).to_numpy().view(np.uint64), held.column(1).to_numpy()
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    pair = keys & np.uint64(1) == 1
    return BackoffAutomaton(total, distinct, keys[~pair], n[~pair], keys[pair], n[pair], SMOOTHING, size // BUCKET_TOKENS | 1)


def _packed(columns: list[np.ndarray]) -> bytes:
    """Columns of 64-bit numbers, compressed after bringing bytes of the same place together."""
    places = np.stack([c.view(np.int64) for c in columns]).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return pa.compress(places.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, columns: int, n: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data, decompressed_size=columns * n * 8, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(columns, 8, n).transpose(0, 2, 1)).view(np.int64)[..., 0]


def _runs(values: np.ndarray) -> zip:
    """Each run of equal values with its first place and its length."""
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))
    return zip(values[starts].tolist(), starts.tolist(), np.diff(np.append(starts, len(values))).tolist())


def _packed_rows(name: str, values: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each run of equal ``values``, with its columns packed."""
    rows = [(value, n, _packed([c[a:a + n] for c in columns])) for value, a, n in _runs(values)]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))], names=[name, "n", "packed"])


def _gathered(packed: DataFrame, name: str, columns: int, schema: str, start: Callable[[int], object],
              add: Callable[[object, np.ndarray], None], finish: Callable[[object], pa.RecordBatch]) -> DataFrame:
    """Bring all packed rows of one ``name`` together, one after the other, and turn them into rows of ``schema``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current = None, None
        for batch in batches:
            for value, n, data in zip(batch.column(name).to_pylist(), batch.column("n").to_pylist(), batch.column("packed")):
                if value != current:
                    if current is not None:
                        yield finish(state)
                    state, current = start(value), value
                add(state, _unpacked(data.as_buffer(), columns, n))
        if current is not None:
            yield finish(state)

    return packed.repartition(name).sortWithinPartitions(name).mapInArrow(run, schema)


def _settled(rest: DataFrame, shared) -> DataFrame:
    """The sums that occurrences add to each text, once all of the same bucket have met.

    A text has occurrences in most buckets.  So a bucket sends one packed row per block of texts, not one
    per text, and each text gets one row in the end.
    """
    def settle(state: tuple[int, list[np.ndarray]]) -> pa.RecordBatch:
        bucket, parts = state
        row, group, pair, count = np.concatenate(parts, axis=1)
        group = group.view(np.uint64) * np.uint64(shared.value.buckets) + np.uint64(bucket)
        row, *sums = _summed(row >> 1, *shared.value.settle(group, pair.view(np.uint64), count, row & 1))
        return _packed_rows("block", row >> BLOCK_BITS, [row & (1 << BLOCK_BITS) - 1, *sums])

    def add(state: tuple[int, np.ndarray], part: np.ndarray) -> None:
        # A packed row has each text once.
        state[1][:, part[0]] += np.concatenate((np.ones((1, part.shape[1])), part[1:].view(np.float64)))

    def texts(state: tuple[int, np.ndarray]) -> pa.RecordBatch:
        block, sums = state
        at = np.flatnonzero(sums[0])
        columns = [(block << BLOCK_BITS) + at, sums[1, at].astype(np.int64), sums[2, at], sums[3, at]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["_row", "_known", "_base", "_score"])

    met = _gathered(rest, "bucket", 4, "block long, n long, packed binary", lambda bucket: (bucket, []), lambda state, part: state[1].append(part), settle)
    return _gathered(met, "block", 4, "_row long, _known long, _base double, _score double", lambda block: (block, np.zeros((4, 1 << BLOCK_BITS))), add, texts)


def with_scores(documents: DataFrame, training: Column) -> DataFrame:
    """Add the log10 probability of each whole text under a model of those for which ``training`` holds.

    Words are separated by white space, with A-Z in lower case; each text has an end as its last token,
    so a null or empty text has one.  New columns: ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (of all training texts), ``base_score`` (of an add-0.1 unigram model) and ``score``;
    columns of these names are replaced.  The text is dropped.  Without training texts, all scores are 0.
    """
    spark = documents.sparkSession
    with temporary_tables():
        model = train(documents, training)
    shared = spark.sparkContext.broadcast(model)
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in documents.columns if c not in (*new, "text")]
    given = documents.select(
        F.struct(F.lit(0).alias("_"), *kept).alias("_kept"), F.coalesce(training, F.lit(False)).alias("_training"), "text", F.monotonically_increasing_id().alias("_row")
    )
    # Both traversals read this copy, so that they agree on the numbers of its rows.
    given = stored(given, "scored-texts", compression="zstd")

    def traversed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...]]]:
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for a, b in text_chunks(texts):
                yield batch.slice(a, b - a), shared.value.traverse(texts[a:b])

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (*sums, _, _, _, _) in traversed(batches):
            yield pa.RecordBatch.from_arrays([batch.column("_kept"), batch.column("_row"), *map(pa.array, sums)], names=scores.names)

    def undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All occurrences of a group go to one bucket; those of many texts travel together.
        for batch, (_, _, _, _, group, pair, count, owner) in traversed(batches):
            row, trained = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_row", "_training"))
            # The bucket and the quotient give the group back; the quotient has fewer digits to send.
            group, bucket = np.divmod(group, np.uint64(shared.value.buckets))
            order = np.argsort(bucket, kind="stable")
            yield _packed_rows("bucket", bucket[order].astype(np.int64), [c[order] for c in ((row * 2 + trained)[owner], group, pair, count)])

    added = [F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score")]
    scores = given.select("_kept", "_row", *added).schema
    rest = given.select("_row", "_training", "text").mapInArrow(undecided, "bucket long, n long, packed binary")
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return given.select("_kept", "_row", "text").mapInArrow(decided, scores).join(_settled(rest, shared), "_row", "left").select(
        *(F.col("_kept")[c].alias(c) for c in kept), "n_tokens", plus("n_known", "_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), plus("base_score", "_base"), plus("score", "_score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model that a tenth of them did not train."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", held_out.alias("held_out"), "text")
    return with_scores(documents, ~F.col("held_out"))
