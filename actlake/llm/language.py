"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte of a text with a language; a document's probabilities are the means over
its bytes.  Texts are read whole, in segments that run through the network side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.llm.words import text_bytes, text_chunks

#: About so many documents of each language are learned from, with so many segments of each.
TRAINING_DOCUMENTS, TRAINING_SEGMENTS = 3_000, 6
SEGMENT = 64
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_LOWER = bytes(range(256)).lower()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def segments(texts: list[bytes], size: int = SEGMENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in rows of ``size`` bytes, A-Z in lower case, padded with zeros; each row's text and length."""
    counts = np.array([-(-len(t) // size) for t in texts], dtype=np.int64)
    rows = np.frombuffer(b"".join(t.translate(_LOWER).ljust(n * size, b"\0") for t, n in zip(texts, counts)), dtype=np.uint8)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    lengths = np.minimum(size, np.array([len(t) for t in texts], dtype=np.int64)[owner] - place * size)
    return rows.reshape(-1, size), owner, lengths


class ByteTagger:
    """Two gated recurrent layers, one from each end, and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], width: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (scale * draw.standard_normal(shape)).astype(np.float32)
        self.languages, self.width = languages, width
        #: By direction: the gates' inputs for each byte value, then their recurrent weights.
        self.weights = [w for _ in range(2) for w in (normal(256, 3 * width, scale=0.3), normal(width, 3 * width, scale=width**-0.5))]
        self.weights += [normal(2 * width, len(languages), scale=0.2), np.zeros(len(languages), np.float32)]

    def _run(self, rows: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, keep: bool = False):
        """States after each byte, as (byte, row, unit); with ``keep`` also what training needs."""
        w = self.width
        state = np.zeros((len(rows), w), np.float32)
        states, kept = np.empty((rows.shape[1], len(rows), w), np.float32), []
        for t, codes in enumerate(np.ascontiguousarray(rows.T)):
            given, own = inputs[codes], state @ recurrent
            gates = _sigmoid(given[:, :2 * w] + own[:, :2 * w])
            hold, reset = gates[:, :w], gates[:, w:]
            new = np.tanh(given[:, 2 * w:] + reset * own[:, 2 * w:])
            if keep:
                kept.append((state, hold, reset, new, own[:, 2 * w:]))
            state = new + hold * (state - new)
            states[t] = state
        return states, kept

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Language probabilities at every byte, as (byte, row, language)."""
        forward, recurrent, backward, back_recurrent, out, bias = self.weights
        logits = self._run(rows, forward, recurrent)[0] @ out[:self.width]
        logits += self._run(rows[:, ::-1], backward, back_recurrent)[0][::-1] @ out[self.width:]
        return self._softmax(logits + bias)

    @staticmethod
    def _softmax(logits: np.ndarray) -> np.ndarray:
        found = np.exp(np.minimum(logits, 80))  # states lie in (-1, 1), so logits stay small
        found /= found @ np.ones((found.shape[-1], 1), found.dtype)
        return found

    def gradients(self, rows: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all bytes and its gradients, by backpropagation through time."""
        w, (out, bias) = self.width, self.weights[4:]
        runs = [self._run(rows, *self.weights[:2], keep=True), self._run(rows[:, ::-1], *self.weights[2:4], keep=True)]
        states = np.concatenate([runs[0][0], runs[1][0][::-1]], axis=2)
        guess = self._softmax(states @ out + bias)
        inside = (np.arange(rows.shape[1])[:, None] < lengths) / lengths.sum()
        picked = np.take_along_axis(guess, labels[None, :, None], axis=2)[..., 0]
        error = (guess - np.eye(len(bias), dtype=np.float32)[labels]) * inside[..., None].astype(np.float32)
        to_states = error @ out.T
        found = []
        for direction, (_, kept) in enumerate(runs):
            recurrent = self.weights[2 * direction + 1]
            arriving = to_states[..., :w] if direction == 0 else to_states[::-1, :, w:]
            codes = (rows if direction == 0 else rows[:, ::-1]).T
            back, to_recurrent = np.zeros((len(rows), w), np.float32), np.zeros_like(recurrent)
            to_gates = np.empty((len(kept), len(rows), 3 * w), np.float32)
            for t in range(len(kept) - 1, -1, -1):
                state, hold, reset, new, own = kept[t]
                back = back + arriving[t]
                to_new = back * (1 - hold) * (1 - new**2)
                to_hold = back * (state - new) * hold * (1 - hold)
                to_reset = to_new * own * reset * (1 - reset)
                to_gates[t] = np.concatenate([to_hold, to_reset, to_new], axis=1)
                to_own = np.concatenate([to_hold, to_reset, to_new * reset], axis=1)
                to_recurrent += state.T @ to_own
                back = back * hold + to_own @ recurrent.T
            order = np.argsort(codes.ravel(), kind="stable")
            values, first = np.unique(codes.ravel()[order], return_index=True)
            to_inputs = np.zeros((256, 3 * w), np.float32)
            to_inputs[values] = np.add.reduceat(to_gates.reshape(-1, 3 * w)[order], first, axis=0)
            found += [to_inputs, to_recurrent]
        loss = -float((np.log(picked + 1e-9) * inside).sum())
        return loss, [*found, np.einsum("tni,tnj->ij", states, error), error.sum(axis=(0, 1))]

    def train(self, rows: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 260, batch: int = 192, rate: float = 0.02) -> None:
        """Adam steps on random rows, languages drawn equally often."""
        draw = np.random.default_rng(11)
        chance = 1 / np.bincount(labels)[labels]
        chance /= chance.sum()
        means = [np.zeros_like(w) for w in self.weights]
        squares = [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            pick = draw.choice(len(rows), batch, p=chance)
            _, slopes = self.gradients(rows[pick], lengths[pick], labels[pick])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for i, slope in enumerate(slopes):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope**2
                self.weights[i] -= (pace * means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)

    def documents(self, texts: list[bytes], side_by_side: int = 1024) -> np.ndarray:
        """Each text's mean language probabilities over all its bytes; zeros for an empty text."""
        rows, owner, lengths = segments(texts)
        total = np.zeros((len(texts), len(self.languages)))
        if not self.languages:
            return total
        for a in range(0, len(rows), side_by_side):
            part = slice(a, a + side_by_side)
            inside = np.arange(rows.shape[1])[:, None] < lengths[part]
            np.add.at(total, owner[part], np.einsum("tnl,tn->nl", self.probabilities(rows[part]), inside.astype(np.float32)))
        return total / np.maximum(1, np.array([len(t) for t in texts]))[:, None]


def fit(documents: DataFrame) -> ByteTagger:
    """Train on all documents of a language or, if it has more, about TRAINING_DOCUMENTS chosen by a hash of the id.

    From each one, TRAINING_SEGMENTS segments spread over the whole text are used.
    """
    known = documents.filter("lang is not null and length(text) > 0")
    sizes = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("_size")))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / (1 << 32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spread = []
            for text in text_bytes(batch.column(0)):
                places = np.linspace(0, max(0, len(text) - SEGMENT), min(TRAINING_SEGMENTS, -(-len(text) // SEGMENT)), dtype=int)
                spread.append([text[p:p + SEGMENT] for p in places])
            yield pa.RecordBatch.from_arrays([pa.array(spread, pa.list_(pa.binary())), batch.column(1)], names=["parts", "lang"])

    found = known.join(sizes, "lang").filter(place * F.col("_size") < TRAINING_DOCUMENTS).select("text", "lang").mapInArrow(run, "parts array<binary>, lang string").toArrow().to_pylist()
    pairs = sorted((part, row["lang"]) for row in found for part in row["parts"])
    languages = sorted({lang for _, lang in pairs})
    tagger = ByteTagger(languages)
    if len(languages) > 1:
        rows, _, lengths = segments([p for p, _ in pairs])
        tagger.train(rows, lengths, np.array([languages.index(lang) for _, lang in pairs]))
    return tagger


def with_language(documents: DataFrame, tagger: ByteTagger) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the likeliest language of the whole text and its probability.

    A text that is null or has no letter gets ``und`` and 0, as every text does if nothing was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    kept = [c for c in documents.columns if c not in ("lang_pred", "lang_score")]
    schema = documents.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shared.value
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            names, scores = [], []
            for a, b in text_chunks(texts, 1_000_000):
                for text, found in zip(texts[a:b], tagger.documents(texts[a:b])):
                    some = len(found) > 0 and _LETTER.search(text.decode()) is not None
                    names.append(tagger.languages[found.argmax()] if some else UNKNOWN)
                    scores.append(min(1.0, float(found.max())) if some else 0.0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return documents.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a network that a quarter of the documents did not train."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = with_language(documents.select("doc_id", "text"), fit(documents.filter(~held_out).select("doc_id", "text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
