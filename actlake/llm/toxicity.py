"""Toxicity scores by weak supervision.

Many voters, each a word or the start of words, say "toxic" where they occur and nothing elsewhere.  A
generative label model estimates how often each voter speaks in toxic and in clean documents and how
far voters repeat each other, and gives every sampled document a posterior label.  A linear classifier
learns from these labels and scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.llm.words import text_bytes, text_chunks, word_ranges

#: Bounds of the samples from which the model is fitted.
LABELLED_ROWS, UNLABELLED_ROWS = 8_000, 2_000
#: So many of the most telling patterns are features whether or not they speak for toxicity.
TELLING = 200
PREFIXES = (4, 5, 6)
#: Scores are computed for so many texts, and about so many bytes, at once; arrays take 40 times those bytes.
SCORED_TEXTS, SCORED_BYTES = 500, 500_000


def _patterns(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every word and word start of the texts as a 32-bit code, with the text each stands in."""
    hasher, starts, ends, first = word_ranges(texts, alnum=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    codes, owners = [hasher(starts, ends)], [owner]
    for n in PREFIXES:
        longer = ends - starts > n
        codes.append(hasher(starts[longer], starts[longer] + n) + np.uint64(n))
        owners.append(owner[longer])
    return (np.concatenate(codes) >> np.uint64(32)).astype(np.uint32), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """A linear classifier over the presence of words and word starts."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._maybe = np.zeros(1 << 20, dtype=bool)
        self._maybe[self.codes >> np.uint32(12)] = True

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic."""
        total = np.full(len(texts), self.bias)
        codes, owners = _patterns(texts)
        near = np.flatnonzero(self._maybe[codes >> np.uint32(12)])
        codes, owners = codes[near], owners[near]
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1) if len(self.codes) else codes[:0]
        known = self.codes[at] == codes
        owner, feature = np.divmod(np.unique(owners[known] * len(self.codes) + at[known]), max(1, len(self.codes)))
        np.add.at(total, owner, self.weights[feature])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _presence(documents: list[np.ndarray], codes: np.ndarray) -> np.ndarray:
    """A row for each document: which of the sorted ``codes`` it has."""
    found = np.zeros((len(documents), len(codes)), dtype=np.float32)
    for row, own in zip(found, documents):
        row[np.searchsorted(codes, np.intersect1d(own, codes, assume_unique=True))] = 1
    return found


def _voters(documents: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Codes found in several toxic documents and almost never in clean ones; ``toxic`` may hold probabilities."""
    codes, at = np.unique(np.concatenate(documents), return_inverse=True)
    owner_toxic = np.repeat(toxic, [len(d) for d in documents])
    hits = np.bincount(at, weights=owner_toxic, minlength=len(codes))
    misses = np.bincount(at, weights=1 - owner_toxic, minlength=len(codes))
    rate, fewest = toxic.mean(), max(3, 0.004 * toxic.sum())
    lift = (hits + 0.1) / (hits + misses + 0.2) / max(rate, 1e-9)
    good = np.flatnonzero((hits >= fewest) & (hits >= 8 * misses) & (lift > 2))
    return codes[good]


def _together(presence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns without repeats, and which of them each column equals, as a word and its starts often do."""
    _, first, group = np.unique(np.packbits(presence > 0, axis=0), axis=1, return_index=True, return_inverse=True)
    return presence[:, first], group.ravel()


def label_model(votes: np.ndarray, known: np.ndarray, rounds: int = 20, trust: float = 5.0) -> np.ndarray:
    """Posterior probabilities that documents are toxic.

    ``known`` holds labels, NaN where there is none; a label is one more vote, worth ``trust`` in log
    odds.  Each round estimates the voters' rates in both classes, and how strongly voters correlate
    within the classes; a voter that others repeat counts for less.
    """
    posterior = np.where(np.isnan(known), np.minimum(votes.sum(axis=1), 1), known).astype(np.float64)
    given = trust * np.nan_to_num(2 * known - 1)
    for _ in range(rounds):
        toxic, clean = posterior.sum() + 1, (1 - posterior).sum() + 1
        in_toxic = np.clip((posterior @ votes + 0.5) / toxic, 1e-4, 0.99)
        in_clean = np.clip(((1 - posterior) @ votes + 0.01) / clean, 1e-5, 0.99)
        rest = votes - np.outer(posterior, in_toxic) - np.outer(1 - posterior, in_clean)
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        shared = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(1, shared.sum(axis=1))
        odds = given + np.log(toxic / clean) + (votes * np.log(in_toxic / in_clean) + (1 - votes) * np.log((1 - in_toxic) / (1 - in_clean))) @ weight
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def _logistic(features: np.ndarray, target: np.ndarray, rounds: int = 15, penalty: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression on soft labels, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features), np.float32)])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -20, 20)))
        curve = (x * (guess * (1 - guess) + 1e-4)[:, None].astype(np.float32)).T @ x
        step = np.linalg.solve(curve + np.diag(ridge), x.T @ (target - guess) - ridge * weights)
        weights = weights + step * min(1.0, 4 / np.abs(step).max())
    return weights[:-1], float(weights[-1])


def fit(texts: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the classifier on bounded samples of the documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out); give only rows to learn
    from.  At most LABELLED_ROWS of them find the voters, and UNLABELLED_ROWS further documents join
    them for the label model and the classifier.  Samples go by a hash of the id.
    """
    order = F.xxhash64("doc_id")
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(order, "doc_id").limit(LABELLED_ROWS)
    more = texts.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti").orderBy(order, "doc_id").limit(UNLABELLED_ROWS)
    chosen = F.broadcast(sample.unionByName(more.withColumn("toxic", F.lit(None).cast("int"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_patterns([t])[0]).tobytes() for t in text_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], names=["codes", "toxic"])

    rows = texts.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").mapInArrow(run, "codes binary, toxic int").toArrow()
    documents = [np.frombuffer(c, dtype=np.uint32) for c in rows.column("codes").to_pylist()]
    toxic = np.array([np.nan if t is None else t for t in rows.column("toxic").to_pylist()], dtype=np.float64)
    labelled = np.flatnonzero(~np.isnan(toxic))
    nothing = ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), float(np.log((np.nansum(toxic) + 0.5) / (len(labelled) - np.nansum(toxic) + 1.0))))
    if not np.nansum(toxic) or np.nansum(toxic) == len(labelled):
        return nothing
    voters = _voters([documents[i] for i in labelled], toxic[labelled])
    if not len(voters):
        return nothing
    posterior = label_model(_together(_presence(documents, voters))[0], toxic)

    codes, at = np.unique(np.concatenate(documents), return_inverse=True)
    weight = np.repeat(posterior, [len(d) for d in documents])
    in_toxic = (np.bincount(at, weights=weight) + 0.5) / (posterior.sum() + 1)
    in_clean = (np.bincount(at, weights=1 - weight) + 0.5) / ((1 - posterior).sum() + 1)
    telling = np.abs(np.log(in_toxic / in_clean)) * np.sqrt(np.bincount(at) / len(documents))
    features = np.union1d(np.union1d(voters, _voters(documents, posterior)), codes[np.argsort(-telling, kind="stable")[:TELLING]])
    columns, group = _together(_presence(documents, features))
    weights, bias = _logistic(columns, posterior)
    return ToxicityModel(features, (weights / np.bincount(group))[group], bias)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the whole ``text`` is toxic; an empty text has one too."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(column: pa.Array) -> pa.Array:
        found = []
        for first in range(0, len(column), SCORED_TEXTS):
            texts = text_bytes(column.slice(first, SCORED_TEXTS))
            found += [shared.value.scores(texts[a:b]) for a, b in text_chunks(texts, SCORED_BYTES)]
        return pa.array(np.concatenate([*found, np.zeros(0)]))

    return documents.drop("toxicity").withColumn("toxicity", toxicity("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that a fifth of the labels did not see."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(documents.filter(~held_out), spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out))
    return with_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
