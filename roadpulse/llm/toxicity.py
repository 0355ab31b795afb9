"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is fitted online with FTRL-proximal: every weight has its own learning
rate, and an L1 penalty keeps weights at zero until their feature has proved
useful, so a model of a million possible weights travels to the tasks as the
few thousand that are not zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import WORD_CHARACTERS, Hasher, find_words, mix, text_slices

# Features are numbered below this; the weights take 4 MB at most.
FEATURES = 1 << 20
# The model is fitted on at most so many labelled rows: those with the smallest hashes of their ids.
MAX_TRAINING_ROWS = 20_000

# Learning rate, its offset, the penalties, and how often the fit goes through the rows.
ALPHA, BETA, L1, L2, PASSES = 1.0, 1.0, 8.0, 0.1, 5


class Weights(NamedTuple):
    """The weights that are not zero, by feature number, and the bias."""

    features: np.ndarray
    values: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(FEATURES, dtype=np.float32)
        out[self.features] = self.values
        return out


def hashed_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of all words, word pairs and pairs with one word between, for runs of texts.

    Text i of a run has the features numbers[first[i]:first[i + 1]].
    """
    hasher = Hasher()
    for texts in text_slices(column):
        words = find_words(texts, WORD_CHARACTERS)
        one = hasher.words(texts, words)
        owner = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(words.first))
        parts, owners = [one], [owner]
        for gap in (1, 2):
            together = np.flatnonzero(owner[:-gap] == owner[gap:])
            parts.append(mix(one[together] * np.uint64(2 * gap + 1) + one[together + gap]))
            owners.append(owner[together])
        numbers, owner = np.concatenate(parts) & np.uint64(FEATURES - 1), np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        yield numbers[order].astype(np.int32), np.searchsorted(owner[order], np.arange(len(texts.offsets)))


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray) -> Weights:
    """Logistic regression over which features a text has, fitted in the given order of rows.

    The last coordinate is the bias. Without rows, the bias alone says that nothing is toxic.
    """
    if not len(rows):
        return Weights(np.zeros(0, np.int32), np.zeros(0, np.float32), -20.0)
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        useful = np.maximum(np.abs(z[at]) - L1, 0) * np.sign(z[at])
        return -useful / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    rows = [np.append(np.unique(row), FEATURES) for row in rows]
    for _ in range(PASSES):
        for at, label in zip(rows, labels):
            w = weights(at)
            gradient = sigmoid(w.sum()) - label
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - rate * w
            n[at] += gradient**2
    fitted = weights(slice(None))
    features = np.flatnonzero(fitted[:-1])
    return Weights(features.astype(np.int32), fitted[features].astype(np.float32), float(fitted[-1]))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Weights:
    """Learn from labelled texts; `labels` holds ids and 0/1 labels.

    Ids, labels or texts that are null are left out. Features are extracted
    where the texts are; one task then fits the bounded sample in the order of
    the ids' hashes, so the same rows always give the same model.
    """
    order = F.xxhash64("_id")
    sample = (
        labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
        .dropna()
        .distinct()
        .orderBy(order, "_id", "_label")
        .limit(MAX_TRAINING_ROWS)
    )
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).dropna()
    # The sample has at most 20,000 narrow rows.
    labelled = texts.join(F.broadcast(sample), "_id").select(order.alias("at"), "_label", "_text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for numbers, first in hashed_features(batch.column("_text")):
                part = batch.slice(done, len(first) - 1)
                done += len(first) - 1
                features = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(numbers, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("at"), part.column("_label"), features], ["at", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(at, label, np.unique(row.values.to_numpy())) for b in batches for at, label, row in zip(b["at"].to_pylist(), b["label"].to_pylist(), b["features"])]
        rows.sort(key=lambda row: (row[0], row[1], len(row[2])))
        model = fit_ftrl([row[2] for row in rows], np.array([row[1] for row in rows]))
        yield pa.RecordBatch.from_pydict({"features": [model.features.tobytes()], "weights": [model.values.tobytes()], "bias": [model.bias]})

    features = labelled.mapInArrow(extract, "at long, label int, features array<int>")
    fitted = features.repartition(1).mapInArrow(fit, "features binary, weights binary, bias double").first()
    return Weights(np.frombuffer(fitted.features, np.int32), np.frombuffer(fitted.weights, np.float32), fitted.bias)


def toxicity_score(text: Column, model: Weights) -> Column:
    """How likely a whole text is toxic, from 0 to 1; null texts are scored as empty ones."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = model.dense()
        for column in columns:
            scores = [np.zeros(0)]
            for numbers, first in hashed_features(column):
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                useful = np.flatnonzero(weights[numbers])
                present = np.unique(owner[useful] * FEATURES + numbers[useful])
                sums = np.bincount(present // FEATURES, weights[present % FEATURES], len(first) - 1)
                scores.append(sigmoid(sums + model.bias))
            yield pa.array(np.concatenate(scores), pa.float64())

    return score(text)
