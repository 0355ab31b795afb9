"""Text quality scores from a regularised quadratic discriminant over document statistics.

Every text becomes a few statistics: how long it is, and which shares of it are
capitals, symbols, repeated words and the like. Good and poor texts each get a
mean and a covariance matrix of their own, drawn towards the matrix that both
share. A score is the difference of the two log densities, each from the
Mahalanobis distance to a class under its Cholesky factor.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import NOT_SPACE, Hasher, find_words, text_slices

# How far each class's covariance is drawn towards the shared one, and what is added to every variance.
SHRINKAGE, RIDGE = 0.3, 0.01

# Characters whose shares are told apart, as classes of bytes; the rest of ASCII's visible characters are symbols.
CAPITALS, DIGITS, MARKS, LETTERS = string.ascii_uppercase, string.digits, ".,;:'-()", string.ascii_lowercase
SYMBOLS = "".join(c for c in string.punctuation if c not in MARKS)
STATISTICS = 9


class Discriminant(NamedTuple):
    """Per class: its log share of the labelled texts, its mean and the inverse of its covariance's Cholesky factor."""

    log_shares: np.ndarray
    means: np.ndarray
    inverse_factors: np.ndarray


def _counter(characters: str) -> np.ndarray:
    chosen = np.zeros(256, dtype=np.int64)
    chosen[list(characters.encode())] = 1
    return chosen


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text, nulls as empty texts.

    Shares are logarithms of (count + 1/2) / (all + 1), so that they spread about
    evenly and short texts are not taken to be more extreme than they are.
    """
    hasher, parts = Hasher(), [np.zeros((0, STATISTICS))]
    classes = [_counter(c) for c in (CAPITALS, DIGITS, MARKS, SYMBOLS, "\n")]
    for texts in text_slices(column, lower=False):
        words = find_words(texts, NOT_SPACE)
        n_words, n_bytes = np.diff(words.first), np.diff(texts.offsets)
        owner = np.repeat(np.arange(len(n_words)), n_words)
        hashes = hasher.words(texts, words)
        again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        repeated = np.bincount(owner[1:][again], minlength=len(n_words))
        lengths = np.bincount(owner, words.ends - words.starts, len(n_words))
        squares = np.bincount(owner, (words.ends - words.starts) ** 2.0, len(n_words))
        mean = lengths / np.maximum(n_words, 1)
        shares = [_log_share(_sums(values[texts.data], texts.offsets), n_bytes) for values in classes]
        spread = np.log1p(np.sqrt(np.maximum(squares / np.maximum(n_words, 1) - mean**2, 0)))
        parts.append(np.column_stack([np.log1p(n_words), np.log1p(mean), spread, _log_share(repeated, n_words), *shares]))
    return np.concatenate(parts)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def _log_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.log((count + 0.5) / (total + 1))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
    """The model from each class's number of texts, sums of their statistics and sums of products of these."""
    means = sums / counts[:, None]
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    shared = scatter.sum(axis=0) / counts.sum()
    own = (1 - SHRINKAGE) * scatter / counts[:, None, None] + SHRINKAGE * shared + RIDGE * np.eye(len(shared))
    return Discriminant(np.log(counts / counts.sum()), means, np.linalg.inv(np.linalg.cholesky(own)))


def log_odds(model: Discriminant, statistics: np.ndarray) -> np.ndarray:
    """Log density of the last class less that of the first, both with their shares of the labelled texts."""
    densities = []
    for log_share, mean, inverse in zip(*model):
        distance = (((statistics - mean) @ inverse.T) ** 2).sum(axis=1)
        densities.append(log_share + np.log(np.diag(inverse)).sum() - distance / 2)
    return densities[-1] - densities[0]


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> Discriminant | float:
    """Learn from all labelled texts; `labels` holds ids and 0/1 labels.

    Ids, labels or texts that are null are left out, and so is everything else
    in the two tables. Rows repeated in `labels` count once, repeated texts each.
    Only sums leave the tasks. If all labels are alike, the model is that label,
    and 0.5 without any.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).where("_label IN (0, 1)").dropna().distinct()
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).dropna()

    @F.arrow_udf("array<double>")
    def measured(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield _lists(text_statistics(column))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 + STATISTICS + STATISTICS**2))
        for batch in batches:
            rows = batch.column("x").flatten().to_numpy().reshape(-1, STATISTICS)
            chosen = batch.column("_label").to_numpy()
            for k in (0, 1):
                x = rows[chosen == k]
                totals[k] += np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), _lists(totals)], ["label", "totals"])

    # The texts stay where they are: only their statistics meet the labels.
    parts = texts.select("_id", measured("_text").alias("x")).join(known, "_id").select("_label", "x").mapInArrow(add_up, "label int, totals array<double>")
    cells = parts.select("label", F.posexplode("totals").alias("at", "value")).groupBy("label", "at").agg(F.sum("value").alias("value")).collect()
    totals = np.zeros((2, 1 + STATISTICS + STATISTICS**2))
    for cell in cells:
        totals[cell.label, cell["at"]] = cell.value
    counts = totals[:, 0]
    if not counts.all():
        return float(counts[1] / counts.sum()) if counts.any() else 0.5
    return discriminant(counts, totals[:, 1 : 1 + STATISTICS], totals[:, 1 + STATISTICS :].reshape(2, STATISTICS, STATISTICS))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def quality_score(text: Column, model: Discriminant | float) -> Column:
    """How likely a whole text is good, from 0 to 1; null texts are scored as empty ones."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(1 / (1 + np.exp(-np.clip(log_odds(model, text_statistics(column)), -30, 30))))

    return score(text)
