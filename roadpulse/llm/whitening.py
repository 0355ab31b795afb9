"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

The covariance of all different vectors is added up where they are. Its
eigenvectors are first worked out in 32-bit floating point, which is quick, and
then corrected in higher precision by matrix multiplications alone (Ogita and
Aishima's refinement), which doubles the number of right digits each time.
Eigenvalues too close together for that are told apart by a small problem of
their own for each such cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

# The precision of the corrections: wider than double where the machine has it.
HIGH = np.longdouble
MAX_CORRECTIONS = 12


class Whitening(NamedTuple):
    """`vectors` different ones with these `sums`; a row of `directions` for each component, with its eigenvalue.

    `total` is the sum of all eigenvalues, `identity_error` the largest entry of
    the whitened vectors' covariance less the identity, as measured on them.
    """

    vectors: int
    sums: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    total: float
    identity_error: float

    def scaled(self) -> np.ndarray:
        """The directions over the square roots of their eigenvalues."""
        return self.directions / np.sqrt(self.eigenvalues)[:, None]


def grid_vectors(vectors: DataFrame, scale: int = 256, vector: str = "embedding") -> DataFrame:
    """`vectors` with their components as whole numbers, floor(scale * c), in the column `grid`.

    Left out are rows whose vector is null, empty or holds null or non-finite
    entries, or entries whose multiple leaves 64 bits.
    """
    entries = F.col(vector).cast("array<double>")
    fits = F.forall(entries, lambda c: F.coalesce(F.abs(c) * scale < float(1 << 63), F.lit(False)))
    whole = F.transform(entries, lambda c: F.floor(c * scale).cast("long"))
    return vectors.where((F.size(entries) > 0) & fits).withColumn("grid", whole)


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from the column `grid`, in which each different vector counts once, however many rows hold it.

    Only vectors of the commonest length take part, the longer of equally common
    ones. There are fewer components than asked for if the vectors vary in fewer
    directions. Without any rows, there is no whitening.
    """
    different = vectors.select("grid").distinct().checkpoint()
    common = different.groupBy(F.size("grid").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return None
    different, n = different.where(F.size("grid") == common.width), common["count"]
    sums = add_up(different, LongType(), lambda x: x.sum(axis=0, keepdims=True))[0]
    # Whole numbers near the means: what is left after them is small and still exact.
    centre = np.array([round(int(s) / n) for s in sums])
    rest = np.array([int(s) - int(c) * n for s, c in zip(sums, centre)]) / n

    def products(x: np.ndarray) -> np.ndarray:
        near = (x - centre).astype(np.float64)
        return near.T @ near

    covariance = add_up(different, DoubleType(), products) / n - np.outer(rest, rest)
    eigenvalues, directions = eigenvectors(covariance)
    total = float(np.trace(covariance))
    # What rounding alone can make of no variance doesn't count as a component.
    k = min(components, int((eigenvalues > len(sums) * np.finfo(np.float64).eps * max(total, 0)).sum()))
    fitted = Whitening(n, sums, directions[:, :k].T.copy(), eigenvalues[:k].copy(), total, 0.0)
    if not k:
        return fitted

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = project(x, fitted)
        return white.T @ white

    # Whitened vectors are centred, as every vector was before it was projected.
    measured = add_up(different, DoubleType(), whitened_products) / n
    return fitted._replace(identity_error=float(np.abs(measured - np.eye(k)).max()))


def add_up(vectors: DataFrame, kind: LongType | DoubleType, matrix: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of matrix(vectors) over all blocks of vectors. Every row of the matrix is added up by itself."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(matrix(_rows(batch.column("grid"))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), _lists(total)], ["row", "part"])

    def add(group: pa.Table) -> pa.Table:
        return pa.table({"row": group["row"][:1], "part": _lists(_rows(group["part"]).sum(axis=0, keepdims=True))})

    schema = f"row long, part {ArrayType(kind).simpleString()}"
    rows = vectors.select("grid").mapInArrow(parts, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([row.part for row in sorted(rows, key=lambda row: row["row"])])


def _rows(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns, to double precision."""
    size = np.abs(matrix).max(initial=0)
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    exact = matrix.astype(HIGH) / size
    found = np.linalg.eigh((matrix / size).astype(np.float32))[1].astype(HIGH)
    values, error = judge(exact, found)
    best = error, values, found
    for _ in range(MAX_CORRECTIONS):
        found = correct(exact, found, error)
        values, error = judge(exact, found)
        # A cluster's own vectors can look worse for one step; the best of all steps counts.
        best = min(best, (error, values, found), key=lambda step: step[0])
        if error < np.finfo(np.float64).eps / 4:
            break
    _, values, found = best
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(np.float64), found[:, order].astype(np.float64)


def judge(exact: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, float]:
    """The eigenvalues that go with approximate eigenvectors, and how far these are from being orthonormal and diagonalising."""
    inner, norms = found.T @ exact @ found, found.T @ found
    values = np.diag(inner) / np.diag(norms)
    off, skew = inner - np.diag(np.diag(inner)), norms - np.eye(len(norms), dtype=norms.dtype)
    return values, float(np.sqrt((off**2).sum()) + np.sqrt((exact**2).sum()) * np.sqrt((skew**2).sum()))


def correct(exact: np.ndarray, found: np.ndarray, error: float) -> np.ndarray:
    """One refinement of all eigenvectors."""
    skew = np.eye(len(exact), dtype=exact.dtype) - found.T @ found
    inner = found.T @ exact @ found
    values = np.diag(inner) / (1 - np.diag(skew))
    # Eigenvalues closer than this can't be told apart by dividing by their difference, nor beyond the precision of the matrix.
    close = max(2 * error, len(exact) * np.finfo(np.float64).eps)
    gap = values[None, :] - values[:, None]
    apart = np.abs(gap) > close
    better = found + found @ np.where(apart, (inner + values[None, :] * skew) / np.where(apart, gap, 1), skew / 2)
    for cluster in clusters(values, close):
        better[:, cluster] = split_cluster(exact, better[:, cluster])
    return better


def clusters(values: np.ndarray, close: float) -> list[np.ndarray]:
    """Places of two or more eigenvalues of which each is close to the next."""
    order = np.argsort(values)
    parts = np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1)
    return [part for part in parts if len(part) > 1]


def split_cluster(exact: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Eigenvectors within the space of a cluster, from what tells its eigenvalues apart after their mean is taken off."""
    basis = _orthonormal(basis)
    small = basis.T @ exact @ basis
    small = (small - np.eye(len(small), dtype=exact.dtype) * np.trace(small) / len(small)).astype(np.float64)
    return _orthonormal(basis @ np.linalg.eigh((small + small.T) / 2)[1].astype(exact.dtype))


def _orthonormal(basis: np.ndarray) -> np.ndarray:
    """Make nearly orthonormal columns orthonormal, two steps of Newton's iteration for the nearest such basis."""
    for _ in range(2):
        basis = basis @ (3 * np.eye(basis.shape[1], dtype=basis.dtype) - basis.T @ basis) / 2
    return basis


def project(grid: np.ndarray, model: Whitening) -> np.ndarray:
    """Vectors less the mean, on each component in units of its standard deviation."""
    mean = np.array([int(s) / model.vectors for s in model.sums])
    return (grid - mean) @ model.scaled().T


def deviations(grid: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """The sum over dimensions of (n * x - S)^2, and whether it fits into 64 bits."""
    n, sums = model.vectors, model.sums
    about = ((grid * float(n) - sums.astype(np.float64)) ** 2).sum(axis=1)
    # Whole numbers wrap around on the way, and back again where the result fits.
    return ((grid * np.int64(n) - sums.astype(np.int64)) ** 2).sum(axis=1), about < float(1 << 62)


def whiten(grid: Column, model: Whitening) -> Column:
    """A struct of `deviation`, exact or null beyond 64 bits, and `whitened`, one number for each component.

    Null for vectors of another length than those that the model has learnt from.
    """

    @F.arrow_udf("deviation long, whitened array<double>")
    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            usual = column.value_lengths().fill_null(-1).to_numpy() == len(model.sums)
            rows = _rows(column.filter(pa.array(usual))) if usual.any() else np.zeros((0, len(model.sums)), np.int64)
            deviation, fits = deviations(rows, model)
            place = pa.array(np.cumsum(usual) - 1, pa.int64(), mask=~usual)
            fields = [pa.array(deviation, mask=~fits), _lists(project(rows, model))]
            yield pa.StructArray.from_arrays(fields, ["deviation", "whitened"]).take(place)

    return apply(grid)
