"""Whitening against NumPy's own eigenvectors, on small vectors with repeats and odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import whitening
from roadpulse.llm.whitening import eigenvectors, fit_whitening, grid_vectors, whiten

SPECTRA = {
    "even": np.linspace(1, 50, 40),
    "clusters": np.array([5, 5, 5, 5 - 1e-9, 3, *[1.0] * 20]),
    "wide": np.array([5, 5 + 1e-9, 5 + 1e-6, *np.logspace(-12, 0, 30)]),
    "all the same": np.full(6, 2.0),
    "one direction": np.array([3.0, 0, 0, 0]),
    "one": np.array([7.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors_are_right_to_double_precision(name):
    values = SPECTRA[name]
    base = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = base * values @ base.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    assert found == pytest.approx(np.sort(values)[::-1], abs=1e-14 * values.max())
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * values.max()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    made = [(i, [float(x) for x in rng.normal(size=6) * [3, 1, 1, 0.5, 0.2, 0.1]]) for i in range(300)]
    repeats = [(1000 + i, made[i % 3][1]) for i in range(200)]
    odd = [(1, None), (2, []), (3, [None] * 6), (4, [math.nan] * 6), (5, [math.inf] + [0.0] * 5), (6, [1e300] * 6), (2007, [1.0, 2.0]), (None, made[0][1])]
    rows = spark.createDataFrame([(*row, "n") for row in [*made, *repeats, *odd]], "vec_id long, embedding array<double>, grid string").repartition(5)
    vectors = grid_vectors(rows.drop("grid"))
    model = fit_whitening(vectors, components=4)
    grid = np.array(sorted({tuple(math.floor(256 * c) for c in v) for _, v in made}))
    n, sums = len(grid), grid.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    assert (model.vectors, model.sums.tolist()) == (n, sums.tolist()) and model.identity_error < 1e-10
    assert model.eigenvalues == pytest.approx(values[::-1][:4]) and model.total == pytest.approx(values.sum())
    got = vectors.select("vec_id", "embedding", whiten(F.col("grid"), model).alias("w")).collect()
    assert len(got) == 502
    for r in got:
        if r.vec_id == 2007:
            assert r.w is None
            continue
        x = np.array([math.floor(256 * c) for c in r.embedding])
        assert r.w.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        expected = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.abs(r.w.whitened) == pytest.approx(np.abs(expected), abs=1e-9)


def test_fewer_directions_than_components(spark):
    frame = lambda rows: grid_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    line = frame([(i, [float(i), 2.0 * i, 1.0]) for i in range(9)])
    assert len(fit_whitening(line).eigenvalues) == 1
    same = frame([(i, [1.0, 2.0]) for i in range(9)])
    model = fit_whitening(same)
    assert model.vectors == 1 and same.select(whiten(F.col("grid"), model).alias("w")).first().w.whitened == []
    assert fit_whitening(frame([])) is None


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(10**9, np.array([10**9, 0]), np.zeros((0, 2)), np.zeros(0), 1.0, 0.0)
    exact, fits = whitening.deviations(np.array([[3, 0], [1 << 20, 0]]), model)
    assert exact[0] == (2 * 10**9) ** 2 and fits.tolist() == [True, False]
