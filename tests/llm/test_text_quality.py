"""Quality scores: the discriminant against its formula, statistics against plain counts, and accuracy on unseen texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import text_quality
from roadpulse.llm.text_quality import discriminant, fit_quality, log_odds, quality_score, text_statistics


def test_statistics_of_a_text():
    texts = ["Ab ab, ab, ab,\n12 #", None, "", "É é", "Ab ab, ab, ab,\n12 #"]
    rows = text_statistics(pa.array(texts))
    lengths = [2, 3, 3, 3, 2, 1]
    share = lambda count, total: math.log((count + 0.5) / (total + 1))
    expected = [math.log1p(6), math.log1p(np.mean(lengths)), math.log1p(np.std(lengths)), share(2, 6)]
    expected += [share(n, 19) for n in (1, 2, 3, 1, 1)]
    assert rows[0] == pytest.approx(expected) and (rows[0] == rows[4]).all() and (rows[1] == rows[2]).all()


def test_discriminant_is_a_difference_of_normal_densities():
    rng = np.random.default_rng(8)
    groups = [rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + shift for n, shift in ((40, 0), (90, 2))]
    model = discriminant(np.array([40.0, 90.0]), np.array([g.sum(0) for g in groups]), np.array([g.T @ g for g in groups]))
    own = [np.cov(g.T, bias=True) for g in groups]
    shared = (40 * own[0] + 90 * own[1]) / 130
    x, densities = rng.normal(size=3), []
    for group, cov in zip(groups, own):
        cov = (1 - text_quality.SHRINKAGE) * cov + text_quality.SHRINKAGE * shared + text_quality.RIDGE * np.eye(3)
        away = x - group.mean(axis=0)
        densities.append(math.log(len(group)) - (math.log(np.linalg.det(cov)) + away @ np.linalg.solve(cov, away)) / 2)
    assert log_odds(model, x[None])[0] == pytest.approx(densities[1] - densities[0])


def test_quality_of_unseen_texts(spark):
    """Made-up texts; the poor ones shout or repeat themselves."""
    rng = random.Random(2)
    made = []
    for i in range(800):
        words = [rng.choice(["road", "a", "sensor", "Light", "and", "counts"]) for _ in range(rng.randint(1, 80))]
        good = int(i % 4 > 0)
        text = " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words) if i % 8 else " ".join(w for w in words for _ in range(6))
        made.append((i, text, good, "n"))
    odd = [(None, None, None, None), (900, "", None, None), (901, None, 1, None), (902, "x " * 500_000, 1, None), (903, "two", 2, None)]
    docs = spark.createDataFrame([*made, *odd], "doc_id long, text string, quality int, x string").repartition(4)
    labels = docs.select("doc_id", "quality", F.lit("clash").alias("text")).where("doc_id < 500 OR doc_id > 900 OR doc_id IS NULL")
    model = fit_quality(docs, labels.union(labels))
    scores = docs.select("doc_id", "quality", quality_score(F.col("text"), model).alias("s")).collect()
    right = [(r.s >= 0.5) == (r.quality == 1) for r in scores if r.doc_id and 500 <= r.doc_id < 900]
    assert np.mean(right) > 0.97 and all(0 <= r.s <= 1 for r in scores) and len(scores) == 805
    once = fit_quality(docs, labels)
    assert all(np.allclose(a, b) for a, b in zip(model, once))


def test_one_kind_of_labels_or_none(spark):
    docs = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "doc_id long, text string, quality int")
    assert fit_quality(docs, docs) == 1.0 and fit_quality(docs, docs.limit(0)) == 0.5
    assert docs.limit(0).select(quality_score(F.col("text"), 0.5)).isEmpty() and docs.select(quality_score(F.col("text"), 1.0).alias("s")).first().s == 1
