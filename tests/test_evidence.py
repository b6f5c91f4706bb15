"""Separation by single features and the split of variance, against NumPy."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from widelab.operators import evidence


@pytest.fixture(scope="module")
def matrix():
    """(col_pos, label, batch, feature, value) with ties, gaps, a constant feature and one that a class lacks."""
    draw = np.random.default_rng(6)
    rows = []
    for sample in range(140):
        label = "abbcccc"[sample % 7]
        batch = sample % 3 + 10 * (label == "a")
        values = {"ties": float(draw.integers(0, 6)), "smooth": draw.normal(100 + 3 * (label == "b") + batch, 1), "flat": 2.0,
                  "gaps": [None, float("nan"), float("inf"), draw.normal()][draw.integers(0, 4)],
                  "not in a": None if label == "a" else draw.normal(), "by class": float(ord(label)), "none": None}
        rows += [(sample, label, batch, name, value) for name, value in values.items()]
    return rows


def finite(rows, feature):
    return [(label, batch, v) for _, label, batch, name, v in rows if name == feature and v is not None and np.isfinite(v)]


def test_class_separation(spark, matrix):
    cells = spark.createDataFrame(matrix, "col_pos long, label string, batch int, feature string, value double")
    names = sorted({r[3] for r in matrix}) + ["unknown"]
    pairs = spark.createDataFrame([(c, f) for c in "abcz" for f in names], "label string, feature string")
    found = {(r["label"], r["feature"]): tuple(r)[2:] for r in evidence.class_separation(cells, pairs).collect()}
    assert len(found) == 4 * len(names)
    for (label, feature), row in found.items():
        values = finite(matrix, feature)
        own, rest = [v for c, _, v in values if c == label], [v for c, _, v in values if c != label]
        wins = [(v > w) + (v == w) / 2 for v in own for w in rest]
        wanted = (len(own), len(rest), np.median(own) if own else None, np.median(rest) if rest else None,
                  np.mean(wins) if wins else None)
        assert row == pytest.approx(wanted, abs=1e-12), (label, feature)


def test_variance_shares(spark, matrix):
    cells = spark.createDataFrame(matrix, "col_pos long, label string, batch int, feature string, value double")
    batches = cells.select("col_pos", "batch").distinct()
    found = {r["feature"]: tuple(r)[1:] for r in evidence.variance_shares(cells.drop("batch"), batches).collect()}
    for feature, row in found.items():
        values = finite(matrix, feature)
        v = np.array([x for *_, x in values])
        groups = lambda i, of: np.array([of[[r[i] == s[i] for s in values]].mean() for r in values])
        means = groups(0, v)
        rest = v - means
        whole, within = ((v - v.mean()) ** 2).sum() if len(v) else 0, (rest**2).sum()
        wanted = (len(v), ((means - v.mean()) ** 2).sum() / whole if whole > 1e-9 else None,
                  (groups(1, rest) ** 2).sum() / within if within > 1e-9 else None)
        assert row == pytest.approx(wanted, abs=1e-9), feature
    assert found["flat"][1:] == (None, None) and found["by class"][1:] == (1, None)


def test_tasks_rank_no_more_values_as_samples_grow(spark, monkeypatch):
    monkeypatch.setattr(evidence, "RANKED_AT_ONCE", 100)
    cells = spark.range(6000).select((F.col("id") % 60).cast("string").alias("feature"))
    spread = evidence._by_feature(cells, 6000)
    assert spread.rdd.getNumPartitions() == 60
    homes = spread.withColumn("part", F.spark_partition_id()).groupBy("feature").agg(F.count_distinct("part").alias("n"))
    assert homes.where("n = 1").count() == 60
