"""Ranking measures over score tables, on odd scores and whatever the ranges."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from widelab.operators import scores

NONE = float("nan")


@pytest.fixture(scope="module")
def table():
    pick = random.Random(3)
    draw = [-math.inf, -5e9, -1.5, -0.0, 0.0, 0.1, 0.3, 7.0, 1e12, math.inf, None, NONE]
    rows = [("a", pick.choice(draw), pick.random() < 0.4) for _ in range(900)]
    rows += [("b", pick.gauss(i % 2, 2), i % 2 == 1) for i in range(600)]
    return rows + [("constant", 4.0, i < 3) for i in range(9)] + [("one kind", 1.0, False)] * 4 + [("no score", NONE, True)] * 2


@pytest.mark.parametrize("partitions", [1, 7])
def test_auc_and_thresholds_as_by_all_pairs(spark, table, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that there are several ranges
    try:
        rows = spark.createDataFrame(table, "name string, score double, hit boolean")
        auc = {r["name"]: r for r in scores.exact_auc(rows, ["name"], "score", F.col("hit")).collect()}
        best = {r["name"]: r for r in scores.best_thresholds(rows, ["name"], "score", F.col("hit")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert set(auc) == {"a", "b", "constant", "one kind", "no score"} and set(best) == set(auc) - {"no score"}
    for name in auc:
        kept = [(s, hit) for n, s, hit in table if n == name and s is not None and not math.isnan(s)]
        high, low = [s for s, hit in kept if hit], [s for s, hit in kept if not hit]
        assert (auc[name]["n_positive"], auc[name]["n_negative"]) == (len(high), len(low))
        if not high or not low:
            assert auc[name]["auc"] is None
            continue
        wins = sum((h > s) + (h == s) / 2 for h in high for s in low)
        assert auc[name]["auc"] == pytest.approx(wins / len(high) / len(low), abs=1e-12)
        f1 = lambda t: 2 * sum(h >= t for h in high) / (len(high) + sum(s >= t for s, _ in kept))
        assert best[name]["threshold"] == max({s for s, _ in kept}, key=lambda t: (f1(t), t))
        assert best[name]["f1"] == pytest.approx(f1(best[name]["threshold"]))
    assert auc["constant"]["auc"] == 0.5 and best["one kind"]["threshold"] is None
