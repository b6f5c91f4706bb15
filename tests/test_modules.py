"""Modules of correlated features against NumPy's correlation table."""

from __future__ import annotations

import numpy as np
import pytest

from widelab.operators import modules


@pytest.fixture(scope="module")
def table():
    """Samples x features: chains of correlated features that cross strips, some falling, and loners."""
    draw = np.random.default_rng(3)
    values = draw.normal(size=(90, 23))
    for a, b in ((0, 9), (9, 17), (17, 4), (5, 6), (6, 22), (12, 13)):
        values[:, b] = values[:, a] * (-3 if b % 2 else 2) + draw.normal(size=90) * 1.2 + 50
    return values


def by_definition(values, names, limit):
    linked = np.abs(np.corrcoef(values.T)) >= limit
    np.fill_diagonal(linked, False)
    reach = np.linalg.matrix_power(linked.astype(float) + np.eye(len(names)), len(names)) > 0
    return {n: (linked[i].sum(), min(np.array(names)[reach[i]]), reach[i].sum()) for i, n in enumerate(names)}


@pytest.mark.parametrize("limit", [0.3, 0.7, 0.95])
def test_modules(spark, table, limit):
    names = [f"{'Gg'[i % 2]}{i}" for i in range(table.shape[1])]
    rows = [(s, n, float(v)) for s, sample in enumerate(table) for n, v in zip(names, sample)]
    cells = spark.createDataFrame(rows, "col_pos long, feature string, value double")
    found = modules.correlated_modules(cells, limit, strip=5, share=40).collect()
    assert {r["feature"]: tuple(r)[1:] for r in found} == by_definition(table, names, limit)
    assert len(found) == len(names)


def test_no_features(spark):
    assert modules.correlated_modules(spark.createDataFrame([], "col_pos long, feature string, value double")).count() == 0


def test_samples_are_shuffled_once(spark, table, monkeypatch):
    names = [f"g{i:02}" for i in range(table.shape[1])]
    cells = spark.createDataFrame([(s, n, float(v)) for s, sample in enumerate(table) for n, v in zip(names, sample)],
                                  "col_pos long, feature string, value double")
    strips, _ = modules.scaled_strips(cells, strip=5)
    plan = modules._sums_of_products(strips.cache(), 0, 1)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInPandas" in plan and "Repartition" not in plan and "FlatMapGroups" not in plan
    sums = np.stack([r["products"] for r in modules._sums_of_products(strips.coalesce(1), 0, 1).orderBy("place").collect()])
    assert np.allclose(sums, np.corrcoef(table.T)[:5, 5:10])
