"""Neighbours in the plane by brute force, and layouts in one block and in several."""

from __future__ import annotations

import numpy as np
import pytest

from widelab.operators import layout, plane
from widelab.plans import embedding


def nearest(ids: np.ndarray, points: np.ndarray, k: int) -> dict[int, set[int]]:
    """The k nearest others of each point, equal distances by number."""
    apart = np.sqrt(((points[:, None] - points) ** 2).sum(-1))
    np.fill_diagonal(apart, np.inf)
    return {int(i): {int(ids[j]) for j in np.lexsort((ids, row))[:min(k, len(ids) - 1)]} for i, row in zip(ids, apart)}


def found_in_plane(spark, ids, points, k):
    rows = spark.createDataFrame([(int(i), float(x), float(y)) for i, (x, y) in zip(ids, points)], "col_pos long, x double, y double")
    out = {int(i): set() for i in ids}
    for r in plane.nearest_in_plane(rows, k).collect():
        out[r["col_pos"]].add(r["neighbor"])
    return out


def test_neighbours_in_the_plane(spark, monkeypatch):
    monkeypatch.setattr(plane, "CROWD", 8)
    draw = np.random.default_rng(2)
    points = np.concatenate([draw.normal(0, 1e-4, (80, 2)), draw.uniform(-50, 50, (40, 2)), np.tile([[3.0, 3.0]], (60, 1)), [[1e4, -1e4]]])
    ids = draw.permutation(len(points)) + 5
    assert found_in_plane(spark, ids, points, 7) == nearest(ids, points, 7)
    for few in (1, 2, 4):
        assert found_in_plane(spark, ids[:few], points[:few], 7) == nearest(ids[:few], points[:few], 7)


@pytest.mark.parametrize("block", [2048, 100])
@pytest.mark.parametrize("method", ["tsne", "umap"])
def test_layouts_keep_neighbours(spark, monkeypatch, method, block):
    monkeypatch.setattr(layout, "BLOCK_POINTS", block)
    monkeypatch.setattr(layout, "STEPS_PER_ROUND", 50)
    draw = np.random.default_rng(1)
    points = np.repeat(draw.normal(0, 3, (40, 20)), 9, axis=0) + draw.normal(0, 1, (360, 20))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "col_pos long, coords array<double>")
    placed = layout.embed_layout(rows, method, len(points), iterations=400).toPandas().sort_values("col_pos")
    there, ids = placed[["dim1", "dim2"]].to_numpy(), np.arange(len(points))
    kept = lambda flat: np.mean([len(a & b) / 8 for a, b in zip(nearest(ids, points, 8).values(), nearest(ids, flat, 8).values())])
    main = np.linalg.svd(points - points.mean(0), full_matrices=False)
    linear = main[0][:, :2] * main[1][:2]
    assert np.isfinite(there).all()
    assert kept(there) > 1.5 * kept(linear)


def test_quality_is_that_of_the_returned_coordinates(spark, study):
    found = embedding.layout_quality(spark, study).toPandas()
    assert found.groupby("method").size().to_dict() == {"pca": 60, "tsne": 60, "umap": 60}
    points = embedding.pca_prereduce(spark, study).toPandas().sort_values("col_pos")
    wanted = nearest(points["col_pos"].to_numpy(), np.stack(points["coords"]), 15)
    for _, rows in found.groupby("method"):
        rows = rows.sort_values("col_pos")
        there = nearest(rows["col_pos"].to_numpy(), rows[["dim1", "dim2"]].to_numpy(), 15)
        assert rows["kept"].tolist() == pytest.approx([len(wanted[i] & there[i]) / 15 for i in rows["col_pos"]])


def test_places_on_a_map(spark):
    """Points of three groups land among their own landmarks, each for itself and without moving any."""
    draw = np.random.default_rng(7)
    group = np.arange(120) % 3
    coords = draw.normal(size=(120, 6)) + 8 * np.eye(6)[group]
    corner = np.array([[0, 0], [50, 0], [0, 50]])
    known = [(i, coords[i].tolist(), *(corner[group[i]] + draw.normal(size=2)).tolist()) for i in range(60)]
    landmarks = spark.createDataFrame(known, "col_pos long, coords array<double>, dim1 double, dim2 double")
    others = spark.createDataFrame([(i, coords[i].tolist()) for i in range(60, 120)], "col_pos long, coords array<double>")
    found = {r["col_pos"]: (r["dim1"], r["dim2"]) for r in layout.place_on_map(others, landmarks).collect()}
    assert found.keys() == set(range(60, 120))
    assert all(np.linalg.norm(corner[group[i]] - at) < 4 for i, at in found.items())
    alone = layout.place_on_map(others.where("col_pos = 77"), landmarks).first()
    assert (alone["dim1"], alone["dim2"]) == pytest.approx(found[77])


def test_landmark_map(spark, study):
    rows = embedding.landmark_map(spark, study, landmarks=24).collect()
    assert len({r["col_pos"] for r in rows}) == len(rows) == 60
    drawn = [r["label"] for r in rows if r["landmark"]]
    assert {c: drawn.count(c) for c in set(drawn)} == {"AAC": 6, "BBC": 6, "CCC": 8, "DDC": 4}
    assert np.isfinite([(r["dim1"], r["dim2"]) for r in rows]).all()
