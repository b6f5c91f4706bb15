"""Two-dimensional t-SNE and UMAP layouts whose coordinates stay in a Spark table.

1. A kNN graph of the (pre-reduced) points is built block-wise.
2. Each point's edge weights are calibrated: t-SNE matches a perplexity, UMAP
   makes them sum to ``log2(k)``.  Joining each edge with its reverse makes them
   symmetric (t-SNE: ``(p_ij + p_ji) / 2n``; UMAP: fuzzy union ``a + b - ab``).
3. Points that start close together form a block of bounded size.  In each round
   one task per block takes a number of gradient steps for its points.  It gets
   the current coordinates of their neighbours elsewhere by a join, and a
   bounded sample of all other points, which stands for their repulsion.  t-SNE's
   normaliser is summed over all points after each round.

A layout of one block has no points elsewhere, so it takes all steps in one
round and follows the methods' objectives exactly.  Layouts are judged by how
well they keep neighbours, not by their coordinates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelab import session as wsession
from widelab.operators import embed, sampling

# UMAP kernel parameters fitted for min_dist = 0.1 and spread = 1.
UMAP_A = 1.577
UMAP_B = 0.895
#: Repelling points that UMAP draws for each edge.
UMAP_NEGATIVES = 5
BLOCK_POINTS = 2048
#: Points that stand for all those outside a block.
FAR_POINTS = 2048
STEPS_PER_ROUND = 25
TSNE_STEPS, UMAP_STEPS = 1000, 500
EARLY_STEPS, EARLY_EXAGGERATION = 250, 12.0

STATE = "col_pos long, block int, x double, y double, vx double, vy double, gx double, gy double, z double"


def _calibrate(pdf: pd.DataFrame, mode: str, target: float) -> pd.DataFrame:
    """Per-source edge weights from neighbour distances, vectorised per bucket."""
    out = []
    for src, g in pdf.groupby("src", sort=False):
        d = g["distance"].to_numpy(dtype=np.float64)
        if mode == "tsne":
            d2 = d * d
            lo, hi, beta = 0.0, np.inf, 1.0
            for _ in range(64):
                e = np.exp(-(d2 - d2.min()) * beta)
                s = e.sum()
                p = e / s
                h = -(p * np.log(np.maximum(p, 1e-300))).sum()
                if abs(h - target) < 1e-5:
                    break
                if h > target:
                    lo = beta
                    beta = beta * 2 if hi == np.inf else (beta + hi) / 2
                else:
                    hi = beta
                    beta = (beta + lo) / 2
            w = p
        else:
            rho = d.min() if len(d) else 0.0
            lo, hi, sigma = 0.0, np.inf, 1.0
            for _ in range(64):
                s = np.exp(-np.maximum(0.0, d - rho) / sigma).sum()
                if abs(s - target) < 1e-5:
                    break
                if s > target:
                    hi = sigma
                    sigma = (lo + hi) / 2
                else:
                    lo = sigma
                    sigma = sigma * 2 if hi == np.inf else (lo + hi) / 2
            w = np.exp(-np.maximum(0.0, d - rho) / sigma)
        out.append(pd.DataFrame({"src": g["src"].to_numpy(), "dst": g["dst"].to_numpy(), "w": w}))
    if not out:
        return pd.DataFrame({"src": pd.Series(dtype="int64"), "dst": pd.Series(dtype="int64"),
                             "w": pd.Series(dtype="float64")})
    return pd.concat(out, ignore_index=True)


def affinities(knn: DataFrame, n: int, mode: str, perplexity: float = 30.0, k: int = 15) -> DataFrame:
    """Symmetric edge weights (src, dst, w) of a kNN graph (col_pos, neighbor, distance)."""
    buckets = max(1, math.ceil(n / 20_000))
    target = math.log(perplexity) if mode == "tsne" else math.log2(k)
    cal = (knn.select(F.col("col_pos").alias("src"), F.col("neighbor").alias("dst"), "distance",
                      F.pmod(F.xxhash64("col_pos"), F.lit(buckets)).alias("bk"))
           .groupBy("bk").applyInPandas(lambda pdf: _calibrate(pdf, mode, target),
                                        "src long, dst long, w double"))
    rev = cal.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("w").alias("w2"))
    both = cal.join(rev, ["src", "dst"], "full_outer")
    a = F.coalesce("w", F.lit(0.0))
    b = F.coalesce("w2", F.lit(0.0))
    w = (a + b) / F.lit(2.0 * n) if mode == "tsne" else a + b - a * b
    return both.select("src", "dst", w.alias("w")).where(F.col("w") > 0)


# --------------------------------------------------------------------------- steps within a block

@dataclass(frozen=True)
class Round:
    """What all blocks of a round share."""

    method: str
    first_step: int
    steps: int
    n: int
    normaliser: float | None  # t-SNE's sum over all pairs after the last round
    far: np.ndarray           # identifiers, x and y of the sampled points


def _pulls(kind: str, own: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the repulsion that ``others`` exert on each own point, and (t-SNE) of their similarities to it."""
    square = np.maximum((own**2).sum(1)[:, None] + (others**2).sum(1) - 2 * own @ others.T, 0)
    if kind == "tsne":
        near = 1 / (1 + square)
        force = near * near
        similar = near.sum(1)
    else:
        force = 2 * UMAP_B / ((0.001 + square) * (1 + UMAP_A * square**UMAP_B))
        similar = np.zeros(len(own))
    return own * force.sum(1)[:, None] - force @ others, similar


def _gradient(at: Round, step: int, points: np.ndarray, size: int, far: np.ndarray, edges: tuple, elsewhere: float | None):
    """Gradient for the first ``size`` points and their similarity sums; the other points are neighbours elsewhere."""
    own, (src, dst, weight) = points[:size], edges
    push, similar = _pulls(at.method, own, own)
    similar = similar - (at.method == "tsne")  # a point is not its own neighbour
    if len(far):
        share = (at.n - size) / len(far)
        push_far, similar_far = _pulls(at.method, own, far)
        push, similar = push + share * push_far, similar + share * similar_far
    apart = points[src] - points[dst]
    square = (apart**2).sum(1)
    if at.method == "tsne":
        pull = weight / (1 + square) * (EARLY_EXAGGERATION if step < EARLY_STEPS else 1)
        total = similar.sum() + elsewhere if elsewhere is not None else similar.sum() * at.n / size
        push = push / max(total, 1e-12)
    else:
        square = np.maximum(square, 1e-6)
        pull = 2 * weight * 2 * UMAP_A * UMAP_B * square ** (UMAP_B - 1) / (1 + UMAP_A * square**UMAP_B)
        push = push * (UMAP_NEGATIVES / at.n) * np.bincount(src, weight, minlength=size)[:, None]
    pulled = np.column_stack([np.bincount(src, pull * apart[:, i], minlength=size) for i in (0, 1)])
    return 4 * (pulled - push) if at.method == "tsne" else pulled - push, similar


def _mover(at: Round) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    return lambda rows, edges: _move_block(rows, edges, at)


def _move_block(rows: pd.DataFrame, edges: pd.DataFrame, at: Round) -> pd.DataFrame:
    """The block's own points after this round's steps."""
    own = rows["own"].to_numpy()
    rows = pd.concat([rows[own].sort_values("col_pos"), rows[~own]])
    size = int(own.sum())
    place = pd.Index(rows["col_pos"])
    links = (place.get_indexer(edges["src"]), place.get_indexer(edges["dst"]), edges["w"].to_numpy())
    points = rows[["x", "y"]].to_numpy(copy=True)
    speed, gain = rows[["vx", "vy"]].to_numpy(copy=True)[:size], rows[["gx", "gy"]].to_numpy(copy=True)[:size]
    far = at.far[~np.isin(at.far[:, 0], place[:size])][:, 1:]
    similar = rows["z"].to_numpy()[:size]
    elsewhere = None if at.normaliser is None else max(at.normaliser - similar.sum(), 0)
    if size == at.n:
        elsewhere = 0.0
    rate = max(at.n / EARLY_EXAGGERATION / 4, 50) if at.method == "tsne" else 0.1
    for step in range(at.first_step, at.first_step + at.steps):
        gradient, similar = _gradient(at, step, points, size, far, links, elsewhere)
        gain = np.maximum(np.where(gradient * speed < 0, gain + 0.2, gain * 0.8), 0.01)
        decay = 1 if at.method == "tsne" else 1 - step / UMAP_STEPS
        speed = (0.5 if step < EARLY_STEPS else 0.8) * speed - rate * decay * gain * gradient
        points[:size] += speed
    out = rows[:size]
    return pd.DataFrame({"col_pos": out["col_pos"], "block": out["block"], "x": points[:size, 0], "y": points[:size, 1],
                         "vx": speed[:, 0], "vy": speed[:, 1], "gx": gain[:, 0], "gy": gain[:, 1], "z": similar})


# --------------------------------------------------------------------------- rounds

def _stored(df: DataFrame) -> DataFrame:
    path = wsession.scratch_path(df.sparkSession, "layout")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _start(points: DataFrame, n: int, spread: float) -> DataFrame:
    """Two principal components of standard deviation ``spread``, in blocks of neighbours along the first."""
    flat, _ = embed.pca(points.select("col_pos", F.col("coords").alias("features")), 2)
    flat = flat.select("col_pos", F.col("coords")[0].alias("x"), F.coalesce(F.get("coords", F.lit(1)), F.lit(0.0)).alias("y"))
    scale = spread / max(flat.agg(F.stddev_pop("x")).first()[0] or 0.0, 1e-12)
    # Equal points would never part.
    jitter = lambda axis: (F.pmod(F.xxhash64("col_pos", F.lit(axis)), F.lit(2001)) / 1000 - 1) * spread * 1e-2
    flat = flat.select("col_pos", *[(F.col(c) * scale + jitter(c)).alias(c) for c in ("x", "y")])
    blocks = flat.repartitionByRange(math.ceil(n / BLOCK_POINTS), "x", "y").withColumn("block", F.spark_partition_id())
    zero, one = F.lit(0.0), F.lit(1.0)
    return _stored(blocks.select("col_pos", "block", "x", "y", zero.alias("vx"), zero.alias("vy"), one.alias("gx"),
                                 one.alias("gy"), zero.alias("z")))


def embed_layout(points: DataFrame, method: str, n: int, perplexity: float = 30.0, k: int = 15,
                 iterations: int | None = None) -> DataFrame:
    """Layout of (col_pos, coords) points by 'tsne' or 'umap': returns (col_pos, dim1, dim2)."""
    if n < 3:
        return points.select("col_pos", F.rand(0).alias("dim1"), F.lit(0.0).alias("dim2"))
    perplexity = min(perplexity, max(5, (n - 1) // 3))
    near = min(n - 1, int(3 * perplexity) if method == "tsne" else k)
    state = _start(points, n, 1e-4 if method == "tsne" else 5.0)
    blocks = state.select("col_pos", "block")
    edges = affinities(embed.knn_graph(points, near), n, method, min(perplexity, near), near)
    edges = _stored(edges.join(blocks.withColumnRenamed("col_pos", "src"), "src"))
    elsewhere = _stored(edges.select("block", F.col("dst").alias("col_pos")).distinct().join(blocks, ["col_pos", "block"], "left_anti"))
    steps = iterations or (TSNE_STEPS if method == "tsne" else UMAP_STEPS)
    one_block = n <= BLOCK_POINTS
    each = steps if one_block else STEPS_PER_ROUND
    normaliser = None
    for first in range(0, steps, each):
        far = np.zeros((0, 3))
        if not one_block:
            some = state.orderBy(F.xxhash64("col_pos", F.lit(first))).limit(FAR_POINTS)
            far = some.select("col_pos", "x", "y").toPandas().to_numpy(dtype=float)
        at = Round(method, first, min(each, steps - first), n, normaliser, far)
        there = elsewhere.join(state.drop("block"), "col_pos").select(*state.columns, F.lit(False).alias("own"))
        rows = state.withColumn("own", F.lit(True)).unionByName(there)
        state = _stored(rows.groupBy("block").cogroup(edges.groupBy("block"))
                        .applyInPandas(_mover(at), STATE))
        if method == "tsne" and not one_block:
            normaliser = state.agg(F.sum("z")).first()[0]
    return state.select("col_pos", F.col("x").alias("dim1"), F.col("y").alias("dim2"))


# --------------------------------------------------------------------------- more points on a finished layout

def _middles(spots: np.ndarray, weights: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The point of least weighted distance to each row's spots (rows x spots x 2); unlike a mean it keeps to the majority."""
    at = (spots * weights[:, :, None]).sum(1) / weights.sum(1)[:, None]
    for _ in range(rounds):
        pull = weights / np.maximum(np.linalg.norm(spots - at[:, None], axis=2), 1e-9)
        at = (spots * pull[:, :, None]).sum(1) / pull.sum(1)[:, None]
    return at


def place_on_map(points: DataFrame, landmarks: DataFrame, k: int = 15) -> DataFrame:
    """Add dim1 and dim2 to ``points`` (with coords): the middle of the spots of the ``k`` nearest landmarks.

    ``landmarks`` (col_pos, coords, dim1, dim2) are a sample of stated size, which
    every task gets whole.  A point's place depends on them alone.
    """
    known = landmarks.select("col_pos", "coords", "dim1", "dim2").toPandas().sort_values("col_pos")
    spots = known[["dim1", "dim2"]].to_numpy()
    shared = points.sparkSession.sparkContext.broadcast((np.stack(known["coords"].to_numpy()), spots)) if len(known) else None
    schema = points.drop("coords").schema.add("dim1", "double").add("dim2", "double")

    def place(batches):
        there, spots = shared.value
        near = min(k, len(there))
        for whole in batches:
            for start in range(0, len(whole), FAR_POINTS):
                rows = whole.iloc[start:start + FAR_POINTS]
                here = np.stack(rows["coords"].to_numpy())
                square = (here**2).sum(1)[:, None] + (there**2).sum(1) - 2 * here @ there.T
                nearest = np.argsort(square, axis=1, kind="stable")[:, :near]
                distance = np.sqrt(np.maximum(np.take_along_axis(square, nearest, axis=1), 0))
                beyond = distance - distance[:, :1]
                weights = np.exp(-beyond / np.maximum(beyond.mean(1, keepdims=True), 1e-12))
                at = _middles(spots[nearest], weights)
                yield rows.drop(columns="coords").assign(dim1=at[:, 0], dim2=at[:, 1])

    return points.mapInPandas(place, schema)
