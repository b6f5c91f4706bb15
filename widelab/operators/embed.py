"""Projections and neighbour graphs of sample vectors.

PCA: the covariance is summed across executors (a d x d matrix, so
features are selected first); components are sign-fixed so that each one's
largest-magnitude loading is positive, and rows are centred and projected
one Arrow batch at a time with the mean and loadings broadcast.

Neighbour graphs: points are cut into blocks of bounded size; each pair of
blocks meets in one pandas task that keeps only the best k candidates per
point, so pairs of points never become rows.  The approximate graph
compares only blocks that are close along random projections.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widelab.operators import sampling

KNN_BLOCK_ROWS = 1024


# --------------------------------------------------------------------------- PCA

MAX_PCA_FEATURES = 20000
#: Rows of the covariance that are added up and sent to the driver together.
COVARIANCE_ROWS = 256
#: Vectors that a task multiplies at once.
VECTORS_AT_ONCE = 1024


def _sum_products(data: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sums over all vectors ``v`` of the products of their centred entries.

    The matrix travels as bytes: as single numbers it would take the driver several times its size.
    """
    d = len(mean)
    centre = data.sparkSession.sparkContext.broadcast(mean)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for part in batches:
            for start in range(0, len(part), VECTORS_AT_ONCE):
                x = np.stack(part["v"].iloc[start:start + VECTORS_AT_ONCE].to_numpy()) - centre.value
                total = x.T @ x if total is None else np.add(total, x.T @ x, out=total)
        if total is not None:
            for start in range(0, d, COVARIANCE_ROWS):
                yield pd.DataFrame({"start": [start], "sums": [total[start:start + COVARIANCE_ROWS].tobytes()]})

    def added(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(sums) for part in batches for sums in part["sums"])
        yield pd.DataFrame({"start": [key[0]], "sums": [total.tobytes()]})

    schema = "start int, sums binary"
    out = np.empty((d, d))
    for strip in data.mapInPandas(products, schema).groupBy("start").applyInPandas(added, schema).collect():
        rows = np.frombuffer(strip["sums"]).reshape(-1, d)
        out[strip["start"]:strip["start"] + len(rows)] = rows
    return out


def fit_pca(rows: DataFrame, k: int, vec: str = "features"):
    """(mean, loadings d x k, explained variance ratios) of centred PCA.

    The d x d covariance is summed on the executors; only that model-sized
    matrix reaches the driver, where NumPy's symmetric eigen-solver takes the
    top ``k`` components.  ``d`` is the number of
    selected features and is checked against ``MAX_PCA_FEATURES``.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    data = rows.select(F.col(vec).alias("v")).persist()
    try:
        first = data.select(F.size("v").alias("d")).first()
        if first is None:
            raise ValueError("PCA needs at least one row")
        if first["d"] > MAX_PCA_FEATURES:
            raise ValueError(f"PCA over {first['d']} features exceeds the limit of {MAX_PCA_FEATURES}; select features first")
        summary = data.select(Summarizer.metrics("mean", "count").summary(array_to_vector("v")).alias("s")).first()["s"]
        mean = np.asarray(summary["mean"].toArray(), dtype=np.float64)
        cov = _sum_products(data, mean)
        cov /= max(summary["count"] - 1, 1)
    finally:
        data.unpersist()
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals = np.maximum(vals[order], 0.0)
    total = vals.sum()
    pc = np.array(vecs[:, order[:k]], dtype=np.float64)
    ratio = vals[:k] / total if total > 0 else np.zeros(min(k, len(vals)))
    for c in range(pc.shape[1]):
        j = int(np.argmax(np.abs(pc[:, c])))
        if pc[j, c] < 0:
            pc[:, c] = -pc[:, c]
    return mean, pc, ratio


def project(rows: DataFrame, mean: np.ndarray, pc: np.ndarray, vec: str = "features",
            keep: tuple[str, ...] = ("col_pos",), out: str = "coords") -> DataFrame:
    """Centred projection of every row onto the loadings."""
    bc = rows.sparkSession.sparkContext.broadcast((mean, pc))
    schema = T.StructType([rows.schema[c] for c in keep] + [T.StructField(out, T.ArrayType(T.DoubleType()))])

    def run(batches):
        m, w = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[vec].to_numpy()).astype(np.float64)
            z = (x - m) @ w
            res = pdf[list(keep)].copy()
            res[out] = list(z)
            yield res

    return rows.select(*keep, vec).mapInPandas(run, schema)


def pca(rows: DataFrame, k: int = 2, vec: str = "features", keep=("col_pos",)):
    """Projection rows and explained-variance ratios."""
    mean, pc, ratio = fit_pca(rows, k, vec)
    return project(rows, mean, pc, vec, tuple(keep)), ratio


def prereduce(rows: DataFrame, n: int, d: int, max_components: int = 50, vec: str = "features",
              keep=("col_pos",)) -> DataFrame:
    """PCA to k = min(50, n - 1, d) only when k >= 2 and d > k; else the input."""
    k = min(max_components, n - 1, d)
    if k >= 2 and d > k:
        out, _ = pca(rows, k, vec, keep)
        return out
    return rows.select(*keep, F.col(vec).alias("coords"))


# --------------------------------------------------------------------------- kNN

#: Points whose exact neighbours tell how many projections the approximate search needs.
_RECALL_POINTS = 256

_KNN_SCHEMA = T.StructType([
    T.StructField("pid", T.LongType()), T.StructField("neighbor", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])


def _block_knn(left: pd.DataFrame, right: pd.DataFrame, k: int) -> pd.DataFrame:
    """Best k right points (never the point itself) for each left point, exact distances."""
    if left.empty or right.empty:
        return pd.DataFrame({"pid": pd.Series(dtype="int64"), "neighbor": pd.Series(dtype="int64"),
                             "distance": pd.Series(dtype="float64")})
    xl = np.stack(left["vec"].to_numpy()).astype(np.float64)
    xr = np.stack(right["vec"].to_numpy()).astype(np.float64)
    lid = left["pid"].to_numpy()
    rid = right["pid"].to_numpy()
    sq = (xl * xl).sum(1)[:, None] + (xr * xr).sum(1)[None, :] - 2.0 * xl @ xr.T
    sq[lid[:, None] == rid[None, :]] = np.inf
    m = min(len(rid), k)
    # Every point up to the k-th distance stays, with room for rounding, so ties are broken on exact distances.
    slack = 1e-9 * ((xl * xl).sum(1) + (xr * xr).sum(1).max())
    limit = np.partition(sq, m - 1, axis=1)[:, m - 1] + slack
    i, j = np.nonzero((sq <= limit[:, None]) & np.isfinite(sq))
    d = np.sqrt(((xr[j] - xl[i]) ** 2).sum(1))
    order = np.lexsort((rid[j], d, i))
    i, j, d = i[order], j[order], d[order]
    nearest = np.arange(len(i)) - np.searchsorted(i, i) < k
    return pd.DataFrame({"pid": lid[i[nearest]], "neighbor": rid[j[nearest]], "distance": d[nearest]})


def _merge_candidates(cands: DataFrame, k: int) -> DataFrame:
    """Keep each point's k nearest distinct candidates, ties by neighbour id."""
    best = cands.groupBy("pid", "neighbor").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("pid").orderBy("distance", "neighbor")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= F.lit(int(k)))


def knn_graph(points: DataFrame, k: int = 15, pid: str = "col_pos", vec: str = "coords",
              block_rows: int = KNN_BLOCK_ROWS) -> DataFrame:
    """Exact Euclidean kNN edges: (col_pos, rank, neighbor, distance)."""
    pts = points.select(F.col(pid).cast("long").alias("pid"), F.col(vec).alias("vec"))
    n = pts.count()
    nb = max(1, math.ceil(n / block_rows))
    blk = F.pmod(sampling.draw_hash("pid", purpose="knn"), F.lit(nb)).cast("int")
    pts = pts.withColumn("blk", blk)
    seq = F.sequence(F.lit(0), F.lit(nb - 1))
    left = pts.select("pid", "vec", F.col("blk").alias("i"), F.explode(seq).alias("j"))
    right = pts.select("pid", "vec", F.explode(seq).alias("i"), F.col("blk").alias("j"))
    cands = (left.groupBy("i", "j").cogroup(right.groupBy("i", "j"))
             .applyInPandas(lambda l, r: _block_knn(l, r, k), _KNN_SCHEMA))
    out = _merge_candidates(cands, k)
    return out.select(F.col("pid").alias("col_pos"), "rank", "neighbor", "distance")


def _sampled_pairs(pts: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a few hundred points: number, vector, and vector of the neighbour, for each of their exact k nearest."""
    some = pts.orderBy(sampling.draw_hash("pid", purpose="knn-recall")).limit(_RECALL_POINTS).toPandas()
    near = _merge_candidates(pts.mapInPandas(lambda parts: (_block_knn(some, part, k) for part in parts), _KNN_SCHEMA), k)
    near = near.join(pts.select(F.col("pid").alias("neighbor"), F.col("vec").alias("there")), "neighbor").toPandas()
    number = pd.Index(some["pid"]).get_indexer(near["pid"])
    return number, np.stack(some["vec"].to_numpy())[number], np.stack(near["there"].to_numpy())


def approx_knn_graph(points: DataFrame, k: int = 15, pid: str = "col_pos", vec: str = "coords",
                     recall: float = 0.9, block_rows: int = KNN_BLOCK_ROWS, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Approximate kNN: compare only blocks that are adjacent along random projections.

    For each of several random directions the points are cut at
    approximate quantiles of their projection into blocks of about
    ``block_rows``; each block is compared with itself and its two
    neighbouring blocks.  Directions are added until they bring together the
    share ``recall`` of the exact neighbours of a sample of points.  Where that
    takes as many comparisons as the exact graph, the exact graph is returned.
    Distances of returned pairs are exact.
    """
    pts = points.select(F.col(pid).cast("long").alias("pid"), F.col(vec).alias("vec")).persist()
    nb = max(1, math.ceil(pts.count() / block_rows))
    if nb <= 3:
        return knn_graph(pts, k, "pid", "vec", block_rows)
    number, here, there = _sampled_pairs(pts, k)
    rng = np.random.default_rng(seed)
    found, directions, cuts = np.zeros(len(number), dtype=bool), [], []
    while True:
        share = np.bincount(number, found) / np.bincount(number)
        if share.mean() - 2 * share.std() / math.sqrt(len(share)) >= recall and found.any():
            break
        if 3 * (len(directions) + 1) >= nb:
            return knn_graph(pts, k, "pid", "vec", block_rows)
        r = rng.normal(size=here.shape[1])
        r_arr = F.array(*[F.lit(float(x)) for x in r])
        proj = pts.select(F.aggregate(F.zip_with("vec", r_arr, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x).alias("p"))
        cut = np.array(proj.approxQuantile("p", [i / nb for i in range(1, nb)], 1.0 / (4 * nb)))
        found |= np.abs(np.searchsorted(cut, here @ r) - np.searchsorted(cut, there @ r)) <= 1
        directions.append(r), cuts.append(cut)

    @F.pandas_udf("array<int>")
    def block_numbers(vecs: pd.Series) -> pd.Series:
        along = np.stack(vecs.to_numpy()) @ np.stack(directions).T
        return pd.Series(list(np.stack([np.searchsorted(c, p) for c, p in zip(cuts, along.T)], axis=1).astype(np.int32)))

    blocks = pts.select("pid", "vec", F.posexplode(block_numbers("vec")).alias("t", "b"))
    left = blocks.select("pid", "vec", "t", F.col("b").alias("i"))
    right = blocks.select("pid", "vec", "t", F.explode(F.array(F.col("b") - 1, F.col("b"), F.col("b") + 1)).alias("i"))
    cands = (left.groupBy("t", "i").cogroup(right.groupBy("t", "i"))
             .applyInPandas(lambda l, r_: _block_knn(l, r_, k), _KNN_SCHEMA))
    out = _merge_candidates(cands, k)
    return out.select(F.col("pid").alias("col_pos"), "rank", "neighbor", "distance")
