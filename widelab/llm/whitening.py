"""Whitening of embeddings by eigenvectors refined in mixed precision.

Vectors become fixed-point integers, so sums and products over all of them are
exact whatever the partitioning.  The covariance's eigenvectors are found in
float32 and corrected by the iterations of Ogita and Aishima, which are matrix
products in extended precision and square the error in each step.  Eigenvalues
too close to be told apart in a step are a cluster: their vectors come from a
small problem of their own, shifted by the cluster's mean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from widelab.llm.store import stored

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
#: Largest magnitude of an entry: products of the integers then stay exact in 64 bits over many vectors.
LARGEST = 2.0**20
STEPS = 12
#: Eigenvalues this close, relative to the matrix, always count as a cluster: dividing by less would magnify rounding.
CLOSEST = 1e-9


def refined_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and the unit eigenvectors (columns) of a symmetric matrix, in extended precision."""
    matrix = matrix.astype(np.longdouble)
    size = np.sqrt((matrix**2).sum()) or np.longdouble(1)
    matrix = matrix / size
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(STEPS):
        rest = np.eye(len(matrix)) - vectors.T @ vectors
        form = vectors.T @ matrix @ vectors
        form = (form + form.T) / 2
        values = np.diag(form) / (1 - np.diag(rest))
        error = max(2 * (np.linalg.norm((form - np.diag(values)).astype(float)) + np.linalg.norm(rest.astype(float))), CLOSEST)
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= error
        change = np.where(near, rest / 2, (form + values[None, :] * rest) / np.where(near, 1, gaps))
        vectors = vectors + vectors @ change
        order = np.argsort(-values)
        values, vectors = values[order], vectors[:, order]
        for cluster in np.split(np.arange(len(values)), np.flatnonzero(values[:-1] - values[1:] > error) + 1):
            if len(cluster) > 1:
                basis = vectors[:, cluster]
                shifted = basis.T @ (matrix @ basis - values[cluster].mean() * basis)
                vectors[:, cluster] = basis @ np.linalg.eigh(-shifted.astype(float))[1]
        if np.abs(change).max() < np.finfo(float).eps:
            break
    return values * size, vectors + vectors @ (np.eye(len(matrix)) - vectors.T @ vectors) / 2


def _integers(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors as rows of integers."""
    entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * entries).astype(np.int64).reshape(batch.num_rows, -1) + SHIFT


def _summed(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Exact sum over all vectors of a matrix computed from each batch of them."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(products(_integers(batch)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"line": list(range(len(total))), "sums": total.tolist()})

    def of_line(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": parts["line"][:1], "sums": [np.stack(parts["sums"].to_numpy()).sum(axis=0)]})

    schema = "line long, sums array<long>"
    lines = vectors.select("vector").mapInArrow(of_partition, schema).groupBy("line").applyInPandas(of_line, schema)
    return np.array([row["sums"] for row in sorted(lines.collect())], dtype=np.int64)


def _gram(centred: np.ndarray) -> np.ndarray:
    if float(np.abs(centred).max()) ** 2 * len(centred) < 2.0**53:  # exact in float64, and much faster
        wide = centred.astype(np.float64)
        return (wide.T @ wide).astype(np.int64)
    return centred.T @ centred


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, dict]:
    """``key``, ``deviation`` and ``whitened`` (an array) of every usable vector, and the fit.

    Vectors that are null or empty, or hold null or non-finite entries, have no
    row.  Repeated rows count like any other; keys may be null.  The fit holds
    ``n``, ``values`` and ``vectors`` (columns) of the leading components and
    ``explained``, their shares of the variance.  Components without variance
    are null.  Vectors of different sizes, or with entries beyond ``LARGEST``,
    are an error.  ``deviation``, n squared times the squared distance from the
    mean in integer steps, is exact.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(finite & (F.size(vector) > 0))
    sizes = rows.agg(F.count(F.lit(1)), F.min(F.size("vector")), F.max(F.size("vector")),
                     F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()
    n, size = sizes[0], sizes[1]
    if n and (size != sizes[2] or sizes[3] > LARGEST):
        raise ValueError(f"vectors must be of one size, with entries up to {LARGEST:.0f}")
    schema = "key {}, squares long, cross long, whitened array<double>".format(rows.schema["key"].dataType.simpleString())
    if not n:
        empty = df.sparkSession.createDataFrame([], schema)
        return empty.select(F.col("key").alias(key), F.lit(0).cast("decimal(38,0)").alias("deviation"), "whitened"), {
            "n": 0, "values": np.zeros(0), "vectors": np.zeros((0, 0)), "explained": np.zeros(0)}
    sums = _summed(rows, lambda x: x.sum(axis=0, keepdims=True))[0]
    centre = (sums + n // 2) // n  # the mean to the nearest integer
    off = sums - n * centre  # n times what is missing to the mean
    exact = n * _summed(rows, lambda x: _gram(x - centre)).astype(object) - np.outer(off.astype(object), off.astype(object))
    covariance = exact.astype(np.longdouble) / np.longdouble(n) ** 2
    values, vectors = refined_eigen(covariance)
    trace = np.trace(covariance)
    # Rounding leaves traces of variance in directions that have none.
    real = values[:components] > trace * np.finfo(float).eps
    fit = {"n": n, "values": values[:components].astype(float), "vectors": vectors[:, :components].astype(float),
           "explained": np.where(real, values[:components] / (trace or 1), 0).astype(float)}
    scaled = (vectors[:, :components] / np.sqrt(np.where(real, values[:components], np.nan))).astype(float)
    mean_off = off / n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _integers(batch) - centre if batch.num_rows else np.zeros((0, size), np.int64)
            out = (centred - mean_off) @ scaled
            whitened = pa.array([[None if np.isnan(v) else v for v in row] for row in out.tolist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array((centred**2).sum(axis=1)), pa.array(centred @ off), whitened],
                                             ["key", "squares", "cross", "whitened"])

    whole = lambda number: F.lit(Decimal(int(number))).cast("decimal(38,0)")
    term = lambda name, factor: whole(factor) * F.col(name).cast("decimal(19,0)")
    deviation = (term("squares", n * n) - term("cross", 2 * n) + whole(sum(int(o) ** 2 for o in off))).cast("decimal(38,0)")
    return rows.mapInArrow(project, schema).select(F.col("key").alias(key), deviation.alias("deviation"), "whitened"), fit


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity, over components that have variance."""
    pairs = list(combinations_with_replacement(range(components), 2))
    if not pairs:
        return 0.0
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs) if c is not None), default=0.0)


def whitened_components(embeddings: DataFrame) -> DataFrame:
    """One row per usable vector and component, with the share of variance explained and the error of the whitening.

    A deviation too large for a long is null.
    """
    whitened, fit = whiten(embeddings)
    whitened = stored(whitened, "whitened-vectors")
    error = identity_error(whitened, len(fit["values"]))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit["n"]).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(F.lit(fit["explained"].tolist() or [0.0]), F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"))
