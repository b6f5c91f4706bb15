"""Clustering and cluster scores: k-means restarts, ARI, NMI, silhouette.

ARI and NMI need only the contingency table of (truth, cluster) counts.  The
silhouette needs every pairwise distance, so points are cut into blocks of
bounded size; each pair of blocks meets in one pandas task that reduces its
distances to sums per (point, cluster).  Pairs of points are never rows, and
no task holds more than two blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widelab.operators import sampling

DEFAULT_BLOCK_ROWS = 2048


# --------------------------------------------------------------------------- ARI / NMI

def _contingency(df: DataFrame, group: list[str], truth: str, cluster: str) -> DataFrame:
    return df.groupBy(*group, truth, cluster).agg(F.count(F.lit(1)).cast("double").alias("n"))


def _comb2(c):
    return c * (c - 1) / 2.0


def adjusted_rand(df: DataFrame, truth: str, cluster: str, group: list[str]) -> DataFrame:
    """ARI per group from (truth, cluster) pair counts; 1 when both are one group.

    Pair counts are summed in doubles, since A * B overflows a long.
    """
    group = list(group)
    cont = _contingency(df, group, truth, cluster)
    cells = cont.groupBy(*group).agg(F.sum(_comb2(F.col("n"))).alias("S"), F.sum("n").alias("N"))
    rows = (cont.groupBy(*group, truth).agg(F.sum("n").alias("a"))
            .groupBy(*group).agg(F.sum(_comb2(F.col("a"))).alias("A"), F.count(F.lit(1)).alias("ka")))
    cols = (cont.groupBy(*group, cluster).agg(F.sum("n").alias("b"))
            .groupBy(*group).agg(F.sum(_comb2(F.col("b"))).alias("B"), F.count(F.lit(1)).alias("kb")))
    j = cells.join(rows, group).join(cols, group)
    e = F.col("A") * F.col("B") / _comb2(F.col("N"))
    top = F.col("S") - e
    bottom = (F.col("A") + F.col("B")) / 2.0 - e
    ari = (F.when((F.col("ka") == 1) & (F.col("kb") == 1), F.lit(1.0))
           .when(bottom == 0, F.lit(0.0)).otherwise(top / bottom))
    return j.select(*group, ari.alias("ari"))


def normalized_mutual_info(df: DataFrame, truth: str, cluster: str, group: list[str]) -> DataFrame:
    """NMI with the arithmetic mean of the two entropies (natural logs).

    Column names differ by more than case (Spark resolves names without it).
    """
    group = list(group)
    cont = _contingency(df, group, truth, cluster)
    w = Window.partitionBy(*group)
    wa = Window.partitionBy(*group, truth)
    wb = Window.partitionBy(*group, cluster)
    c = (cont.withColumn("total", F.sum("n").over(w))
         .withColumn("a", F.sum("n").over(wa)).withColumn("b", F.sum("n").over(wb)))
    mi = c.groupBy(*group).agg(F.sum(F.col("n") / F.col("total") * F.log(F.col("n") * F.col("total") / (F.col("a") * F.col("b")))).alias("I"))
    ha = (cont.groupBy(*group, truth).agg(F.sum("n").alias("a"))
          .withColumn("total", F.sum("a").over(w))
          .groupBy(*group).agg((-F.sum(F.col("a") / F.col("total") * F.log(F.col("a") / F.col("total")))).alias("Ha")))
    hb = (cont.groupBy(*group, cluster).agg(F.sum("n").alias("b"))
          .withColumn("total", F.sum("b").over(w))
          .groupBy(*group).agg((-F.sum(F.col("b") / F.col("total") * F.log(F.col("b") / F.col("total")))).alias("Hb")))
    j = mi.join(ha, group).join(hb, group)
    eps = 1e-15
    both0 = (F.abs("Ha") < eps) & (F.abs("Hb") < eps)
    one0 = (F.abs("Ha") < eps) | (F.abs("Hb") < eps)
    nmi = (F.when(both0, F.lit(1.0)).when(one0, F.lit(0.0))
           .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("I") / ((F.col("Ha") + F.col("Hb")) / 2.0)))))
    return j.select(*group, nmi.alias("nmi"))


# --------------------------------------------------------------------------- silhouette

_SUMS_SCHEMA = T.StructType([
    T.StructField("g", T.StringType()), T.StructField("pid", T.LongType()),
    T.StructField("other", T.StringType()), T.StructField("dsum", T.DoubleType()),
    T.StructField("cnt", T.LongType()),
])


def _block_sums(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Distance sums from each left point to each cluster of the right block."""
    if left.empty or right.empty:
        return pd.DataFrame({c.name: pd.Series(dtype=_pd_type(c)) for c in _SUMS_SCHEMA.fields})
    xl = np.stack(left["vec"].to_numpy()).astype(np.float64)
    xr = np.stack(right["vec"].to_numpy()).astype(np.float64)
    sq = (xl * xl).sum(1)[:, None] + (xr * xr).sum(1)[None, :] - 2.0 * xl @ xr.T
    d = np.sqrt(np.maximum(sq, 0.0))
    same = left["pid"].to_numpy()[:, None] == right["pid"].to_numpy()[None, :]
    d[same] = 0.0
    codes, uniq = pd.factorize(right["cl"])
    onehot = np.zeros((len(right), len(uniq)))
    onehot[np.arange(len(right)), codes] = 1.0
    sums = d @ onehot
    counts = onehot.sum(0)[None, :] - same.astype(float) @ onehot
    n_l, n_u = len(left), len(uniq)
    return pd.DataFrame({
        "g": np.repeat(left["g"].to_numpy(), n_u),
        "pid": np.repeat(left["pid"].to_numpy(), n_u),
        "other": np.tile(np.asarray(uniq, dtype=object), n_l),
        "dsum": sums.reshape(-1),
        "cnt": counts.reshape(-1).astype(np.int64),
    })


def _pd_type(field):
    return {"StringType": object, "LongType": "int64", "DoubleType": "float64"}[type(field.dataType).__name__]


def cluster_distance_sums(points: DataFrame, group: str, pid: str, cluster: str, vec: str,
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Sum of Euclidean distances from each point to the other points of each cluster.

    Returns (g, pid, other, dsum, cnt).  Points are assigned to blocks of at
    most about ``block_rows`` per group; block i of a group meets every block
    j of the same group in one cogrouped task.
    """
    pts = points.select(F.col(group).cast("string").alias("g"), F.col(pid).cast("long").alias("pid"),
                        F.col(cluster).cast("string").alias("cl"), F.col(vec).alias("vec"))
    sizes = pts.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    nb = sizes.select("g", F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(block_rows))).cast("int").alias("nb"))
    pts = (pts.join(F.broadcast(nb), "g")
           .withColumn("blk", F.pmod(sampling.draw_hash("pid", purpose="block"), F.col("nb")).cast("int")))
    other = F.sequence(F.lit(0), F.col("nb") - 1)
    left = pts.select("g", "pid", "cl", "vec", F.col("blk").alias("i"), F.explode(other).alias("j"))
    # Fresh aliases give the right side its own column identities, so the
    # cogroup of two views of the same points is not a self-join.
    right = pts.select(*[F.col(c).alias(c) for c in ("g", "pid", "cl", "vec")],
                       F.explode(other).alias("i"), F.col("blk").alias("j"))

    sums = (left.groupBy("g", "i", "j").cogroup(right.groupBy("g", "i", "j"))
            .applyInPandas(lambda l, r: _block_sums(l, r), _SUMS_SCHEMA))
    return sums.groupBy("g", "pid", "other").agg(F.sum("dsum").alias("dsum"), F.sum("cnt").alias("cnt"))


def silhouette_points(points: DataFrame, group: str, pid: str, cluster: str, vec: str,
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per-point silhouette (g, pid, s): (b - a) / max(a, b), 0 in a singleton cluster."""
    sums = cluster_distance_sums(points, group, pid, cluster, vec, block_rows)
    own = points.select(F.col(group).cast("string").alias("g"), F.col(pid).cast("long").alias("pid"),
                        F.col(cluster).cast("string").alias("own"))
    j = sums.join(own, ["g", "pid"])
    a = (j.where(F.col("other") == F.col("own"))
         .select("g", "pid", F.when(F.col("cnt") > 0, F.col("dsum") / F.col("cnt")).alias("a"),
                 (F.col("cnt") == 0).alias("single")))
    b = (j.where((F.col("other") != F.col("own")) & (F.col("cnt") > 0))
         .groupBy("g", "pid").agg(F.min(F.col("dsum") / F.col("cnt")).alias("b")))
    s = a.join(b, ["g", "pid"], "left")
    value = (F.when(F.col("single") | F.col("b").isNull(), F.lit(0.0))
             .when(F.greatest("a", "b") == 0, F.lit(0.0))
             .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b")))
    return s.select("g", "pid", value.alias("s"))


def silhouette(points: DataFrame, group: str, pid: str, cluster: str, vec: str,
               block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Mean silhouette per group; NULL unless 2 <= clusters <= n - 1."""
    per = silhouette_points(points, group, pid, cluster, vec, block_rows)
    shape = points.groupBy(F.col(group).cast("string").alias("g")).agg(
        F.count_distinct(cluster).alias("k"), F.count(F.lit(1)).alias("n"))
    mean = per.groupBy("g").agg(F.avg("s").alias("silhouette"))
    out = shape.join(mean, "g", "left")
    ok = (F.col("k") >= 2) & (F.col("k") <= F.col("n") - 1)
    return out.select(F.col("g").alias(group), F.when(ok, F.col("silhouette")).alias("silhouette"))


def sampled_silhouette(points: DataFrame, group: str, pid: str, cluster: str, vec: str,
                       sample: int = 2000, seed: int = sampling.DEFAULT_SEED,
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Silhouette estimated on ``sample`` random points per group, distances to all points.

    Sampled points meet every point of their group in blocks, exactly as in
    the full score; with all points sampled the two are equal.
    """
    ranked = sampling.rank_within(points, [group], pid, seed, "silhouette")
    sampled = ranked.where(F.col("rank") <= F.lit(int(sample))).drop("rank")
    pts = points.select(F.col(group).cast("string").alias("g"), F.col(pid).cast("long").alias("pid"),
                        F.col(cluster).cast("string").alias("cl"), F.col(vec).alias("vec"))
    sp = sampled.select(F.col(group).cast("string").alias("g"), F.col(pid).cast("long").alias("pid"),
                        F.col(cluster).cast("string").alias("cl"), F.col(vec).alias("vec"))
    sizes = pts.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    nb = sizes.select("g", F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(block_rows))).cast("int").alias("nb"))
    pts = (pts.join(F.broadcast(nb), "g")
           .withColumn("blk", F.pmod(sampling.draw_hash("pid", purpose="block"), F.col("nb")).cast("int")))
    left = sp.withColumn("i", F.pmod(sampling.draw_hash("pid", purpose="sblock"), F.lit(max(1, math.ceil(sample / block_rows)))).cast("int"))
    left = left.join(F.broadcast(nb), "g").select("g", "pid", "cl", "vec", "i",
                                                  F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("j"))
    right = pts.select("g", "pid", "cl", "vec", F.col("blk").alias("j"))
    ni = max(1, math.ceil(sample / block_rows))
    right = right.select("g", "pid", "cl", "vec", F.explode(F.sequence(F.lit(0), F.lit(ni - 1))).alias("i"), "j")
    sums = (left.groupBy("g", "i", "j").cogroup(right.groupBy("g", "i", "j"))
            .applyInPandas(lambda l, r: _block_sums(l, r), _SUMS_SCHEMA)
            .groupBy("g", "pid", "other").agg(F.sum("dsum").alias("dsum"), F.sum("cnt").alias("cnt")))
    own = sp.select("g", "pid", F.col("cl").alias("own"))
    j = sums.join(own, ["g", "pid"])
    a = (j.where(F.col("other") == F.col("own"))
         .select("g", "pid", F.when(F.col("cnt") > 0, F.col("dsum") / F.col("cnt")).alias("a"),
                 (F.col("cnt") == 0).alias("single")))
    b = (j.where((F.col("other") != F.col("own")) & (F.col("cnt") > 0))
         .groupBy("g", "pid").agg(F.min(F.col("dsum") / F.col("cnt")).alias("b")))
    s = a.join(b, ["g", "pid"], "left").select("g", "pid", (
        F.when(F.col("single") | F.col("b").isNull(), F.lit(0.0))
        .when(F.greatest("a", "b") == 0, F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))).alias("s"))
    shape = points.groupBy(F.col(group).cast("string").alias("g")).agg(
        F.count_distinct(cluster).alias("k"), F.count(F.lit(1)).alias("n"))
    est = s.groupBy("g").agg(F.avg("s").alias("est"), F.count(F.lit(1)).alias("n_sampled"))
    out = shape.join(est, "g", "left")
    ok = (F.col("k") >= 2) & (F.col("k") <= F.col("n") - 1)
    return out.select(F.col("g").alias(group), F.when(ok, F.col("est")).alias("silhouette_estimate"),
                      F.coalesce("n_sampled", F.lit(0)).cast("long").alias("n_sampled"))


# --------------------------------------------------------------------------- k-means

KMEANS_PARTITION_BYTES = 64 * 1024 * 1024


def kmeans_best_of(points: DataFrame, k: int, starts: int = 20, seed: int = sampling.DEFAULT_SEED,
                   vec: str = "coords", max_iter: int = 300, tol: float = 1e-4, parallelism: int = 8):
    """K-means (k-means||, MLlib) restarted ``starts`` times; the lowest cost wins.

    Returns (model, cost, costs of all starts).  The input is persisted once
    in partitions sized by its bytes, and the starts run concurrently from
    driver threads (each an ordinary distributed fit with its own seed); a
    tie in cost goes to the earlier start, so the result does not depend on
    thread timing.
    """
    import concurrent.futures as cf

    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    staged = points.withColumn("__v", array_to_vector(F.col(vec)))
    n = points.count()
    first = points.select(F.size(vec).alias("d")).first()
    d = int(first["d"]) if first else 1
    parts = max(1, math.ceil(n * max(d, 1) * 8 / KMEANS_PARTITION_BYTES))
    data = (staged.coalesce(parts) if parts < staged.rdd.getNumPartitions() else staged.repartition(parts)).persist()

    def fit(i: int):
        km = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=tol, featuresCol="__v",
                    predictionCol="cluster", initMode="k-means||")
        model = km.fit(data)
        return model, model.summary.trainingCost

    with cf.ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = list(pool.map(fit, range(starts)))
    data.unpersist()
    costs = [c for _, c in fitted]
    best_i = min(range(len(fitted)), key=lambda i: (costs[i], i))
    return fitted[best_i][0], costs[best_i], costs


def kmeans_assign(model, points: DataFrame, vec: str = "coords") -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    out = model.transform(points.withColumn("__v", array_to_vector(F.col(vec))))
    return out.drop("__v").withColumn("cluster", F.col("cluster").cast("int"))
