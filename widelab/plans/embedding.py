"""Embedding and clustering jobs: PCA, neighbour graphs, layouts, k-means, scores."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelab import session as wsession
from widelab.operators import cluster, embed, layout, mlp, plane, prep, sampling
from widelab.plans import common
from widelab.plans.preparation import prepared
from widelab.sources import sinks

KMEANS_STARTS = 20
PCA_SPACE_COMPONENTS = 20
LANDMARKS = 3000


def eda_rows(spark: SparkSession, data_dir: str, top_n: int = 3000,
             max_missing: float = 0.2, **cohort) -> tuple[DataFrame, list[str]]:
    """Exploration rows as vectors, features in ascending name order; ``cohort`` as in ``common.labelled_matrix``.

    Stored once per labelled matrix and parameter set (with the feature
    names beside them), so every projection, clustering and layout job reads
    the same rows without refitting them.
    """
    labelled = common.labelled_matrix(spark, data_dir, **cohort)
    key = json.dumps({"src": sorted(labelled.inputFiles()), "top_n": top_n, "miss": max_missing},
                     sort_keys=True)
    root = f"{wsession.store_root(spark).rstrip('/')}/widelab-eda/{hashlib.sha256(key.encode()).hexdigest()[:24]}"
    if wsession.is_complete(spark, f"{root}/rows") and wsession.is_complete(spark, f"{root}/names"):
        names = [r["feature"] for r in spark.read.parquet(f"{root}/names").orderBy("pos").collect()]
        return spark.read.parquet(f"{root}/rows"), names
    rows, names = prep.eda_vectors(labelled, top_n=top_n, max_missing=max_missing, order="name")
    rows.write.mode("overwrite").parquet(f"{root}/rows")
    spark.createDataFrame(list(enumerate(names)), "pos int, feature string").write.mode("overwrite").parquet(
        f"{root}/names")
    return spark.read.parquet(f"{root}/rows"), names


def pca(spark: SparkSession, data_dir: str, n_components: int = 2) -> DataFrame:
    """Centred, sign-fixed projection of the exploration rows; ratios written beside it."""
    rows, _ = eda_rows(spark, data_dir)
    coords, ratio = embed.pca(rows, n_components)
    ratios = spark.createDataFrame([(i + 1, float(r)) for i, r in enumerate(ratio)],
                                   "component int, explained_variance_ratio double")
    sinks.write_csv(ratios, common.out_dir(spark, "pca-explained-variance"))
    return coords


def pca_prereduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """PCA to min(50, n - 1, d) components before a layout, when that reduces anything."""
    rows, names = eda_rows(spark, data_dir)
    return embed.prereduce(rows, rows.count(), len(names))


def eda_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two principal components of the exploration rows with labels; table and report written."""
    labelled = common.labelled_matrix(spark, data_dir)
    _, report = prep.eda_matrix(labelled)
    rows, _ = eda_rows(spark, data_dir)
    coords, _ = embed.pca(rows, 2, keep=("col_pos", "label"))
    out = coords.select("col_pos", "label", F.col("coords")[0].alias("dim1"), F.col("coords")[1].alias("dim2"),
                        F.lit("pca").alias("method"))
    root = common.out_dir(spark, "eda-embedding")
    sinks.write_csv(common.items_frame(spark, report.items()), f"{root}/report")
    return sinks.write_parquet(out, f"{root}/embedding")


_METHODS = {"pca": "pca", "tsne": "tsne", "t-sne": "tsne", "umap": "umap"}


def embedding_table(spark: SparkSession, data_dir: str, method: str = "pca") -> DataFrame:
    """A 2-D embedding by method name (pca, tsne, t-sne, umap; case ignored) with labels."""
    key = _METHODS.get(method.strip().lower())
    if key is None:
        raise ValueError(f"unknown embedding method {method!r}")
    rows, names = eda_rows(spark, data_dir)
    labels = rows.select("col_pos", "label")
    if key == "pca":
        coords, _ = embed.pca(rows, 2, keep=("col_pos", "label"))
        return coords.select("col_pos", F.col("coords")[0].alias("dim1"), F.col("coords")[1].alias("dim2"),
                             "label", F.lit("pca").alias("method"))
    n = rows.count()
    pts = embed.prereduce(rows, n, len(names))
    out = layout.embed_layout(pts, key, n)
    return out.join(labels, "col_pos").select("col_pos", "dim1", "dim2", "label", F.lit(key).alias("method"))


def tsne_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    return embedding_table(spark, data_dir, "tsne")


def umap_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    return embedding_table(spark, data_dir, "umap")


def _prereduced(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("col_pos",), **cohort) -> DataFrame:
    rows, names = eda_rows(spark, data_dir, **cohort)
    pts = embed.prereduce(rows, rows.count(), len(names), keep=keep)
    out = common.out_dir(spark, "prereduced")
    pts.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def layout_quality(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Each layout's coordinates, and the share of every sample's nearest neighbours that it keeps."""
    points = _prereduced(spark, data_dir)
    path = common.out_dir(spark, "neighbours")
    embed.knn_graph(points, k).select("col_pos", "neighbor").write.parquet(path)
    near = spark.read.parquet(path)
    n = points.count()
    parts = []
    for method in ("pca", "tsne", "umap"):
        spots = sinks.write_parquet(embedding_table(spark, data_dir, method).select("col_pos", "dim1", "dim2"),
                                    common.out_dir(spark, "layout"))
        there = plane.nearest_in_plane(spots.select("col_pos", F.col("dim1").alias("x"), F.col("dim2").alias("y")), k)
        both = near.join(there, ["col_pos", "neighbor"]).groupBy("col_pos").agg(F.count(F.lit(1)).alias("n_kept"))
        kept = F.coalesce("n_kept", F.lit(0)) / F.lit(min(k, n - 1)) if n > 1 else F.lit(None).cast("double")
        parts.append(spots.join(both, "col_pos", "left").select(F.lit(method).alias("method"), "col_pos", "dim1", "dim2", kept.alias("kept")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def landmark_map(spark: SparkSession, data_dir: str, method: str = "umap", landmarks: int | None = None) -> DataFrame:
    """A layout of a class-proportional sample (half of the samples, 3,000 at most), and every other sample's place on it."""
    points = _prereduced(spark, data_dir, ("col_pos", "label"), cap=None)
    size = landmarks or min(LANDMARKS, -(-points.count() // 2))
    drawn = sinks.write_parquet(sampling.proportional_sample(points, size), common.out_dir(spark, "landmarks"))
    spots = layout.embed_layout(drawn.select("col_pos", "coords"), _METHODS[method.strip().lower()], drawn.count())
    known = sinks.write_parquet(drawn.join(spots, "col_pos"), common.out_dir(spark, "landmark-spots"))
    others = points.join(F.broadcast(known.select("col_pos")), "col_pos", "left_anti")
    columns = ["col_pos", "label", "landmark", "dim1", "dim2"]
    return (known.withColumn("landmark", F.lit(True)).select(columns)
            .unionByName(layout.place_on_map(others, known).withColumn("landmark", F.lit(False)).select(columns)))


def latent_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained network's latent vector of every sample, and its place in a linear and in a UMAP projection of them."""
    from widelab.plans.modelling import trained_network

    p, net, _ = trained_network(spark, data_dir)
    latent = sinks.write_parquet(mlp.apply_network(p.rows, net, p.classes, "latent").select("col_pos", "latent"),
                                 common.out_dir(spark, "latent"))
    flat, _ = embed.pca(latent, 2, vec="latent")
    umap = layout.embed_layout(latent.select("col_pos", F.col("latent").alias("coords")), "umap", latent.count())
    return (p.rows.select("col_pos", "label").join(latent, "col_pos").join(flat, "col_pos").join(umap, "col_pos")
            .select("col_pos", "label", "latent", F.col("coords")[0].alias("pca1"), F.col("coords")[1].alias("pca2"),
                    F.col("dim1").alias("umap1"), F.col("dim2").alias("umap2")))


def neighbor_graph(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return embed.knn_graph(_prereduced(spark, data_dir), k)


def approx_neighbor_graph(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return embed.approx_knn_graph(_prereduced(spark, data_dir), k)


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means (k = number of classes, best of 20 starts) on 20 principal components."""
    rows, _ = eda_rows(spark, data_dir)
    coords, _ = embed.pca(rows, PCA_SPACE_COMPONENTS, keep=("col_pos", "label"))
    k = rows.select("label").distinct().count()
    model, _, _ = cluster.kmeans_best_of(coords, k, KMEANS_STARTS)
    return cluster.kmeans_assign(model, coords).select("col_pos", "cluster", "label")


def _score_space(name: str, points: DataFrame, k: int) -> DataFrame:
    model, _, _ = cluster.kmeans_best_of(points, k, KMEANS_STARTS)
    assigned = cluster.kmeans_assign(model, points).withColumn("space", F.lit(name)).persist()
    ari = cluster.adjusted_rand(assigned, "label", "cluster", ["space"])
    nmi = cluster.normalized_mutual_info(assigned, "label", "cluster", ["space"])
    sil = cluster.silhouette(assigned, "space", "col_pos", "cluster", "coords")
    return ari.join(nmi, "space").join(sil, "space")


def cluster_space_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARI, NMI and silhouette of k-means on PCA(20) and on the network's latent space."""
    from widelab.plans.modelling import trained_network

    p = prepared(spark, data_dir)
    k = len(p.classes)
    pca_pts, _ = embed.pca(p.rows, PCA_SPACE_COMPONENTS, keep=("col_pos", "label"))
    _, net, _ = trained_network(spark, data_dir)
    latent = mlp.apply_network(p.rows, net, p.classes, "latent")
    lat_pts = latent.join(p.rows.select("col_pos", "label"), "col_pos").select(
        "col_pos", "label", F.col("latent").alias("coords"))
    out = _score_space("pca20", pca_pts, k).unionByName(_score_space("mlp_latent", lat_pts, k))
    return sinks.write_csv(out.select("space", "ari", "nmi", "silhouette"), common.out_dir(spark, "clustering"))
