"""Preparation jobs: labels, split, samplers, fitted feature statistics, vectors.

The model-ready rows and their fitted statistics are stored once per source
and parameter set under the session's checkpoint folder; every job that
needs them (filters, reports, models, network, clustering) reads the stored
copy, so one fit serves the whole study and lineage stays short.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelab import session as wsession
from widelab.functions import ids
from widelab.operators import cohort as cohort_ops
from widelab.operators import matrix, prep, sampling
from widelab.plans import common
from widelab.sources import tables

NEW_DELIVERY_SINCE = "2026-01-01"


def prepared(spark: SparkSession, data_dir: str, top_n: int | None = 2000, test_size: float = 0.2,
             max_missing: float = 0.2, min_variance: float = 0.0, seed: int = sampling.DEFAULT_SEED,
             cohort: dict | None = None) -> prep.Prepared:
    """Prepared rows for a data folder, fitted once per parameter set and stored.

    ``cohort`` holds parameters of the labelled matrix: classes, top_n_classes, cap, primary_only.
    """
    labelled = common.labelled_matrix(spark, data_dir, seed=seed, **(cohort or {}))
    key = json.dumps({"src": sorted(labelled.inputFiles()), "top_n": top_n, "test": test_size,
                      "miss": max_missing, "var": min_variance, "seed": seed}, sort_keys=True)
    digest = hashlib.sha256(key.encode()).hexdigest()[:24]
    root = f"{wsession.store_root(spark).rstrip('/')}/widelab-prepared/{digest}"
    if wsession.is_complete(spark, f"{root}/rows") and wsession.is_complete(spark, f"{root}/feature_stats"):
        rows = spark.read.parquet(f"{root}/rows")
        stats = spark.read.parquet(f"{root}/feature_stats")
        _, names, _ = prep.selected_layout(stats)
        counts = rows.groupBy("split", "label").count().collect()
        size = {side: sum(r["count"] for r in counts if r["split"] == side) for side in ("train", "test")}
        return prep.Prepared(rows=rows, stats=stats, classes=sorted(r["label"] for r in counts if r["split"] == "train"),
                             feature_names=names, n_train=size["train"], n_test=size["test"])
    split = sampling.stratified_split(common.samples(labelled), test_size=test_size, seed=seed)
    return prep.prepare_model_data(labelled, max_missing=max_missing, min_variance=min_variance, top_n=top_n,
                                   split=split, out_dir=root)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class codes 0..K-1 in ascending label order."""
    return prep.encode_labels(common.labelled_matrix(spark, data_dir))


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.samples(common.labelled_matrix(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-class train/test split of the cohort's samples."""
    return sampling.stratified_split(_samples(spark, data_dir)).select("col_pos", "label", "split")


def balanced_sample(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Equal quota per class with a random top-up (no limit keeps every sample)."""
    return sampling.balanced_sample(_samples(spark, data_dir), limit).select("col_pos", "label")


def proportional_sample(spark: SparkSession, data_dir: str, limit: int = 3000) -> DataFrame:
    """Class-proportional sample with the greedy quota correction."""
    return sampling.proportional_sample(_samples(spark, data_dir), limit).select("col_pos", "label")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights over the training rows."""
    p = prepared(spark, data_dir)
    train = p.rows.where(F.col("split") == "train").select("col_pos", "label")
    present = sorted(r[0] for r in train.select("label").distinct().collect())
    codes = {c: i for i, c in enumerate(p.classes)}
    w = prep.class_weights(train, present)
    mapping = spark.createDataFrame([(c, codes[c]) for c in present], "label string, idx int")
    return (w.drop("class_idx").join(F.broadcast(mapping), "label")
            .select("label", F.col("idx").alias("class_idx"), "n_train", "weight"))


# --------------------------------------------------------------------------- fitted statistics

def missingness_filter(spark: SparkSession, data_dir: str, max_missing: float = 0.2) -> DataFrame:
    """Training missing fraction per feature and whether it passes the limit."""
    s = prepared(spark, data_dir).stats
    return s.select("feature", "missing_fraction",
                    (F.col("missing_fraction") <= F.lit(max_missing)).alias("kept"))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample's value of each kept feature, gaps filled by the training median."""
    p = prepared(spark, data_dir)
    keep = p.stats.where(F.col("missing_fraction") <= F.lit(0.2)).select("feature", "median")
    labelled = common.labelled_matrix(spark, data_dir)
    v = F.coalesce(ids.nullify_nonfinite("value"), F.col("median"))
    return labelled.join(F.broadcast(keep), "feature").select("col_pos", "feature", v.alias("value"))


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training variance after imputation and whether it is above the floor."""
    s = prepared(spark, data_dir).stats
    return (s.where(F.col("missing_fraction") <= F.lit(0.2))
            .select("feature", "variance", F.coalesce(F.col("candidate"), F.lit(False)).alias("kept")))


def top_variance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 features of largest training variance, in that order."""
    s = prepared(spark, data_dir).stats
    return s.where(F.col("pos").isNotNull()).select("pos", "feature", "variance").orderBy("pos")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample's z value of each selected feature (training mean and population sd)."""
    p = prepared(spark, data_dir)
    labelled = common.labelled_matrix(spark, data_dir)
    return prep.standardized_cells(labelled, p.stats).select("col_pos", "feature", "z")


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored per-feature statistics of the fitted preparation."""
    return prepared(spark, data_dir).stats.select(*prep.FEATURE_STATS_COLUMNS)


def prepare_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows: col_pos, label, class_idx, split, features."""
    return prepared(spark, data_dir).rows


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-item report of the preparation."""
    p = prepared(spark, data_dir)
    return common.items_frame(spark, prep.cleaning_report(common.labelled_matrix(spark, data_dir), p))


def clean_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole matrix without a split: gappy and constant features dropped, medians filled."""
    return prep.clean_matrix(common.labelled_matrix(spark, data_dir))


def eda_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration matrix (top 3000 variable features, scaled); report written beside it."""
    z, report = prep.eda_matrix(common.labelled_matrix(spark, data_dir))
    out = common.out_dir(spark, "eda-report")
    common.items_frame(spark, report.items()).write.mode("overwrite").option("header", True).csv(out)
    return z


# --------------------------------------------------------------------------- new deliveries

def new_sample_cells(spark: SparkSession, data_dir: str, since: str = NEW_DELIVERY_SINCE) -> DataFrame:
    """Merged cells (col_pos, feature, value) of newly delivered primary columns."""
    mc = tables.matrix_columns(spark, data_dir).where(F.col("delivered_at") >= F.to_timestamp(F.lit(since)))
    header = cohort_ops.parse_header(mc)
    firsts = cohort_ops.first_per_subject(cohort_ops.filter_sample_type(header)).select("col_pos", "sample_col")
    ex = tables.expression(spark, data_dir)
    cells = matrix.matrix_scan(ex, firsts)
    return matrix.merge_duplicate_features(cells, matrix.usable_feature_names(ex))


def prepare_new_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready vectors of new deliveries from the stored statistics (no refit)."""
    p = prepared(spark, data_dir)
    cells = new_sample_cells(spark, data_dir).withColumn("label", F.lit(None).cast("string"))
    return prep.vectorize(cells, p.stats, group_cols=("col_pos",), out_col="features")
