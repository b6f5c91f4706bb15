"""Evaluation jobs over stored predictions, and marker jobs over stored weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelab.operators import cluster, evaluation, markers, scores
from widelab.plans import common
from widelab.sources import sinks, tables

# Positive class of the one-against-rest AUC job.
BINARY_POSITIVE = "MRLC"


def _inputs(spark: SparkSession, data_dir: str):
    return common.predictions(spark, data_dir), common.declared_classes(spark, data_dir)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    preds, _ = _inputs(spark, data_dir)
    return evaluation.classification_metrics(preds)


def roc_auc_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    preds, classes = _inputs(spark, data_dir)
    return evaluation.roc_auc_ovr(preds, classes)


def roc_auc_binary(spark: SparkSession, data_dir: str, positive: str = BINARY_POSITIVE) -> DataFrame:
    preds, classes = _inputs(spark, data_dir)
    return evaluation.roc_auc_binary(preds, classes, positive)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One metrics row per model, written as CSV with a header and read back."""
    preds, classes = _inputs(spark, data_dir)
    board = evaluation.model_leaderboard(preds, classes)
    return sinks.write_csv(board, common.out_dir(spark, "leaderboard")).orderBy(
        F.desc("macro_f1"), F.asc("model"))


def merge_leaderboards(spark: SparkSession, data_dir: str, with_auc: str = "mlp") -> DataFrame:
    """Leaderboard of one run (with AUC) merged with metrics of another (without)."""
    preds, classes = _inputs(spark, data_dir)
    a = evaluation.model_leaderboard(preds.where(F.col("model") == with_auc), classes)
    b = evaluation.classification_metrics(preds.where(F.col("model") != with_auc))
    return evaluation.merge_leaderboards(a, b)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    preds, _ = _inputs(spark, data_dir)
    name = evaluation.best_model_name(evaluation.classification_metrics(preds))
    return (preds.where(F.col("model") == F.lit(name))
            .select("model", "sample_col", "label", "predicted").distinct())


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    preds, classes = _inputs(spark, data_dir)
    return evaluation.classification_report(preds, classes)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled confusion counts, also written as CSV with a true_class column."""
    preds, classes = _inputs(spark, data_dir)
    cm = evaluation.confusion_matrix(preds, classes)
    return sinks.write_csv(cm, common.out_dir(spark, "confusion-counts"))


def confusion_normalized(spark: SparkSession, data_dir: str, normalize: str = "true") -> DataFrame:
    preds, classes = _inputs(spark, data_dir)
    return evaluation.confusion_normalized(preds, classes, normalize)


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    preds, classes = _inputs(spark, data_dir)
    return evaluation.per_class_accuracy(preds, classes)


def classwise_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    preds, classes = _inputs(spark, data_dir)
    return evaluation.per_class_accuracy(preds, classes, empty_as_zero=True)


def top_confusion_pairs(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    preds, classes = _inputs(spark, data_dir)
    return evaluation.top_confusion_pairs(preds, classes, top_n)


def weakest_classes(spark: SparkSession, data_dir: str, metric: str = "recall") -> DataFrame:
    preds, classes = _inputs(spark, data_dir)
    return evaluation.weakest_classes(evaluation.classification_report(preds, classes), classes, metric)


def best_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the best model; its confusion tables and per-class accuracy are written."""
    preds, classes = _inputs(spark, data_dir)
    name = evaluation.best_model_name(evaluation.model_leaderboard(preds, classes))
    best = preds.where(F.col("model") == F.lit(name))
    root = common.out_dir(spark, f"best-model-{name}")
    sinks.write_csv(evaluation.confusion_matrix(best, classes), f"{root}/confusion_counts")
    sinks.write_csv(evaluation.confusion_normalized(best, classes, "true"), f"{root}/confusion_row_normalized")
    sinks.write_csv(evaluation.per_class_accuracy(best, classes), f"{root}/per_class_accuracy")
    sinks.write_csv(evaluation.top_confusion_pairs(best, classes, 15), f"{root}/top_confusion_pairs")
    return evaluation.classification_report(best, classes)


def adjusted_rand(spark: SparkSession, data_dir: str) -> DataFrame:
    preds, _ = _inputs(spark, data_dir)
    return cluster.adjusted_rand(preds, "label", "predicted", ["model"])


def normalized_mutual_info(spark: SparkSession, data_dir: str) -> DataFrame:
    preds, _ = _inputs(spark, data_dir)
    return cluster.normalized_mutual_info(preds, "label", "predicted", ["model"])


def _points(preds: DataFrame) -> DataFrame:
    """Probability vectors as points, one id per distinct prediction row."""
    p = preds.where(F.col("probs").isNotNull())
    return p.select("model", "predicted", "probs",
                    F.xxhash64("model", "sample_col", "label", "predicted", "probs").alias("pid"))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    preds, _ = _inputs(spark, data_dir)
    return cluster.silhouette(_points(preds), "model", "pid", "predicted", "probs")


def sampled_silhouette(spark: SparkSession, data_dir: str, sample: int = 2000) -> DataFrame:
    preds, _ = _inputs(spark, data_dir)
    return cluster.sampled_silhouette(_points(preds), "model", "pid", "predicted", "probs", sample)


# --------------------------------------------------------------------------- screening scores

def auc_by_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of every model and class of a screening run."""
    return scores.exact_auc(tables.class_scores(spark, data_dir), ["model", "class_code"], "score",
                            F.col("label") == F.col("class_code"))


def class_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score threshold with the best F1 for every model and class of a screening run."""
    return scores.best_thresholds(tables.class_scores(spark, data_dir), ["model", "class_code"], "score",
                                  F.col("label") == F.col("class_code"))


# --------------------------------------------------------------------------- markers

def top_features_per_class(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    return markers.top_features_per_class(common.weights(spark, data_dir, "logreg_l2"), top_n)


def nonzero_features(spark: SparkSession, data_dir: str, threshold: float = 1e-8) -> DataFrame:
    return markers.nonzero_features(common.weights(spark, data_dir, "logreg_l1"), threshold)


def top_importances(spark: SparkSession, data_dir: str, top_n: int = 30) -> DataFrame:
    return markers.top_importances(common.weights(spark, data_dir, "random_forest"), top_n)


def feature_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return markers.feature_overlap(top_features_per_class(spark, data_dir), nonzero_features(spark, data_dir),
                                   top_importances(spark, data_dir))


def marker_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the three stored marker lists, also written as CSV."""
    a, b, c = markers.marker_lists(tables.feature_weights(spark, data_dir))
    out = markers.feature_overlap(a, b, c)
    return sinks.write_csv(out, common.out_dir(spark, "marker-consensus")).orderBy(
        F.desc("n_tables"), F.asc("gene"))
