"""The whole study: every result table of one run, written under one folder.

The study reads only the four source tables (matrix cells, matrix header,
clinical file, class presets).  It loads the cohort's labelled matrix once,
fits the preparation chain once, fits every model once, scores the test
rows with all of them (and the network), and evaluates those predictions
itself.  Each table is written as its own dataset under the run folder; the
returned index lists every table with its path and row count.

Steps that feed several tables (the labelled matrix, the prepared rows, the
fitted models, the test predictions) are stored once and re-read, so no
table recomputes another's lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelab.operators import cluster, evaluation, markers
from widelab.operators import models as M
from widelab.operators import prep, profile
from widelab.plans import common, embedding, modelling, preparation
from widelab.sources import sinks, tables


def _has_arrays(df: DataFrame) -> bool:
    return any(f.dataType.typeName() in ("array", "map", "struct", "binary") for f in df.schema.fields)


def _write(spark: SparkSession, root: str, name: str, df: DataFrame, index: list) -> DataFrame:
    """CSV for flat tables, Parquet for tables holding arrays; re-read the result."""
    path = f"{root}/{name}"
    out = sinks.write_parquet(df, path) if _has_arrays(df) else sinks.write_csv(df, path)
    index.append((name, path, out.count()))
    return out


def _test_predictions(spark: SparkSession, p: prep.Prepared, test: DataFrame) -> DataFrame:
    modelling.fit_all(spark, p)
    parts = [modelling.score(spark, p, name, test).withColumn("model", F.lit(name))
             for name in modelling.MODEL_NAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("model", F.col("col_pos").cast("string").alias("sample_col"), "label", "predicted", "probs")


def full_analysis(spark: SparkSession, data_dir: str, with_network: bool = True,
                  with_feature_sets: bool = True) -> DataFrame:
    """Run the study end to end; returns (table, path, rows) for every written table."""
    root = common.out_dir(spark, "study")
    index: list[tuple[str, str, int]] = []
    labelled = common.labelled_matrix(spark, data_dir)
    presets = tables.cohorts(spark, data_dir)

    # Summaries of the labelled matrix.
    _write(spark, root, "dataset_summary", profile.dataset_summary(labelled), index)
    _write(spark, root, "missing_value_report", profile.missing_value_report(labelled), index)
    _write(spark, root, "class_counts", profile.class_counts(labelled, presets), index)
    _write(spark, root, "value_histogram", profile.value_histogram(labelled), index)

    # Preparation: one fit, its statistics and the cleaning report.
    p = preparation.prepared(spark, data_dir)
    _write(spark, root, "feature_statistics", p.stats, index)
    report = prep.cleaning_report(labelled, p)
    _write(spark, root, "cleaning_report", common.items_frame(spark, report), index)
    _write(spark, root, "class_weights",
           prep.class_weights(p.rows.where(F.col("split") == "train"), p.classes), index)

    # Models and their test predictions.
    test = p.rows.where(F.col("split") == "test")
    preds = _write(spark, root, "test_predictions", _test_predictions(spark, p, test), index)
    if with_network:
        _, net, hist = modelling.trained_network(spark, data_dir)
        net_preds = modelling.mlp_classifier(spark, data_dir).select(
            F.lit("mlp").alias("model"), F.col("col_pos").cast("string").alias("sample_col"),
            "label", "predicted", "probs")
        net_preds = _write(spark, root, "mlp_predictions", net_preds, index)
        _write(spark, root, "mlp_history", modelling.mlp_history(spark, data_dir), index)
        preds = preds.unionByName(net_preds)
    _write(spark, root, "coefficients",
           M.coefficient_table(modelling.fitted(spark, p, "logreg_l2"), p.feature_names, p.classes, spark), index)

    # Evaluation of the study's own predictions.
    classes = p.classes
    board = _write(spark, root, "model_leaderboard", evaluation.model_leaderboard(preds, classes), index)
    best = evaluation.best_model_name(board)
    best_preds = preds.where(F.col("model") == F.lit(best))
    _write(spark, root, "classification_report", evaluation.classification_report(best_preds, classes), index)
    _write(spark, root, "confusion_counts", evaluation.confusion_matrix(best_preds, classes), index)
    _write(spark, root, "confusion_normalized", evaluation.confusion_normalized(best_preds, classes), index)
    _write(spark, root, "per_class_accuracy", evaluation.per_class_accuracy(best_preds, classes), index)
    _write(spark, root, "top_confusion_pairs", evaluation.top_confusion_pairs(best_preds, classes), index)
    _write(spark, root, "adjusted_rand", cluster.adjusted_rand(preds, "label", "predicted", ["model"]), index)
    _write(spark, root, "normalized_mutual_info",
           cluster.normalized_mutual_info(preds, "label", "predicted", ["model"]), index)

    # Markers from the fitted models.
    weights = modelling.model_weights(spark, p)
    _write(spark, root, "model_weights", weights, index)
    l2_top = markers.top_features_per_class(weights.where(F.col("model") == "logreg_l2"))
    l1_nonzero = markers.nonzero_features(weights.where(F.col("model") == "logreg_l1"))
    rf_top = markers.top_importances(weights.where(F.col("model") == "random_forest"))
    _write(spark, root, "top_features_per_class", l2_top, index)
    _write(spark, root, "nonzero_features", l1_nonzero, index)
    _write(spark, root, "top_importances", rf_top, index)
    _write(spark, root, "marker_consensus", markers.feature_overlap(l2_top, l1_nonzero, rf_top), index)

    # Feature-set sizes and clustering.
    if with_feature_sets:
        _write(spark, root, "feature_set_comparison", modelling.feature_set_comparison(spark, data_dir), index)
    _write(spark, root, "eda_embedding", embedding.eda_embedding(spark, data_dir), index)
    _write(spark, root, "cluster_space_comparison", embedding.cluster_space_comparison(spark, data_dir), index)

    return spark.createDataFrame(index, "table string, path string, rows bigint").orderBy("table")
