"""Model jobs: fit on prepared training rows, score test rows, keep the models.

Fitted models are saved under a key of the prepared rows, so the jobs that
need the same model (scores, coefficients, new-sample scoring, the whole
study) fit it once.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelab import session as wsession
from widelab.operators import evaluation, mlp, one_vs_rest
from widelab.operators import models as M
from widelab.operators import prep, sampling
from widelab.plans import common
from widelab.plans.preparation import prepared, prepare_new_samples
from widelab.sources import sinks

MODEL_NAMES = list(M.CLASSIFIERS)


def _store(spark: SparkSession, p: prep.Prepared) -> str:
    digest = hashlib.sha256(json.dumps(sorted(p.rows.inputFiles())).encode()).hexdigest()[:24]
    return f"{wsession.store_root(spark).rstrip('/')}/widelab-models/{digest}"


def _train(p: prep.Prepared) -> DataFrame:
    return p.rows.where(F.col("split") == "train")


def _test(p: prep.Prepared) -> DataFrame:
    return p.rows.where(F.col("split") == "test")


def fitted(spark: SparkSession, p: prep.Prepared, name: str):
    """The named model fitted on the training rows; loaded when already stored.

    A model's ``data`` folder is written last, so its marker tells that the save ended.
    """
    root = _store(spark, p)
    path = f"{root}/{name}"
    if name == "majority":
        if wsession.is_complete(spark, path):
            return int(spark.read.json(path).first()["class_idx"])
        idx = M.majority_class(_train(p))
        spark.createDataFrame([(idx,)], "class_idx int").write.mode("overwrite").json(path)
        return idx
    if name == "logreg_l2":
        if wsession.is_complete(spark, f"{path}/data"):
            return LogisticRegressionModel.load(path)
        model = M.fit_logreg_l2(_train(p), p.classes)
        model.write().overwrite().save(path)
        return model
    if name == "logreg_l1":
        if wsession.is_complete(spark, path):
            stored = spark.read.parquet(path).orderBy("number").collect()
            return one_vs_rest.LinearModels(np.array([r["coefficients"] for r in stored]), np.array([r["intercept"] for r in stored]))
        models = M.fit_logreg_l1_ovr(_train(p), p.classes)
        rows = [(i, w.tolist(), float(b)) for i, (w, b) in enumerate(zip(models.coefficients, models.intercepts))]
        spark.createDataFrame(rows, "number int, coefficients array<double>, intercept double").write.mode("overwrite").parquet(path)
        return models
    if name == "random_forest":
        groups = range(M.FOREST_GROUPS)
        if all(wsession.is_complete(spark, f"{path}/{i}/data") for i in groups):
            return [RandomForestClassificationModel.load(f"{path}/{i}") for i in groups]
        models = M.fit_random_forest(_train(p), p.classes)
        for i, m in enumerate(models):
            m.write().overwrite().save(f"{path}/{i}")
        return models
    raise ValueError(f"unknown model {name!r}")


def score(spark: SparkSession, p: prep.Prepared, name: str, rows: DataFrame) -> DataFrame:
    return M.CLASSIFIERS[name].predict(fitted(spark, p, name), rows, p.classes)


def _at_once(fit: Callable[[str], Any], names: Iterable[str]) -> dict[str, Any]:
    """Fits of several models side by side: one alone leaves executors idle between its many small jobs.

    The forest comes last and alone: its few long tasks would hold up every small job of the others.
    """
    names = list(names)
    small = [name for name in names if name != "random_forest"]
    with ThreadPoolExecutor(max(1, len(small))) as pool:
        models = dict(zip(small, pool.map(fit, small)))
    return {name: models[name] if name in models else fit(name) for name in names}


def fit_and_score(p: prep.Prepared, classifiers: Mapping[str, M.Classifier]) -> DataFrame:
    """Test-row scores of any named classifiers, fitted on the training rows; the models are not kept."""
    train, test = _train(p), _test(p)
    models = _at_once(lambda name: classifiers[name].fit(train, p.classes), classifiers)
    parts = [c.predict(models[name], test, p.classes).withColumn("model", F.lit(name)) for name, c in classifiers.items()]
    return reduce(DataFrame.unionByName, parts)


def fit_all(spark: SparkSession, p: prep.Prepared) -> None:
    """Fit and store the study's models side by side."""
    _at_once(lambda name: fitted(spark, p, name), MODEL_NAMES)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    return score(spark, p, "majority", _test(p))


def logreg_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    return score(spark, p, "logreg_l2", _test(p))


def logreg_l1_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    return score(spark, p, "logreg_l1", _test(p))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    out = score(spark, p, "random_forest", _test(p))
    imp = M.forest_importances(fitted(spark, p, "random_forest"), p.feature_names, spark)
    imp.write.mode("overwrite").parquet(f"{_store(spark, p)}/random_forest_importances")
    return out


def train_and_score_models(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Baseline, L2, L1 one-vs-rest and forest scores of every test row; ``params`` are those of ``prepared``."""
    p = prepared(spark, data_dir, **params)
    test = _test(p)
    fit_all(spark, p)
    parts = [score(spark, p, name, test).withColumn("model", F.lit(name)) for name in MODEL_NAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("model", "col_pos", "label", "predicted", "probs")


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the fitted multinomial L2 model as (class, feature, coef)."""
    p = prepared(spark, data_dir)
    return M.coefficient_table(fitted(spark, p, "logreg_l2"), p.feature_names, p.classes, spark)


def model_weights(spark: SparkSession, p: prep.Prepared) -> DataFrame:
    """Weights of the fitted models as (model, class_code, gene, weight).

    Linear models give one row per (class, feature); the forest gives one
    importance per feature with no class.  The table has model size (classes
    times selected features), not data size.
    """
    parts = []
    for name in ("logreg_l2", "logreg_l1"):
        coefs = M.coefficient_table(fitted(spark, p, name), p.feature_names, p.classes, spark)
        parts.append(coefs.select(F.lit(name).alias("model"), F.col("class").alias("class_code"),
                                  F.col("feature").alias("gene"), F.col("coef").alias("weight")))
    imp = M.forest_importances(fitted(spark, p, "random_forest"), p.feature_names, spark)
    parts.append(imp.select(F.lit("random_forest").alias("model"), F.lit(None).cast("string").alias("class_code"),
                            "gene", "weight"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def score_new_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new deliveries with every stored model and append to a predictions table.

    Their vectors and scores are written once: each model, the table and the caller read them again.
    """
    p = prepared(spark, data_dir)
    fit_all(spark, p)
    vectors = sinks.write_parquet(prepare_new_samples(spark, data_dir), common.out_dir(spark, "new-samples"))
    rows = vectors.withColumn("label", F.lit(None).cast("string"))
    parts = [score(spark, p, name, rows).withColumn("model", F.lit(name)) for name in MODEL_NAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    out = sinks.write_parquet(out.select("model", "col_pos", "predicted", "probs"), common.out_dir(spark, "new-sample-scores"))
    target = f"{_store(spark, p)}/new_sample_predictions"
    added = out
    if wsession.is_complete(spark, target):  # a rerun adds only what the table lacks
        added = out.join(spark.read.parquet(target).select("model", "col_pos"), ["model", "col_pos"], "left_anti")
    added.write.mode("append").parquet(target)
    return out


# --------------------------------------------------------------------------- feature-set sizes

FEATURE_SETS = [("all_usable", None), ("top_2000", 2000)]


def feature_set_comparison(spark: SparkSession, data_dir: str, specs=None, max_iter: int = 700,
                           tol: float = 1e-3) -> DataFrame:
    """L2 logistic regression per feature-set size, on one shared split.

    The chain is fitted once with every usable feature; features are stored
    in descending variance order, so a top-N set is the first N entries of
    each vector (means and scales are per feature, so slicing is exact).
    """
    specs = specs or FEATURE_SETS
    labelled = common.labelled_matrix(spark, data_dir)
    p = prepared(spark, data_dir, top_n=None)
    n_after = len(p.feature_names)
    r = labelled.agg(F.count_distinct("col_pos").alias("s"), F.count_distinct("feature").alias("f"),
                     F.count(F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value")))
                     .alias("finite")).first()
    cells = r["s"] * r["f"]
    miss = (cells - r["finite"]) / cells if cells else None
    rows = []
    for name, top_n in specs:
        used = n_after if top_n is None else min(top_n, n_after)
        sliced = p.rows.withColumn("features", F.slice("features", 1, used))
        t0 = time.time()
        model = M.fit_logreg_l2(sliced.where(F.col("split") == "train"), p.classes, max_iter=max_iter, tol=tol)
        preds = (M.logreg_predict(model, sliced.where(F.col("split") == "test"), p.classes)
                 .withColumn("model", F.lit("logreg_l2")).withColumn("sample_col", F.col("col_pos").cast("string")))
        board = evaluation.model_leaderboard(preds, p.classes).first()
        runtime = time.time() - t0
        rows.append((name, "logreg_l2", top_n, r["f"], n_after, used, miss, runtime,
                     board["accuracy"], board["balanced_accuracy"], board["macro_f1"], board["roc_auc_ovr_macro"]))
    schema = ("feature_set string, model string, requested_top_n_genes int, n_original_genes int, "
              "n_genes_after_missing_variance_filter int, n_features_used int, missing_fraction_original double, "
              "runtime_seconds double, accuracy double, balanced_accuracy double, macro_f1 double, "
              "roc_auc_ovr_macro double")
    return spark.createDataFrame(rows, schema).orderBy(F.desc("macro_f1"))


# --------------------------------------------------------------------------- network

def mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of the fixed stand-in network for every prepared row."""
    p = prepared(spark, data_dir)
    net = mlp.stand_in_network(len(p.feature_names), len(p.classes))
    return mlp.apply_network(p.rows, net, p.classes, "probs")


def mlp_latent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent activations of the fixed stand-in network for every prepared row."""
    p = prepared(spark, data_dir)
    net = mlp.stand_in_network(len(p.feature_names), len(p.classes))
    return mlp.apply_network(p.rows, net, p.classes, "latent")


def trained_network(spark: SparkSession, data_dir: str, epochs: int = 120, batch: int = 128,
                    patience: int = 15, val_size: float = 0.15):
    """The network trained on the training rows, stored with its history."""
    p = prepared(spark, data_dir)
    root = f"{_store(spark, p)}/mlp"
    if wsession.is_complete(spark, f"{root}/history") and wsession.is_complete(spark, f"{root}/weights"):
        blob = bytes(spark.read.parquet(f"{root}/weights").first()["net"])
        hist = [r.asDict() for r in spark.read.parquet(f"{root}/history").orderBy("epoch").collect()]
        return p, mlp.Network.from_bytes(blob), hist
    train = _train(p)
    inner = sampling.stratified_split(train.select("col_pos", "label", "class_idx", "features"),
                                      test_size=val_size, purpose="val", names=("fit", "val"))
    counts = {int(r[0]): int(r[1]) for r in train.groupBy("class_idx").count().collect()}
    k = len(p.classes)
    n = sum(counts.values())
    present = len(counts)
    wc = np.array([n / (present * counts[i]) if counts.get(i) else 0.0 for i in range(k)])
    result = mlp.train_network(inner.where(F.col("split") == "fit"), inner.where(F.col("split") == "val"),
                               k, len(p.feature_names), wc, epochs=epochs, batch=batch, patience=patience)
    spark.createDataFrame([(bytearray(result.net.to_bytes()),)], "net binary").write.mode("overwrite").parquet(
        f"{root}/weights")
    hist_df = spark.createDataFrame(
        [(h["epoch"], float(h["train_loss"]), float(h["val_loss"]), float(h["val_accuracy"])) for h in result.history],
        "epoch int, train_loss double, val_loss double, val_accuracy double")
    hist_df.write.mode("overwrite").parquet(f"{root}/history")
    return p, result.net, result.history


def mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the trained network."""
    p, net, _ = trained_network(spark, data_dir)
    test = _test(p)
    scored = mlp.apply_network(test, net, p.classes, "probs")
    return scored.join(test.select("col_pos", "label"), "col_pos").select("col_pos", "label", "predicted", "probs")


def mlp_history(spark: SparkSession, data_dir: str) -> DataFrame:
    p, _, hist = trained_network(spark, data_dir)
    return spark.createDataFrame(
        [(h["epoch"], float(h["train_loss"]), float(h["val_loss"]), float(h["val_accuracy"])) for h in hist],
        "epoch int, train_loss double, val_loss double, val_accuracy double").orderBy("epoch")


def mlp_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-parallel training run: its per-epoch history (weights are stored)."""
    return mlp_history(spark, data_dir)
