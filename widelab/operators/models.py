"""Classifiers on prepared rows: baseline, logistic regressions, random forest.

Rows come from the preparation chain: (col_pos, label, class_idx, split,
features array).  Fitting aggregates gradients across executors, by MLlib or
(one-vs-rest) for all classes at once; the training rows are persisted and
every step reads them.

Objective translation: a solver that minimises ``C * sum(w_i * loss_i) +
penalty`` is matched by MLlib's averaged loss with ``regParam = 1 / (C *
sum(w))``; balanced weights ``n / (K n_c)`` sum to n.  Standardisation is
off because the rows are already scaled.
"""

from __future__ import annotations

import concurrent.futures as cf
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelab.operators import one_vs_rest

PREDICTION_COLUMNS = ["col_pos", "label", "predicted", "probs"]


def _argmax_label(probs_col: str, classes: list[str]) -> F.Column:
    """Label of the largest probability; ties go to the lower class index."""
    arr = F.array(*[F.lit(c) for c in classes])
    pos = F.array_position(F.col(probs_col), F.array_max(F.col(probs_col)))
    return F.element_at(arr, pos.cast("int"))


def with_vectors(rows: DataFrame) -> DataFrame:
    return rows.withColumn("fv", array_to_vector("features"))


# Feature bytes per partition while fitting.  Iterative solvers run one job per
# iteration, so tiny partitions cost scheduling on every step and huge ones
# leave executors idle: rows spread over all cores while partitions keep the
# least size, and none exceeds the largest.
FIT_PARTITION_BYTES = 64 * 1024 * 1024
LEAST_FIT_PARTITION_BYTES = 4 * 1024 * 1024


def fit_partitions(n_rows: int, d: int, cores: int) -> int:
    """How many partitions ``n_rows`` vectors of length ``d`` are fitted in on so many cores."""
    size = n_rows * max(d, 1) * 8
    return max(1, math.ceil(size / FIT_PARTITION_BYTES), min(cores, size // LEAST_FIT_PARTITION_BYTES))


def sized_for_fitting(rows: DataFrame, n_rows: int, d: int) -> DataFrame:
    """Rows in ``fit_partitions`` partitions."""
    parts = fit_partitions(n_rows, d, rows.sparkSession.sparkContext.defaultParallelism)
    current = rows.rdd.getNumPartitions()
    if parts < current:
        return rows.coalesce(parts)
    if parts > current:
        return rows.repartition(parts)
    return rows


#: Groups of trees that are fitted side by side.
FOREST_GROUPS = 8
#: Feature bytes per partition while a group is fitted.
FOREST_PARTITION_BYTES = 256 * 1024 * 1024


def _width(rows: DataFrame) -> int:
    first = rows.select(F.size("features").alias("d")).first()
    return int(first["d"]) if first else 0


def balanced_weights(train: DataFrame, k: int) -> DataFrame:
    """Rows with weight n / (K n_c) of their class."""
    counts = train.groupBy("class_idx").agg(F.count(F.lit(1)).alias("n_c"))
    total = train.count()
    w = counts.select("class_idx", (F.lit(float(total)) / (F.lit(float(k)) * F.col("n_c"))).alias("w"))
    return train.join(F.broadcast(w), "class_idx")


# --------------------------------------------------------------------------- baseline

def majority_class(train: DataFrame) -> int:
    row = (train.groupBy("class_idx").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("class_idx")).first())
    return int(row["class_idx"])


def majority_predict(rows: DataFrame, majority_idx: int, classes: list[str]) -> DataFrame:
    probs = F.array(*[F.lit(1.0 if i == majority_idx else 0.0) for i in range(len(classes))])
    return rows.select("col_pos", "label", F.lit(classes[majority_idx]).alias("predicted"),
                       probs.alias("probs"))


# --------------------------------------------------------------------------- logistic regressions

def fit_logreg_l2(train: DataFrame, classes: list[str], c: float = 1.0, max_iter: int = 1000,
                  tol: float = 1e-6) -> LogisticRegressionModel:
    k = len(classes)
    n = train.count()
    data = sized_for_fitting(with_vectors(balanced_weights(train, k)), n, _width(train)).persist()
    lr = LogisticRegression(featuresCol="fv", labelCol="class_idx", weightCol="w",
                            family="binomial" if k == 2 else "multinomial",
                            regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                            maxIter=max_iter, tol=tol, fitIntercept=True)
    model = lr.fit(data.withColumn("class_idx", F.col("class_idx").cast("double")))
    data.unpersist()
    return model


def logreg_predict(model: LogisticRegressionModel, rows: DataFrame, classes: list[str]) -> DataFrame:
    scored = model.transform(with_vectors(rows))
    probs = vector_to_array("probability")
    return scored.select("col_pos", "label", probs.alias("probs")).withColumn(
        "predicted", _argmax_label("probs", classes)).select(*PREDICTION_COLUMNS)


def fit_logreg_l1_ovr(train: DataFrame, classes: list[str], c: float = 0.5, max_iter: int = 1000,
                      tol: float = 1e-6) -> one_vs_rest.LinearModels:
    """One L1 binary model per class (one model in total for two classes), each balanced on its own."""
    k = len(classes)
    counts = {int(r[0]): int(r[1]) for r in train.groupBy("class_idx").count().collect()}
    d = _width(train)
    data = sized_for_fitting(train, sum(counts.values()), d)
    return one_vs_rest.fit(data, d, counts, [1] if k == 2 else list(range(k)), c, max_iter, tol)


def ovr_predict(models: one_vs_rest.LinearModels, rows: DataFrame, classes: list[str]) -> DataFrame:
    """Per-class sigmoid scores divided by their sum (two classes: 1 - p, p).

    Scoring is one matrix product per Arrow batch on the executors, with the
    K x d coefficients broadcast.
    """
    import pandas as pd

    bc = rows.sparkSession.sparkContext.broadcast((models.coefficients, models.intercepts))
    two = len(classes) == 2

    def score(batches):
        w, b = bc.value
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"col_pos": [], "label": [], "probs": []})
                continue
            x = np.stack(pdf["features"].to_numpy())
            s = 1.0 / (1.0 + np.exp(-(x @ w.T + b)))
            p = np.hstack([1.0 - s, s]) if two else s / s.sum(axis=1, keepdims=True)
            yield pd.DataFrame({"col_pos": pdf["col_pos"], "label": pdf["label"], "probs": list(p)})

    out = rows.select("col_pos", "label", "features").mapInPandas(
        score, "col_pos long, label string, probs array<double>")
    return out.withColumn("predicted", _argmax_label("probs", classes)).select(*PREDICTION_COLUMNS)


# --------------------------------------------------------------------------- forest

def fit_random_forest(train: DataFrame, classes: list[str], n_trees: int = 200, max_depth: int = 30,
                      seed: int = 42, max_bins: int = 32) -> list[RandomForestClassificationModel]:
    """200 trees, sqrt(d) candidate features per split, class-balanced row weights; in groups with seeds of their own.

    Every partition sends its statistics of every tree node, however few rows
    reach that node.  So the groups are fitted side by side, each on few partitions,
    rather than all trees on many.
    """
    k = len(classes)
    parts = math.ceil(train.count() * max(_width(train), 1) * 8 / FOREST_PARTITION_BYTES)
    data = with_vectors(balanced_weights(train, k)).select("fv", "w", F.col("class_idx").cast("double").alias("class_idx"))
    data = (data.coalesce(parts) if parts <= data.rdd.getNumPartitions() else data.repartition(parts)).persist()
    groups = min(FOREST_GROUPS, n_trees)

    def fit_group(i: int) -> RandomForestClassificationModel:
        return RandomForestClassifier(featuresCol="fv", labelCol="class_idx", weightCol="w",
                                      numTrees=len(range(i, n_trees, groups)), featureSubsetStrategy="sqrt",
                                      maxDepth=max_depth, maxBins=max_bins, seed=seed + i, subsamplingRate=1.0,
                                      bootstrap=True).fit(data)

    with cf.ThreadPoolExecutor(max_workers=groups) as pool:
        models = list(pool.map(fit_group, range(groups)))
    data.unpersist()
    return models


def forest_predict(groups: list[RandomForestClassificationModel], rows: DataFrame, classes: list[str]) -> DataFrame:
    """Mean of all trees' class probabilities."""
    scored = with_vectors(rows).select("col_pos", "label", "fv")
    for i, model in enumerate(groups):
        scored = model.transform(scored, {model.probabilityCol: f"group_{i}", model.rawPredictionCol: "", model.predictionCol: ""})
    scored = scored.select("col_pos", "label", *[vector_to_array(f"group_{i}").alias(f"group_{i}") for i in range(len(groups))])
    n_trees = sum(model.getNumTrees for model in groups)
    # Training rows may have lacked the last classes.
    share = lambda c: sum(F.coalesce(F.get(f"group_{i}", c), F.lit(0.0)) * (model.getNumTrees / n_trees) for i, model in enumerate(groups))
    return (scored.select("col_pos", "label", F.transform(F.sequence(F.lit(0), F.lit(len(classes) - 1)), share).alias("probs"))
            .withColumn("predicted", _argmax_label("probs", classes)).select(*PREDICTION_COLUMNS))


@dataclass(frozen=True)
class Classifier:
    """``fit(train, classes)`` gives a model; ``predict(model, rows, classes)`` gives PREDICTION_COLUMNS.

    Rows have col_pos, label, class_idx (a position in ``classes``) and features.
    """

    fit: Callable[[DataFrame, list[str]], Any]
    predict: Callable[[Any, DataFrame, list[str]], DataFrame]


CLASSIFIERS = {
    "majority": Classifier(lambda train, classes: majority_class(train),
                           lambda model, rows, classes: majority_predict(rows, model, classes)),
    "logreg_l2": Classifier(fit_logreg_l2, logreg_predict),
    "logreg_l1": Classifier(fit_logreg_l1_ovr, ovr_predict),
    "random_forest": Classifier(fit_random_forest, forest_predict),
}


def forest_importances(groups: list[RandomForestClassificationModel], feature_names: list[str], spark) -> DataFrame:
    imp = np.average([m.featureImportances.toArray() for m in groups], axis=0, weights=[m.getNumTrees for m in groups])
    return spark.createDataFrame([(feature_names[i], float(imp[i])) for i in range(len(feature_names))],
                                 "gene string, weight double")


def coefficient_table(model, feature_names: list[str], classes: list[str], spark) -> DataFrame:
    """Coefficients (class, feature, coef) of a linear model; other models are an error.

    A multinomial model gives K rows per feature; a binary model one row per
    feature under the second class; one-vs-rest models one row per
    binary model.
    """
    rows = []
    if isinstance(model, one_vs_rest.LinearModels):
        owners = [classes[1]] if len(classes) == 2 else classes
        for cls, vec in zip(owners, model.coefficients):
            rows += [(cls, feature_names[j], float(vec[j])) for j in range(len(feature_names))]
    elif isinstance(model, LogisticRegressionModel):
        if model.numClasses == 2 and not _is_multinomial(model):
            vec = model.coefficients.toArray()
            rows = [(classes[1], feature_names[j], float(vec[j])) for j in range(len(feature_names))]
        else:
            mat = model.coefficientMatrix.toArray()
            for i, cls in enumerate(classes):
                rows += [(cls, feature_names[j], float(mat[i, j])) for j in range(len(feature_names))]
    else:
        raise TypeError(f"{type(model).__name__} is not a linear model with coefficients")
    return spark.createDataFrame(rows, "class string, feature string, coef double")


def _is_multinomial(model: LogisticRegressionModel) -> bool:
    try:
        return model.getFamily() == "multinomial"
    except Exception:
        return model.coefficientMatrix.numRows > 1
