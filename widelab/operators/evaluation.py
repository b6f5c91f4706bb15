"""Evaluation of stored predictions: metrics, AUC, reports, confusion tables.

Everything starts from one contingency table, ``(model, label, predicted,
count)``, which has at most models x K x K rows however many predictions
there are; per-class and per-model metrics are small aggregates over it.
Exact ROC AUC first collapses rows to distinct (model, class, score) with
positive and negative counts, then sums a running window over those.

Per class: precision = tp / predicted, recall = tp / support and
F1 = 2 tp / (support + predicted), each 0 when its denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRIC_COLUMNS = ["accuracy", "balanced_accuracy", "macro_precision", "macro_recall", "macro_f1",
                  "weighted_precision", "weighted_recall", "weighted_f1"]
LEADERBOARD_COLUMNS = ["model"] + METRIC_COLUMNS + ["roc_auc_ovr_macro"]


def distinct_predictions(preds: DataFrame) -> DataFrame:
    """Exactly repeated rows (a retried write) count once."""
    return preds.distinct()


def _safe_div(num, den):
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def contingency(preds: DataFrame) -> DataFrame:
    return preds.groupBy("model", "label", "predicted").agg(F.count(F.lit(1)).alias("n"))


def _class_grid(preds: DataFrame, classes: Sequence[str]) -> DataFrame:
    """(model, class) for every model and declared class, without a cross join."""
    arr = F.array(*[F.lit(c) for c in classes])
    return preds.select("model").distinct().select("model", F.explode(arr).alias("class"))


def per_class_counts(preds: DataFrame, classes: Sequence[str] | None = None) -> DataFrame:
    """(model, class, tp, support, predicted).

    With ``classes`` the rows are exactly the declared classes (zero-filled);
    without, they are the classes present as a label or a prediction.
    """
    cont = contingency(preds)
    support = cont.groupBy("model", F.col("label").alias("class")).agg(F.sum("n").alias("support"))
    predicted = cont.groupBy("model", F.col("predicted").alias("class")).agg(F.sum("n").alias("predicted"))
    tp = (cont.where(F.col("label") == F.col("predicted"))
          .select("model", F.col("label").alias("class"), F.col("n").alias("tp")))
    if classes is None:
        grid = support.select("model", "class").unionByName(predicted.select("model", "class")).distinct()
    else:
        grid = _class_grid(preds, classes)
    out = (grid.join(support, ["model", "class"], "left")
           .join(predicted, ["model", "class"], "left")
           .join(tp, ["model", "class"], "left"))
    return out.select("model", "class",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("tp", "support", "predicted")])


def _with_rates(counts: DataFrame) -> DataFrame:
    return (counts
            .withColumn("precision", _safe_div(F.col("tp"), F.col("predicted")))
            .withColumn("recall", _safe_div(F.col("tp"), F.col("support")))
            .withColumn("f1", _safe_div(2 * F.col("tp"), F.col("support") + F.col("predicted"))))


def classification_metrics(preds: DataFrame) -> DataFrame:
    """Accuracy, balanced accuracy, macro and weighted precision/recall/F1 per model.

    Balanced accuracy averages recall over classes present as labels; macro
    values average over classes present as a label or a prediction; weighted
    values weight by support.
    """
    rates = _with_rates(per_class_counts(preds))
    in_truth = F.col("support") > 0
    rows = F.sum("support")
    return rates.groupBy("model").agg(
        (F.sum("tp") / rows).alias("accuracy"),
        F.avg(F.when(in_truth, F.col("recall"))).alias("balanced_accuracy"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("precision") * F.col("support")) / rows).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / rows).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / rows).alias("weighted_f1"),
    ).select("model", *METRIC_COLUMNS)


def averaged_metrics(preds: DataFrame, average: str = "macro") -> DataFrame:
    """``n_samples``, ``precision``, ``recall`` and ``f1`` per model, averaged over classes or (micro) over rows."""
    if average not in ("macro", "weighted", "micro"):
        raise ValueError(f"unknown average {average!r}: use macro, weighted or micro")
    sizes = preds.groupBy("model").agg(F.count(F.lit(1)).alias("n_samples"))
    pick = lambda c: F.col("accuracy" if average == "micro" else f"{average}_{c}").alias(c)
    return (classification_metrics(preds).join(sizes, "model")
            .select("model", "n_samples", pick("precision"), pick("recall"), pick("f1")))


# --------------------------------------------------------------------------- AUC

# Score ranges for exact AUC.  Probabilities lie in [0, 1]; other scores
# are clamped into the first or last range, which keeps the result exact
# (ranges only split the work).
AUC_BUCKETS = 1024


def class_scores(preds: DataFrame, classes: Sequence[str]) -> DataFrame:
    """(model, class, score, is_pos) with probs position i read as class i."""
    arr = F.array(*[F.lit(c) for c in classes])
    exploded = preds.select("model", "label", F.posexplode("probs").alias("i", "score"))
    return exploded.select("model", F.element_at(arr, F.col("i") + 1).alias("class"), "score",
                           (F.col("label") == F.element_at(arr, F.col("i") + 1)).alias("is_pos"))


def roc_auc_ovr(preds: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Exact one-vs-rest AUC per (model, declared class), ties counting half.

    NULL when the class has no positive or no negative row, or when any of
    the model's probability vectors is NULL.
    """
    scored = class_scores(preds.where(F.col("probs").isNotNull()), classes)
    by_score = scored.groupBy("model", "class", "score").agg(
        F.count_if("is_pos").alias("pos"), F.count_if(~F.col("is_pos")).alias("neg"))
    # Negatives below each score, without ranking a whole (model, class) in
    # one task: scores fall into AUC_BUCKETS ranges; per-range negative
    # counts give each range an offset (a table of models x classes x
    # ranges), and ranking happens only inside a range.
    bucket = F.least(F.greatest(F.floor(F.col("score") * AUC_BUCKETS), F.lit(0)),
                     F.lit(AUC_BUCKETS - 1)).cast("int")
    by_score = by_score.withColumn("bucket", bucket)
    per_bucket = by_score.groupBy("model", "class", "bucket").agg(F.sum("neg").alias("bucket_neg"))
    earlier = Window.partitionBy("model", "class").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("model", "class", "bucket",
                                F.coalesce(F.sum("bucket_neg").over(earlier), F.lit(0)).alias("offset"))
    below = (Window.partitionBy("model", "class", "bucket").orderBy("score")
             .rowsBetween(Window.unboundedPreceding, -1))
    acc = (by_score.join(F.broadcast(offsets), ["model", "class", "bucket"])
           .withColumn("neg_below", F.col("offset") + F.coalesce(F.sum("neg").over(below), F.lit(0))))
    auc = acc.groupBy("model", "class").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("u"),
        F.sum("pos").alias("p"), F.sum("neg").alias("q"))
    # Positives and negatives per class come from labels, not from scores.
    grid = _class_grid(preds, classes)
    nulls = preds.groupBy("model").agg(F.count_if(F.col("probs").isNull()).alias("n_null"))
    out = grid.join(auc, ["model", "class"], "left").join(nulls, "model", "left")
    value = F.when((F.col("n_null") == 0) & (F.col("p") > 0) & (F.col("q") > 0),
                   F.col("u") / (F.col("p") * F.col("q")))
    return out.select("model", "class", value.alias("auc"))


def roc_auc_binary(preds: DataFrame, classes: Sequence[str], positive: str) -> DataFrame:
    """AUC of one declared class against the rest, per model."""
    if positive not in classes:
        raise ValueError(f"positive class {positive!r} is not declared")
    per = roc_auc_ovr(preds, classes)
    return per.where(F.col("class") == F.lit(positive)).select("model", "auc")


def macro_auc(preds: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Mean AUC over all declared classes; NULL if any class's AUC is NULL."""
    per = roc_auc_ovr(preds, classes)
    return per.groupBy("model").agg(
        F.when(F.count("auc") == F.count(F.lit(1)), F.avg("auc")).alias("roc_auc_ovr_macro"))


def model_leaderboard(preds: DataFrame, classes: Sequence[str]) -> DataFrame:
    """One metrics row per model with macro AUC, by macro-F1 descending."""
    m = classification_metrics(preds).join(macro_auc(preds, classes), "model", "left")
    return m.select(*LEADERBOARD_COLUMNS).orderBy(F.desc("macro_f1"), F.asc("model"))


def merge_leaderboards(*tables: DataFrame) -> DataFrame:
    """Union metric tables by column name (missing columns NULL), re-sorted."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    if "roc_auc_ovr_macro" not in out.columns:
        out = out.withColumn("roc_auc_ovr_macro", F.lit(None).cast("double"))
    return out.select(*LEADERBOARD_COLUMNS).orderBy(F.desc("macro_f1"), F.asc("model"))


def best_model_name(metrics: DataFrame, metric: str = "macro_f1") -> str:
    row = metrics.orderBy(F.desc(metric), F.asc("model")).select("model").first()
    if row is None:
        raise ValueError("no model to choose from")
    return row[0]


# --------------------------------------------------------------------------- reports

def classification_report(preds: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Per declared class P/R/F1/support, then accuracy, macro and weighted rows."""
    rates = _with_rates(per_class_counts(preds, classes))
    per = rates.select("model", "class", "precision", "recall", F.col("f1").alias("f1_score"),
                       F.col("support").cast("double").alias("support"),
                       F.lit(0).alias("__o"), F.col("class").alias("__c"))
    rows = preds.groupBy("model").agg(F.count(F.lit(1)).cast("double").alias("rows"))
    tps = rates.groupBy("model").agg(
        F.sum("tp").alias("tp_sum"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    s = tps.join(rows, "model")
    acc = F.col("tp_sum") / F.col("rows")
    summary = s.select("model", F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1_score"), acc.alias("support"), F.lit(1).alias("__o")),
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1_score"), F.col("rows").alias("support"), F.lit(2).alias("__o")),
        F.struct(F.lit("weighted avg").alias("class"), (F.col("wp") / F.col("rows")).alias("precision"),
                 (F.col("wr") / F.col("rows")).alias("recall"), (F.col("wf") / F.col("rows")).alias("f1_score"),
                 F.col("rows").alias("support"), F.lit(3).alias("__o")),
    )).alias("r")).select("model", "r.*", F.lit("").alias("__c"))
    out = per.unionByName(summary)
    return (out.orderBy("model", "__o", "__c")
            .select("model", "class", "precision", "recall", "f1_score", "support"))


def confusion_matrix(preds: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Zero-filled counts over all declared (true, predicted) pairs per model."""
    arr = F.array(*[F.lit(c) for c in classes])
    grid = (preds.select("model").distinct()
            .select("model", F.explode(arr).alias("true_class"))
            .select("model", "true_class", F.explode(arr).alias("predicted_class")))
    cont = contingency(preds).select("model", F.col("label").alias("true_class"),
                                     F.col("predicted").alias("predicted_class"), "n")
    return (grid.join(cont, ["model", "true_class", "predicted_class"], "left")
            .select("model", "true_class", "predicted_class",
                    F.coalesce("n", F.lit(0)).cast("long").alias("count")))


def confusion_normalized(preds: DataFrame, classes: Sequence[str], normalize: str = "true") -> DataFrame:
    """Rates over the true class ('true'), predicted class ('pred') or total ('all')."""
    keys = {"true": ["model", "true_class"], "pred": ["model", "predicted_class"], "all": ["model"]}
    if normalize not in keys:
        raise ValueError(f"normalize must be one of {sorted(keys)}")
    cm = confusion_matrix(preds, classes)
    # Groups are (model, class) or model: K x models rows at most.
    total = F.sum("count").over(Window.partitionBy(*keys[normalize]))
    return cm.select("model", "true_class", "predicted_class",
                     _safe_div(F.col("count"), total).alias("rate"))


def per_class_accuracy(preds: DataFrame, classes: Sequence[str], empty_as_zero: bool = False) -> DataFrame:
    """Support, correct and recall per declared class; recall NULL (or 0.0) when support is 0."""
    c = per_class_counts(preds, classes)
    ratio = F.col("tp") / F.col("support")
    if empty_as_zero:
        value, name = F.when(F.col("support") > 0, ratio).otherwise(F.lit(0.0)), "class_accuracy"
    else:
        value, name = F.when(F.col("support") > 0, ratio), "class_accuracy_recall"
    return c.select("model", "class", "support", F.col("tp").alias("correct"), value.alias(name))


def top_confusion_pairs(preds: DataFrame, classes: Sequence[str], top_n: int = 15) -> DataFrame:
    """Most frequent off-diagonal cells by error rate within the true class."""
    cm = confusion_matrix(preds, classes)
    support = cm.groupBy("model", "true_class").agg(F.sum("count").alias("support"))
    off = (cm.where((F.col("true_class") != F.col("predicted_class")) & (F.col("count") > 0))
           .join(support, ["model", "true_class"])
           .withColumn("error_rate_within_true_class", F.col("count") / F.col("support")))
    order = Window.partitionBy("model").orderBy(F.desc("error_rate_within_true_class"), F.desc("count"),
                                               F.asc("true_class"), F.asc("predicted_class"))
    ranked = off.withColumn("rank", F.row_number().over(order).cast("int"))
    return (ranked.where(F.col("rank") <= F.lit(int(top_n)))
            .select("model", "rank", "true_class", "predicted_class", "count",
                    "error_rate_within_true_class"))


def weakest_classes(report: DataFrame, classes: Sequence[str], metric: str = "recall") -> DataFrame:
    """Declared class rows of a report, ranked from weakest by ``metric``."""
    rows = report.where(F.col("class").isin(list(classes)))
    order = Window.partitionBy("model").orderBy(F.asc(metric), F.asc("class"))
    return rows.select("model", "class", F.col(metric).alias("value"),
                       F.row_number().over(order).cast("int").alias("rank"))
