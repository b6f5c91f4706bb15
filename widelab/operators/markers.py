"""Marker features from model weights: top coefficients, sparse support, importances.

Weight tables are long: (model, class, feature, weight).  Rankings are
per-class windows (classes are few) or small global top-k sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_features_per_class(weights: DataFrame, top_n: int = 15, class_col: str = "class_code",
                           feature_col: str = "gene", weight_col: str = "weight") -> DataFrame:
    """Top ``top_n`` signed coefficients per class, negatives not excluded.

    With exactly two classes the second class scores features by +weight and
    the first by -weight of the same rows (a binary model has one row).
    """
    classes = sorted(r[0] for r in weights.select(class_col).distinct().collect() if r[0] is not None)
    w = weights.where(F.col(class_col).isNotNull())
    if len(classes) == 2:
        second = w.where(F.col(class_col) == F.lit(classes[1]))
        scored = (second.select(F.lit(classes[1]).alias("class"), F.col(feature_col).alias("gene"),
                                F.col(weight_col).alias("coef"), F.col(weight_col).alias("class_direction_score"))
                  .unionByName(second.select(F.lit(classes[0]).alias("class"), F.col(feature_col).alias("gene"),
                                             F.col(weight_col).alias("coef"),
                                             (-F.col(weight_col)).alias("class_direction_score"))))
    else:
        scored = w.select(F.col(class_col).alias("class"), F.col(feature_col).alias("gene"),
                          F.col(weight_col).alias("coef"), F.col(weight_col).alias("class_direction_score"))
    order = Window.partitionBy("class").orderBy(F.desc("class_direction_score"), F.asc("gene"))
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("int"))
    return (ranked.where(F.col("rank") <= F.lit(int(top_n)))
            .select("class", "rank", "gene", "coef", "class_direction_score",
                    F.abs("coef").alias("abs_coef")))


def nonzero_features(weights: DataFrame, threshold: float = 1e-8, feature_col: str = "gene",
                     weight_col: str = "weight") -> DataFrame:
    """Features whose largest |weight| over classes is strictly above ``threshold``."""
    agg = weights.groupBy(F.col(feature_col).alias("gene")).agg(F.max(F.abs(weight_col)).alias("max_abs_coef"))
    return (agg.where(F.col("max_abs_coef") > F.lit(float(threshold)))
            .orderBy(F.desc("max_abs_coef"), F.asc("gene")))


def top_importances(weights: DataFrame, top_n: int = 30, feature_col: str = "gene",
                    weight_col: str = "weight") -> DataFrame:
    """Top ``top_n`` features by importance with rank; no rows is an error."""
    if weights.isEmpty():
        raise ValueError("the model has no feature importances")
    order = Window.orderBy(F.desc(weight_col), F.asc(feature_col))
    # A global top-k: Spark keeps only top_n rows per partition before the
    # single ordered step (WindowGroupLimit), so the window stays small.
    ranked = weights.select(F.col(feature_col).alias("gene"), F.col(weight_col).alias("importance"),
                            F.row_number().over(order).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= F.lit(int(top_n))).select("rank", "gene", "importance")


def feature_overlap(*tables: DataFrame, feature_col: str = "gene") -> DataFrame:
    """In how many tables each feature appears, features named once included.

    Tables without the feature column or without rows are skipped; with no
    usable table the result is empty but typed.
    """
    tagged = []
    for i, t in enumerate(tables):
        if t is None or feature_col not in t.columns or t.isEmpty():
            continue
        tagged.append(t.select(F.col(feature_col).alias("gene")).distinct().withColumn("__t", F.lit(i)))
    if not tagged:
        spark = tables[0].sparkSession if tables else None
        if spark is None:
            raise ValueError("no tables given")
        return spark.createDataFrame([], "gene string, n_tables int")
    allrows = tagged[0]
    for t in tagged[1:]:
        allrows = allrows.unionByName(t)
    return (allrows.groupBy("gene").agg(F.count_distinct("__t").cast("int").alias("n_tables"))
            .orderBy(F.desc("n_tables"), F.asc("gene")))


def marker_lists(weights: DataFrame, l2: str = "logreg_l2", l1: str = "logreg_l1",
                 forest: str = "random_forest", top_per_class: int = 15, l1_first: int = 100,
                 forest_top: int = 30, threshold: float = 1e-8) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three marker lists of the study: L2 top per class, L1 non-zero, forest top."""
    a = top_features_per_class(weights.where(F.col("model") == l2), top_per_class)
    nz = nonzero_features(weights.where(F.col("model") == l1), threshold)
    order = Window.orderBy(F.desc("max_abs_coef"), F.asc("gene"))
    b = (nz.withColumn("__r", F.row_number().over(order))
         .where(F.col("__r") <= F.lit(int(l1_first))).drop("__r"))
    c = top_importances(weights.where(F.col("model") == forest), forest_top)
    return a, b, c
