"""What single features tell about classes and batches, from one pass over their values.

A feature's values are ranked once, and the ranks serve every class: rank sums
give each class's AUC against the rest, and positions give both medians, also of
"all others", which would otherwise take a sort per class.  Variance is split
by class and batch from group moments, which executors combine before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelab import session as wsession
from widelab.functions import ids

#: Values that one task ranks, about; it holds at least one feature.
RANKED_AT_ONCE = 1_000_000


def _finite(labelled: DataFrame) -> DataFrame:
    return labelled.withColumn("value", ids.nullify_nonfinite("value")).where(F.col("value").isNotNull())


def _by_feature(cells: DataFrame, n: int) -> DataFrame:
    """About ``n`` cells with each feature in one partition; more cells give more partitions, not larger ones."""
    least = cells.sparkSession.sparkContext.defaultParallelism
    return cells.repartition(max(least, math.ceil(n / RANKED_AT_ONCE)), "feature")


def _middle(n: Column) -> Column:
    """Places (from 1) of the middle value or values among ``n`` sorted ones; none for no values."""
    both = F.array(F.floor((n + 1) / 2), F.floor((n + 2) / 2))
    return F.when(n > 0, F.array_distinct(both)).otherwise(F.array().cast("array<long>"))


def class_separation(labelled: DataFrame, pairs: DataFrame) -> DataFrame:
    """How well each feature tells its class from all others, for ``pairs(label, feature)``.

    Columns: label, feature, n_class, n_rest, median_class, median_rest, auc (a
    value of the class exceeds another, ties counting half).  Missing values are
    left out; an empty side has no median and gives no AUC.  ``pairs`` is
    bounded by classes times features, which do not grow with the samples.
    """
    spark = labelled.sparkSession
    pairs = pairs.select("label", "feature").distinct()
    cells = _finite(labelled).join(F.broadcast(pairs.select("feature").distinct()), "feature", "left_semi")
    cells = _by_feature(cells, labelled.count())
    by_value = Window.partitionBy("feature").orderBy("value")
    ranked = cells.select("feature", "label", "value", F.row_number().over(by_value).alias("place"),
                          # rank() is the first place of equal values, the running count their last.
                          ((F.rank().over(by_value) + F.count(F.lit(1)).over(by_value)) / 2).alias("mean_place"))
    within = Window.partitionBy("feature", "label").orderBy("place")
    ranked = ranked.withColumn("place_in_class", F.row_number().over(within))
    path = wsession.scratch_path(spark, "ranked-values")
    ranked.write.parquet(path)
    ranked = spark.read.parquet(path)

    groups = ranked.groupBy("feature", "label").agg(F.count(F.lit(1)).alias("n_class"), F.sum("mean_place").alias("places"))
    sizes = groups.groupBy("feature").agg(F.sum("n_class").alias("n_all"))
    known = (pairs.join(sizes, "feature", "left").join(groups, ["feature", "label"], "left")
             .select("label", "feature", F.coalesce("n_class", F.lit(0)).alias("n_class"),
                     (F.coalesce("n_all", F.lit(0)) - F.coalesce("n_class", F.lit(0))).alias("n_rest"), "places"))
    known = known.withColumn("wanted", _middle(F.col("n_rest")))
    # The k-th other value lies behind as many values of the class as have fewer than k others before them.
    others_before = F.col("place") - F.col("place_in_class")
    passed = lambda i: F.count_if(others_before < F.get("wanted", F.lit(i))).alias(f"passed_{i}")
    skipped = (ranked.join(F.broadcast(known.select("label", "feature", "wanted")), ["feature", "label"])
               .groupBy("feature", "label").agg(passed(0), passed(1)))
    placed = known.join(skipped, ["feature", "label"], "left").withColumn(
        "rest_places", F.transform("wanted", lambda k, i: k + F.coalesce(F.when(i == 0, F.col("passed_0")).otherwise(F.col("passed_1")), F.lit(0))))
    targets = placed.select("label", "feature", F.explode("rest_places").alias("place"))
    median_rest = (ranked.select("feature", "place", "value").join(F.broadcast(targets), ["feature", "place"])
                   .groupBy("feature", "label").agg(F.avg("value").alias("median_rest")))
    own = known.select("label", "feature", F.explode(_middle(F.col("n_class"))).alias("place_in_class"))
    median_class = (ranked.join(F.broadcast(own), ["feature", "label", "place_in_class"])
                    .groupBy("feature", "label").agg(F.avg("value").alias("median_class")))
    n, rest = F.col("n_class").cast("double"), F.col("n_rest").cast("double")
    auc = F.when((n > 0) & (rest > 0), (F.col("places") - n * (n + 1) / 2) / (n * rest))
    return (known.join(median_class, ["feature", "label"], "left").join(median_rest, ["feature", "label"], "left")
            .select("label", "feature", "n_class", "n_rest", "median_class", "median_rest", auc.alias("auc")))


def variance_shares(labelled: DataFrame, batches: DataFrame) -> DataFrame:
    """Share of each feature's variance between classes, and of the rest between batches.

    ``batches`` gives each ``col_pos`` its ``batch``.  Columns: feature,
    n_values, class_share (NULL if all values are equal or none is left) and
    batch_share, of what remains once each value has lost its class mean (NULL
    if values differ in no class).
    """
    value = ids.nullify_nonfinite("value")
    cells = labelled.join(batches.select("col_pos", "batch"), "col_pos").select("feature", "label", "batch", value.alias("v"))
    # One row per feature, class and batch; everything below is small.
    groups = cells.groupBy("feature", "label", "batch").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), (F.var_pop("v") * F.count("v")).alias("inner"),
        F.min("v").alias("low"), F.max("v").alias("high"))
    mean_of = lambda window: F.sum(F.col("n") * F.col("mean")).over(window) / F.sum("n").over(window)
    feature, label = Window.partitionBy("feature"), Window.partitionBy("feature", "label")
    groups = groups.select("*", mean_of(feature).alias("feature_mean"), mean_of(label).alias("class_mean"),
                           (F.min("low").over(label) < F.max("high").over(label)).alias("varies"))
    square = lambda a, b: F.col("n") * (F.col(a) - F.col(b)) ** 2
    # A batch's remainders are its groups' distances from their class means.
    by_batch = groups.groupBy("feature", "batch").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("mean") - F.col("class_mean"))).alias("remainder"),
        F.sum(F.col("inner") + square("mean", "class_mean")).alias("within"), F.sum(square("class_mean", "feature_mean")).alias("between"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.bool_or("varies").alias("varies"))
    sums = by_batch.groupBy("feature").agg(
        F.sum("n").alias("n_values"), F.sum("within").alias("within"), F.sum("between").alias("between"),
        F.sum(F.when(F.col("n") > 0, F.col("remainder") ** 2 / F.col("n"))).alias("batches"),
        (F.min("low") < F.max("high")).alias("differs"), F.bool_or("varies").alias("varies"))
    share = lambda part, whole: F.least(part / whole, F.lit(1.0))
    return sums.select("feature", "n_values",
                       F.when(F.col("differs"), share(F.col("between"), F.col("between") + F.col("within"))).alias("class_share"),
                       F.when(F.col("varies"), share(F.col("batches"), F.col("within"))).alias("batch_share"))
