"""Exact ranking measures over very long score tables.

One group (a model and a class) may hold most of the rows, so no group is
ranked in one task.  Rows collapse to distinct scores with counts; these are cut
into ranges at quantiles that Spark samples from the data, whatever the scale of
the scores.  Each range is ranked by itself and starts from the totals of the
ranges above it.  Equal scores share a range, so the cuts never change a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelab import session as wsession


def counts_by_score(scores: DataFrame, keys: Sequence[str], score: str, positive: Column) -> DataFrame:
    """Per group and distinct score: ``pos`` and ``neg`` rows, and ``pos_above`` and ``neg_above`` with a higher score.

    A missing score (NULL or NaN) keeps its group's row, as a NULL score with counts 0.
    """
    spark = scores.sparkSession
    value = F.nanvl(F.col(score).cast("double"), F.lit(None).cast("double"))
    counted = (scores.select(*keys, value.alias("score"), F.coalesce(positive, F.lit(False)).alias("hit"))
               .groupBy(*keys, "score").agg(F.count_if(F.col("score").isNotNull() & F.col("hit")).alias("pos"),
                                            F.count_if(F.col("score").isNotNull() & ~F.col("hit")).alias("neg")))
    path = wsession.scratch_path(spark, "score-ranges")
    # Written once: the ranges are the partitions of this one shuffle.
    (counted.repartitionByRange(*keys, F.desc("score")).withColumn("range", F.spark_partition_id()).write.parquet(path))
    ranged = spark.read.parquet(path)
    groups = [F.col(k) for k in keys]
    totals = ranged.groupBy(*keys, "range").agg(F.sum("pos").alias("range_pos"), F.sum("neg").alias("range_neg"))
    # One row per group and range, so its windows are small.
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, "range", *[F.coalesce(F.sum(f"range_{c}").over(earlier), F.lit(0)).alias(f"start_{c}")
                                             for c in ("pos", "neg")])
    higher = Window.partitionBy(*groups, "range").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = lambda c: (F.col(f"start_{c}") + F.coalesce(F.sum(c).over(higher), F.lit(0))).alias(f"{c}_above")
    return ranged.join(starts, [*keys, "range"]).select(*keys, "score", "pos", "neg", above("pos"), above("neg"))


def exact_auc(scores: DataFrame, keys: Sequence[str], score: str, positive: Column) -> DataFrame:
    """``n_positive``, ``n_negative`` and ``auc`` per group; ties count half, and without both kinds of rows it is NULL."""
    wins = F.col("neg").cast("double") * (F.col("pos_above") + F.col("pos") / 2)
    sums = counts_by_score(scores, keys, score, positive).groupBy(*keys).agg(
        F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"), F.sum(wins).alias("wins"))
    pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return sums.select(*keys, "n_positive", "n_negative", F.when(pairs > 0, F.col("wins") / pairs).alias("auc"))


def best_thresholds(scores: DataFrame, keys: Sequence[str], score: str, positive: Column) -> DataFrame:
    """The score from which on selecting rows gives the best F1, per group with scores.

    Of equal F1 values the higher threshold wins.  A group without positive rows has no threshold.
    """
    rows = counts_by_score(scores, keys, score, positive).where(F.col("score").isNotNull())
    correct = F.col("pos_above") + F.col("pos")
    selected = correct + F.col("neg_above") + F.col("neg")
    size = rows.groupBy(*keys).agg(F.sum("pos").alias("n_positive"))  # one row per group
    # 18 decimal places tell all fractions of counts below a billion apart; doubles would not.
    exact = (2 * correct).cast("decimal(20,0)") / (F.col("n_positive") + selected).cast("decimal(17,0)")
    best = (rows.join(F.broadcast(size), list(keys)).groupBy(*keys)
            .agg(F.first("n_positive").alias("n_positive"),
                 F.max(F.struct(exact.alias("f1"), "score", selected.alias("n_selected"), correct.alias("n_correct"))).alias("best")))
    some = F.col("n_positive") > 0
    pick = lambda c: F.when(some, F.col(f"best.{c}"))
    return (best.select(*keys, "n_positive", pick("score").alias("threshold"), pick("n_selected").alias("n_selected"),
                        pick("n_correct").alias("n_correct"))
            .withColumn("precision", F.col("n_correct") / F.col("n_selected"))
            .withColumn("recall", F.col("n_correct") / F.when(some, F.col("n_positive")))
            .withColumn("f1", 2 * F.col("n_correct") / (F.col("n_positive") + F.col("n_selected"))))
