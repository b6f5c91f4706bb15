"""Features that go with survival, and features that change between normal and tumour tissue.

Both tests run for every class and feature at once.  Samples are first added up
to what a test needs: days of follow-up, of which there are few thousand however
many patients there are, or the moments of the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widelab.functions import ids, pvalues


def survival_tests(cells: DataFrame, rate: float = 0.05) -> DataFrame:
    """Log-rank test of values above the median against the others, per (label, feature).

    ``cells`` has label, feature, value, days and event (1 for a death); rows
    lacking days, event or a finite value are left out.  Columns: label, feature,
    n_high, n_low, deaths_high, expected_high, chi2 (NULL if chance leaves no
    room for a difference) and significant, at false discovery rate ``rate``
    among the features of a label.
    """
    group = ["label", "feature"]
    known = (cells.select(*group, ids.nullify_nonfinite("value").alias("value"), "days", "event")
             .dropna(subset=["value", "days", "event"]))
    # One sort by value serves the median; its windows spill, and all that follows keeps the partitioning.
    whole = Window.partitionBy(*group)
    n, place = F.count(F.lit(1)).over(whole), F.row_number().over(whole.orderBy("value"))
    placed = known.withColumn("place", place).withColumn("n", n)
    middle = F.col("place").between(F.floor((F.col("n") + 1) / 2), F.floor((F.col("n") + 2) / 2))
    placed = placed.withColumn("median", F.avg(F.when(middle, F.col("value"))).over(whole))
    high, dead = F.col("value") > F.col("median"), F.col("event") == 1
    days = placed.groupBy(*group, "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(high).alias("n_high"),
        F.count_if(dead).alias("deaths"), F.count_if(dead & high).alias("deaths_high"))
    still = whole.orderBy(F.desc("days"))
    days = days.withColumn("at_risk", F.sum("n").over(still)).withColumn("high_at_risk", F.sum("n_high").over(still))
    share = F.col("high_at_risk") / F.col("at_risk")
    spread = F.when(F.col("at_risk") > 1, F.col("deaths") * share * (1 - share)
                    * (F.col("at_risk") - F.col("deaths")) / (F.col("at_risk") - 1)).otherwise(0.0)
    sums = days.groupBy(*group).agg(
        F.sum("n_high").alias("n_high"), F.sum(F.col("n") - F.col("n_high")).alias("n_low"),
        F.sum("deaths_high").alias("deaths_high"), F.sum(F.col("deaths") * share).alias("expected_high"),
        F.sum(spread).alias("variance"))
    gap = F.col("deaths_high") - F.col("expected_high")
    chi2 = F.when(F.col("variance") > 0, F.when(F.abs(gap) < 1e-9, 0.0).otherwise(gap * gap / F.col("variance")))
    tests = sums.withColumn("chi2", chi2).withColumn("p", pvalues.chi_square_p(F.col("chi2")))
    return pvalues.mark_discoveries(tests, "label", "p", rate).drop("variance", "p")


def tissue_pairs(samples: DataFrame, tumour: str = ids.PRIMARY_TUMOUR, normal: str = "11") -> DataFrame:
    """(subject_id, label, tumour, normal): the first column of either tissue, of subjects that have both."""
    first = lambda code: F.min(F.when(F.col("sample_type") == code, F.col("col_pos")))
    return (samples.groupBy("subject_id", "label").agg(first(tumour).alias("tumour"), first(normal).alias("normal"))
            .dropna(subset=["tumour", "normal"]))


def pair_columns(pairs: DataFrame) -> DataFrame:
    """One row per column of a pair: col_pos, subject_id, label and side (1 tumour, -1 normal)."""
    sides = F.array(F.struct(F.col("tumour").alias("col_pos"), F.lit(1).alias("side")),
                    F.struct(F.col("normal").alias("col_pos"), F.lit(-1).alias("side")))
    return pairs.select("subject_id", "label", F.inline(sides))


def paired_changes(cells: DataFrame, rate: float = 0.05) -> DataFrame:
    """Paired t-test of log2(value + 1) between two tissues, per (label, feature).

    ``cells`` has subject_id, label, side (1 or -1), feature and value, at most
    one per subject, side and feature.  A pair counts where both values are
    finite and above -1.  Columns: label, feature, n_pairs, mean_change, t (NULL
    for one pair or equal changes) and significant, at false discovery rate
    ``rate`` among the features of a label.
    """
    value = ids.nullify_nonfinite("value")
    usable = cells.withColumn("value", value).where(F.col("value") > -1)
    changes = (usable.groupBy("label", "feature", "subject_id")
               .agg(F.sum(F.col("side") * F.log2(F.col("value") + 1)).alias("change"), F.count(F.lit(1)).alias("n_sides"))
               .where(F.col("n_sides") == 2))
    sums = changes.groupBy("label", "feature").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("change").alias("mean_change"), F.stddev_samp("change").alias("sd"),
        (F.min("change") < F.max("change")).alias("differs"))
    t = F.when(F.col("differs"), F.col("mean_change") / (F.col("sd") / F.sqrt("n_pairs")))
    tests = sums.withColumn("t", t).withColumn("p", pvalues.student_p(F.col("t"), F.col("n_pairs") - 1))
    return pvalues.mark_discoveries(tests, "label", "p", rate).select(
        "label", "feature", "n_pairs", "mean_change", "t", "significant")
