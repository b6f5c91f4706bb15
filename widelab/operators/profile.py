"""Profiles of the labelled matrix and of the raw matrix.

Reports are small ``(item, value)`` tables.  Each one is a single pass of
map-side-combined aggregates over the cells; per-feature and per-sample
counts come out of one ``groupingSets`` scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widelab.functions import ids

HISTOGRAM_BINS = 80
# Gap share above which a feature counts as badly covered (strictly above).
HIGH_MISSING_FRACTION = 0.2


def _items(spark, pairs: list[tuple[str, object]]) -> DataFrame:
    rows = [(k, None if v is None else float(v)) for k, v in pairs]
    return spark.createDataFrame(rows, "item string, value double")


def matrix_counts(labelled: DataFrame) -> dict:
    """Samples, features, classes, present values and NULL cells in one pass."""
    r = labelled.agg(
        F.count_distinct("col_pos").alias("n_samples"),
        F.count_distinct("feature").alias("n_features"),
        F.count_distinct("label").alias("n_classes"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_present"),
        F.count(ids.nullify_nonfinite("value")).alias("n_finite"),
    ).first()
    return r.asDict()


def dataset_summary(labelled: DataFrame) -> DataFrame:
    """n_samples, n_genes, n_classes, missing_values, missing_fraction.

    Missing means NULL here (an infinity is a value).  Cells are samples x
    features, so a cell with no row at all also counts as missing.
    """
    c = matrix_counts(labelled)
    cells = c["n_samples"] * c["n_features"]
    missing = cells - c["n_present"]
    return _items(labelled.sparkSession, [
        ("n_samples", c["n_samples"]), ("n_genes", c["n_features"]), ("n_classes", c["n_classes"]),
        ("missing_values", missing), ("missing_fraction", missing / cells if cells else None),
    ])


def missing_value_report(labelled: DataFrame) -> DataFrame:
    """Eight-item missingness profile, by feature and by sample (NULL = missing)."""
    spark = labelled.sparkSession
    c = matrix_counts(labelled)
    n_s, n_f = c["n_samples"], c["n_features"]
    cells = n_s * n_f
    per = (labelled.groupingSets([["feature"], ["col_pos"]], "feature", "col_pos")
           .agg(F.count("value").alias("present"), F.grouping_id().alias("gid")))
    # gid 1: grouped by feature (col_pos aggregated away); gid 2: by col_pos.
    by_feature = per.where(F.col("gid") == 1).select(
        (F.lit(n_s) - F.col("present")).alias("missing"))
    by_sample = per.where(F.col("gid") == 2).select(
        (F.lit(n_f) - F.col("present")).alias("missing"))
    f = by_feature.agg(
        F.count_if(F.col("missing") > 0).alias("any"),
        F.count_if(F.col("missing") / F.lit(n_s) > F.lit(HIGH_MISSING_FRACTION)).alias("high"),
        F.max(F.col("missing") / F.lit(n_s)).alias("worst")).first()
    s = by_sample.agg(
        F.count_if(F.col("missing") > 0).alias("any"),
        F.max(F.col("missing") / F.lit(n_f)).alias("worst")).first()
    missing = cells - c["n_present"]
    return _items(spark, [
        ("n_values", cells), ("missing_values", missing),
        ("missing_fraction", missing / cells if cells else None),
        ("genes_with_any_missing", f["any"]), ("genes_with_>20pct_missing", f["high"]),
        ("samples_with_any_missing", s["any"]),
        ("max_gene_missing_fraction", f["worst"]), ("max_sample_missing_fraction", s["worst"]),
    ])


def class_counts(labelled: DataFrame, cohorts: DataFrame | None = None) -> DataFrame:
    """Samples and share (percent, 2 decimals) per class, with display names."""
    samples = labelled.select("col_pos", "label").distinct()
    counts = samples.groupBy("label").agg(F.count(F.lit(1)).alias("n_samples"))
    # The class table has K rows, so one partition for the total is fine.
    total = F.sum("n_samples").over(Window.partitionBy())
    out = counts.select(F.col("label").alias("cancer_type"), "n_samples",
                        F.round(F.lit(100.0) * F.col("n_samples") / total, 2).alias("sample_percent"))
    if cohorts is not None:
        names = cohorts.select(F.col("code").alias("cancer_type"), "full_name")
        out = out.join(F.broadcast(names), "cancer_type", "left").withColumn(
            "full_name", F.coalesce("full_name", "cancer_type"))
    else:
        out = out.withColumn("full_name", F.col("cancer_type"))
    return out.select("cancer_type", "n_samples", "sample_percent", "full_name").orderBy("cancer_type")


def value_histogram(labelled: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of finite values in ``bins`` equal-width bins over [min, max].

    The maximum falls in the last bin; with min = max every value is in bin 0.
    Empty bins are kept.
    """
    spark = labelled.sparkSession
    finite = labelled.select(ids.nullify_nonfinite("value").alias("v")).where(F.col("v").isNotNull())
    lo, hi = finite.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        lo = hi = 0.0
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    else:
        b = F.lit(0)
    counts = finite.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_values"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values")))


def feature_missing_profile(expression: DataFrame) -> DataFrame:
    """Per cleaned feature over the whole raw matrix: cells, NULL/NaN, infinities.

    Cells are counted by raw id first, so names are cleaned once per feature row.
    """
    v = F.col("value")
    raw = expression.groupBy("gene_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(v.isNull() | F.isnan(v)).alias("n_null"),
        F.count_if(F.abs(v) == F.lit(float("inf"))).alias("n_inf"))
    agg = (raw.withColumn("feature", ids.clean_feature_name("gene_id")).where(ids.usable_feature("feature"))
           .groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n_cells", "n_null", "n_inf")]))
    return (agg.withColumn("missing_fraction", (F.col("n_null") + F.col("n_inf")) / F.col("n_cells"))
            .orderBy(F.desc("missing_fraction"), F.asc("feature")))


def approx_feature_medians(expression: DataFrame, relative_error: float = 1e-4) -> DataFrame:
    """Approximate median per cleaned feature over every column of the raw matrix.

    ``percentile_approx`` keeps a mergeable quantile sketch per feature, so a
    probe repeated over a tenth of the rows is summarised map-side.  Its rank
    error is at most ``relative_error * n``.  The distinct raw ids, bounded by
    the feature rows, are cleaned once and broadcast.
    """
    accuracy = int(round(1.0 / relative_error))
    names = (expression.select("gene_id").distinct().persist()
             .withColumn("feature", ids.clean_feature_name("gene_id")).where(ids.usable_feature("feature")))
    named = (expression.select("gene_id", ids.nullify_nonfinite("value").alias("v")).where(F.col("v").isNotNull())
             .join(F.broadcast(names), "gene_id"))
    return named.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("v", 0.5, accuracy).alias("approx_median"))
