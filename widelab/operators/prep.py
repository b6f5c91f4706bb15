"""Leakage-safe preparation of the labelled matrix for modelling.

Every statistic is fitted on training samples only and then applied to all
samples.  The fitted state is one small table, ``feature_stats`` (one row per
feature: missing fraction, median, variance, mean, scale, position), which is
bounded by the number of features and so broadcast to the cells.

Passes over the cells:

1. one map-side-combined aggregate per feature over training cells (count,
   mean, central second moment, min, max of present values);
2. one shuffle by feature that ranks present training values to find the
   exact median (the sort spills, so a feature of any height fits);
3. one pass that standardises every cell and groups by sample into vectors.

Variance after imputation needs no extra pass: filling m gaps with the
median adds a group of m equal values, and the moments of the two groups
combine exactly (Chan, Golub and LeVeque's pairwise update).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widelab import session as wsession
from widelab.functions import ids
from widelab.operators import sampling
from widelab.operators.matrix import assemble_vectors


# --------------------------------------------------------------------------- labels

def encode_labels(labelled: DataFrame, label_col: str = "label") -> DataFrame:
    """Class codes 0..K-1 in ascending label (byte) order."""
    labels = labelled.select(label_col).distinct()
    # K rows: one ordered partition is fine.
    idx = (F.row_number().over(Window.orderBy(label_col)) - 1).cast("int")
    return labels.select(idx.alias("class_idx"), label_col)


def class_list(labelled: DataFrame, label_col: str = "label") -> list[str]:
    return sorted(r[0] for r in labelled.select(label_col).distinct().collect())


def class_weights(train_samples: DataFrame, classes: list[str], label_col: str = "label") -> DataFrame:
    """Balanced weights n / (K n_c) over training rows, with the class code."""
    counts = train_samples.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_train"))
    spark = train_samples.sparkSession
    codes = spark.createDataFrame([(c, i) for i, c in enumerate(classes)], f"{label_col} string, class_idx int")
    total = F.sum("n_train").over(Window.partitionBy())
    k = F.count(F.lit(1)).over(Window.partitionBy())
    return (counts.join(F.broadcast(codes), label_col)
            .select(label_col, "class_idx", "n_train",
                    (total / (k * F.col("n_train"))).alias("weight")))


def sample_table(labelled: DataFrame) -> DataFrame:
    return labelled.select("col_pos", "label").distinct()


# --------------------------------------------------------------------------- statistics

def exact_medians(cells: DataFrame) -> DataFrame:
    """Exact median per feature (even count: mean of the middle two).

    ``cells`` has (feature, v) with v present.  Spark's exact ``median``
    interpolates halfway between the two middle values for an even count,
    which is that mean; the aggregate combines partial value counts map-side,
    so a group holds at most one feature's distinct values.
    """
    return cells.groupBy("feature").agg(F.median("v").alias("median"))


def fit_feature_stats(labelled: DataFrame, train_samples: DataFrame | None, n_train: int,
                      max_missing: float = 0.2, min_variance: float | None = 0.0,
                      top_n: int | None = 2000) -> DataFrame:
    """Fitted preprocessing statistics per feature of the matrix.

    Columns: feature, missing_fraction, median, variance, mean, scale, pos,
    n_present, constant.  ``min_variance=None`` means no variance floor (all
    features passing the missingness rule are candidates).  ``pos`` is the
    0-based rank among the selected top-``top_n`` features by variance
    (ties: name ascending) and NULL for unselected features.
    """
    wsession.checkpoint_root(labelled.sparkSession)
    cells = labelled.select("col_pos", "feature", ids.nullify_nonfinite("value").alias("v"))
    if train_samples is not None:
        flags = train_samples.select("col_pos", F.lit(True).alias("__train"))
        cells = sampling.join_small(cells, flags, "col_pos", "left")
        tv = F.when(F.col("__train"), F.col("v"))
    else:
        tv = F.col("v")
    # One pass over the cells gives every feature (all rows) with the
    # moments of its training values; the result has one row per feature, so
    # it is checkpointed and every later step reads that small table instead
    # of rescanning the matrix.
    moments = cells.groupBy("feature").agg(
        F.count(tv).alias("n_present"),
        F.avg(tv).alias("mean_present"),
        (F.var_pop(tv) * F.count(tv)).alias("m2_present"),
        F.min(tv).alias("min_present"),
        F.max(tv).alias("max_present"),
    ).checkpoint(eager=True)
    n = float(n_train)
    stats = moments.withColumn("missing_fraction", (F.lit(n) - F.col("n_present")) / F.lit(n))
    kept_missing = F.col("missing_fraction") <= F.lit(float(max_missing))

    present = cells.select("feature", tv.alias("v")).where(F.col("v").isNotNull())
    medians = exact_medians(present)
    stats = stats.join(F.broadcast(medians), "feature", "left")

    # Moments after filling the m gaps with the median (pairwise combination).
    m = F.lit(n) - F.col("n_present")
    na = F.col("n_present")
    mean_a = F.coalesce(F.col("mean_present"), F.lit(0.0))
    delta = F.col("median") - mean_a
    m2 = F.coalesce(F.col("m2_present"), F.lit(0.0)) + delta * delta * na * m / F.lit(n)
    mean_all = (na * mean_a + m * F.col("median")) / F.lit(n)
    lo = F.when(m > 0, F.least(F.col("min_present"), F.col("median"))).otherwise(F.col("min_present"))
    hi = F.when(m > 0, F.greatest(F.col("max_present"), F.col("median"))).otherwise(F.col("max_present"))
    usable = kept_missing & F.col("median").isNotNull()
    stats = (stats
             .withColumn("variance", F.when(usable, m2 / F.lit(max(n - 1.0, 1.0))))
             .withColumn("mean_imputed", F.when(usable, mean_all))
             .withColumn("sd_pop", F.when(usable, F.sqrt(F.greatest(m2, F.lit(0.0)) / F.lit(n))))
             .withColumn("constant", F.when(usable, lo == hi)))
    if min_variance is None:
        candidate = usable
    else:
        candidate = usable & (F.col("variance") > F.lit(float(min_variance))) & ~F.col("constant")
    stats = stats.withColumn("candidate", candidate)
    # The feature table is bounded (features never grow with samples): a
    # single ordered window over it is cheap.
    order = Window.orderBy(F.desc("variance"), F.asc("feature"))
    ranked = (stats.where(F.col("candidate"))
              .select("feature", (F.row_number().over(order) - 1).cast("int").alias("pos")))
    if top_n is not None:
        ranked = ranked.where(F.col("pos") < F.lit(int(top_n)))
    stats = stats.join(F.broadcast(ranked), "feature", "left")
    selected = F.col("pos").isNotNull()
    return stats.select(
        "feature", "missing_fraction", "median", "variance",
        F.when(selected, F.col("mean_imputed")).alias("mean"),
        F.when(selected, F.when(F.col("sd_pop") == 0, F.lit(1.0)).otherwise(F.col("sd_pop"))).alias("scale"),
        "pos", "n_present", "constant", "candidate")


FEATURE_STATS_COLUMNS = ["feature", "missing_fraction", "median", "variance", "mean", "scale", "pos"]


def standardized_cells(labelled: DataFrame, stats: DataFrame) -> DataFrame:
    """(col_pos, label, feature, pos, z) for selected features, gaps filled."""
    sel = stats.where(F.col("pos").isNotNull()).select("feature", "pos", "median", "mean", "scale")
    v = F.coalesce(ids.nullify_nonfinite("value"), F.col("median"))
    return (labelled.join(F.broadcast(sel), "feature")
            .select("col_pos", "label", "feature", "pos",
                    ((v - F.col("mean")) / F.col("scale")).alias("z")))


def imputed_cells(labelled: DataFrame, stats: DataFrame, kept_col: str = "candidate") -> DataFrame:
    """(col_pos, label, feature, value) for kept features, gaps filled by the median."""
    keep = stats.where(F.col(kept_col)).select("feature", "median")
    v = F.coalesce(ids.nullify_nonfinite("value"), F.col("median"))
    return labelled.join(F.broadcast(keep), "feature").select("col_pos", "label", "feature", v.alias("value"))


def selected_layout(stats: DataFrame) -> tuple[DataFrame, list[str], list[float]]:
    """Positions, names in position order and fill values of the selection."""
    rows = (stats.where(F.col("pos").isNotNull())
            .select("feature", "pos", "median", "mean", "scale").orderBy("pos").collect())
    names = [r["feature"] for r in rows]
    fills = [(r["median"] - r["mean"]) / r["scale"] for r in rows]
    spark = stats.sparkSession
    positions = spark.createDataFrame([(r["feature"], r["pos"]) for r in rows], "feature string, pos int")
    return positions, names, fills


def vectorize(labelled: DataFrame, stats: DataFrame, group_cols=("col_pos", "label"),
              out_col: str = "features") -> DataFrame:
    """One standardised vector per sample, features in position order.

    A feature with no cell for a sample gets its filled value, so every
    vector has the selection's length and no NULL.
    """
    positions, names, fills = selected_layout(stats)
    z = standardized_cells(labelled, stats).drop("pos")
    return assemble_vectors(z, positions, "z", len(names), fill=fills,
                            group_cols=group_cols, out_col=out_col)


# --------------------------------------------------------------------------- full chains

@dataclass
class Prepared:
    """Prepared rows plus everything fitted to make them."""

    rows: DataFrame                       # col_pos, label, class_idx, split, features
    stats: DataFrame                      # per-feature fitted statistics
    classes: list[str]
    feature_names: list[str]
    n_train: int
    n_test: int
    report: dict = field(default_factory=dict)


def split_samples(labelled: DataFrame, test_size: float = 0.2, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    return sampling.stratified_split(sample_table(labelled), key="col_pos", label_col="label",
                                     test_size=test_size, seed=seed, purpose="split")


def prepare_model_data(labelled: DataFrame, test_size: float = 0.2, max_missing: float = 0.2,
                       min_variance: float = 0.0, top_n: int | None = 2000,
                       seed: int = sampling.DEFAULT_SEED, out_dir: str | None = None,
                       split: DataFrame | None = None) -> Prepared:
    """Encode labels, split by class, fit filters/imputation/selection/scaling on train.

    ``split`` (col_pos, label, split) replaces the random split; columns that it
    lacks are left out.  Classes are those of the training rows, in ascending
    order; test rows of other classes have no class_idx.

    The split, the prepared rows and the statistics are written as Parquet
    tables under ``out_dir`` (a fresh folder under the session's checkpoint
    folder by default) and read back, so each is computed once.
    """
    spark = labelled.sparkSession
    out_dir = out_dir or wsession.scratch_path(spark, "prepared")
    if split is None:
        split = split_samples(labelled, test_size, seed)
    split.select("col_pos", "label", "split").write.mode("overwrite").parquet(f"{out_dir}/split")
    split = spark.read.parquet(f"{out_dir}/split")
    counts = {(r["split"], r["label"]): r["count"] for r in split.groupBy("split", "label").count().collect()}
    n_train, n_test = (sum(n for (side, _), n in counts.items() if side == name) for name in ("train", "test"))
    if not n_train or not n_test:
        raise sampling.SplitError(f"a side of the split is empty ({n_train} train, {n_test} test)")
    classes = sorted(label for side, label in counts if side == "train")
    train = split.where(F.col("split") == "train")
    stats = fit_feature_stats(labelled, train, n_train, max_missing, min_variance, top_n)
    stats.write.mode("overwrite").parquet(f"{out_dir}/feature_stats")
    stats = spark.read.parquet(f"{out_dir}/feature_stats")
    codes = spark.createDataFrame([(c, i) for i, c in enumerate(classes)], "label string, class_idx int")
    vecs = vectorize(labelled, stats, group_cols=("col_pos",))
    rows = (vecs.join(split, "col_pos")
            .join(F.broadcast(codes), "label", "left")
            .select("col_pos", "label", "class_idx", "split", "features"))
    rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    _, names, _ = selected_layout(stats)
    return Prepared(rows=rows, stats=stats, classes=classes, feature_names=names,
                    n_train=n_train, n_test=n_test)


def clean_matrix(labelled: DataFrame, max_missing: float = 0.2, min_variance: float = 0.0) -> DataFrame:
    """Whole matrix, no split: drop gappy and constant features, fill medians."""
    n = sample_table(labelled).count()
    stats = fit_feature_stats(labelled, None, n, max_missing, min_variance, top_n=None)
    return imputed_cells(labelled, stats)


def eda_stats(labelled: DataFrame, top_n: int = 3000, max_missing: float = 0.2) -> tuple[DataFrame, int]:
    n = sample_table(labelled).count()
    return fit_feature_stats(labelled, None, n, max_missing, None, top_n=top_n), n


def eda_matrix(labelled: DataFrame, top_n: int = 3000, max_missing: float = 0.2) -> tuple[DataFrame, dict]:
    """Whole matrix for exploration: gaps filled, top variable features, scaled.

    Returns the long z table and the four-item preparation report.
    """
    stats, _ = eda_stats(labelled, top_n, max_missing)
    stats = stats.cache()
    z = standardized_cells(labelled, stats).select("col_pos", "label", "feature", "z")
    r = stats.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(F.col("missing_fraction") <= F.lit(float(max_missing))).alias("after_missing"),
        F.count("pos").alias("selected")).first()
    report = {"eda_input_genes": r["input"], "eda_genes_after_missing_filter": r["after_missing"],
              "eda_selected_top_variable_genes": r["selected"], "eda_remaining_missing_values": 0}
    return z, report


def eda_vectors(labelled: DataFrame, top_n: int = 3000, max_missing: float = 0.2,
                order: str = "name") -> tuple[DataFrame, list[str]]:
    """EDA rows as vectors (col_pos, label, features); ``order`` 'name' or 'variance'."""
    stats, _ = eda_stats(labelled, top_n, max_missing)
    stats = stats.cache()
    if order == "name":
        sel = stats.where(F.col("pos").isNotNull())
        by_name = (F.row_number().over(Window.orderBy("feature")) - 1).cast("int")
        renum = sel.select("feature", by_name.alias("name_pos"))
        stats = stats.join(F.broadcast(renum), "feature", "left").withColumn("pos", F.col("name_pos")).drop("name_pos")
    positions, names, fills = selected_layout(stats)
    z = standardized_cells(labelled, stats).drop("pos")
    vecs = assemble_vectors(z, positions, "z", len(names), fill=fills,
                            group_cols=("col_pos", "label"), out_col="features")
    return vecs, names


def cleaning_report(labelled: DataFrame, prepared: Prepared, top_n: int | None = 2000) -> list[tuple[str, float]]:
    """Seven items describing the preparation (missing = NULL or infinite)."""
    r = labelled.agg(F.count_distinct("col_pos").alias("s"), F.count_distinct("feature").alias("f"),
                     F.count(ids.nullify_nonfinite("value")).alias("finite")).first()
    cells = r["s"] * r["f"]
    missing = cells - r["finite"]
    after = prepared.stats.where(F.col("candidate")).count()
    selected = len(prepared.feature_names)
    gaps = (prepared.rows.select("split", F.explode("features").alias("x"))
            .groupBy("split").agg(F.count_if(F.col("x").isNull() | F.isnan("x")).alias("g")).collect())
    g = {row["split"]: row["g"] for row in gaps}
    return [
        ("original_genes", r["f"]), ("original_missing_values", missing),
        ("original_missing_fraction", missing / cells if cells else None),
        ("genes_after_missing_variance_filter", after), ("selected_top_variable_genes", selected),
        ("train_remaining_missing_values", g.get("train", 0)),
        ("test_remaining_missing_values", g.get("test", 0)),
    ]
