"""The long matrix: header, scan of chosen columns, duplicate merge, load, reshape.

The matrix lives in long form, one row per (feature row, sample column), so
its width is data and never part of a schema.  A larger delivery adds sample
columns, never feature rows, so anything keyed by feature is bounded and may
be broadcast; anything keyed by sample grows with the data and is joined by
shuffle unless a row-count check shows it is small.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from widelab import session as wsession
from widelab.functions import ids
from widelab.operators import cohort as cohort_ops
from widelab.operators import sampling


class MatrixError(ValueError):
    """The matrix lacks something the job needs (a column, a feature, a header)."""


def matrix_header(matrix_columns: DataFrame) -> DataFrame:
    """Header columns as stored, with the number of columns sharing the text."""
    same = matrix_columns.groupBy("sample_col").agg(F.count(F.lit(1)).alias("n_same"))
    out = matrix_columns.select("col_pos", "sample_col").join(same, "sample_col").select(
        "col_pos", "sample_col", "n_same")
    if out.isEmpty():
        raise MatrixError("the matrix header has no sample column")
    return out


# Chosen sets up to this many columns add a min/max filter to the scan.
SCAN_FILTER_COLUMNS = 1_000_000


def matrix_scan(expression: DataFrame, chosen: DataFrame, bound: int | None = None) -> DataFrame:
    """Cells of the chosen columns only, values as double with NaN as NULL.

    ``chosen`` holds ``col_pos``; it is a cohort (bounded by classes x cap),
    so it is broadcast after a size check and the scan is filtered map-side.
    """
    cols = chosen.select("col_pos").distinct()
    cells = expression.select("feature_pos", "gene_id", "col_pos", "value")
    # A small chosen set also becomes a range filter on the scan itself, so
    # Parquet statistics skip row groups holding only other columns (a new
    # delivery's cells sit in their own files).
    n_cols = bound if bound is not None else cols.count()
    if n_cols <= SCAN_FILTER_COLUMNS:
        span = cols.agg(F.min("col_pos").alias("lo"), F.max("col_pos").alias("hi")).first()
        if span["lo"] is not None:
            cells = cells.where(F.col("col_pos").between(int(span["lo"]), int(span["hi"])))
    picked = sampling.join_small(cells, cols, "col_pos", "left_semi", known_rows=bound)
    return picked.select("feature_pos", "gene_id", "col_pos",
                         ids.nullify_nan("value").alias("value"))


def missing_samples(chosen: DataFrame, cells: DataFrame) -> DataFrame:
    """Requested columns with no cell at all: col_pos, sample_col."""
    present = cells.select("col_pos").distinct()
    return chosen.select("col_pos", "sample_col").join(present, "col_pos", "left_anti")


def require_all_present(chosen: DataFrame, cells: DataFrame) -> None:
    absent = missing_samples(chosen, cells)
    rows = absent.limit(5).collect()
    if rows:
        raise MatrixError(f"requested sample columns are absent from the matrix, e.g. {rows}")


def clean_feature_names(expression: DataFrame) -> DataFrame:
    """Distinct (feature_pos, gene_id) with the cleaned feature name.

    The matrix has a fixed set of feature rows, so this table is bounded no
    matter how many sample columns arrive.  Cleaning it once and joining it
    back by broadcast keeps regular expressions off the per-cell path.
    """
    # Persisting the bounded distinct table stops the optimizer from pushing
    # name filters below the distinct, where they would run once per cell.
    rows = expression.select("feature_pos", "gene_id").distinct().persist()
    return rows.withColumn("feature", ids.clean_feature_name("gene_id"))


def usable_feature_names(expression: DataFrame) -> DataFrame:
    """Feature rows whose cleaned name is usable: feature_pos, gene_id, feature."""
    names = clean_feature_names(expression)
    return names.where(ids.usable_feature("feature"))


def feature_ids(names: DataFrame) -> DataFrame:
    """Feature rows with an integer id per cleaned name (bounded table)."""
    order = Window.orderBy("feature")
    distinct_names = names.select("feature").distinct()
    ids_ = distinct_names.select("feature", F.row_number().over(order).cast("int").alias("fid"))
    return names.join(ids_, "feature").select("feature_pos", "gene_id", "feature", "fid")


def _mean_skipping_missing(v) -> F.Column:
    """Mean of non-NULL values; +inf with -inf gives NaN, which becomes NULL."""
    m = F.avg(v)
    return F.when(~F.isnan(m), m)


def merge_duplicate_features(cells: DataFrame, names: DataFrame, with_counts: bool = False) -> DataFrame:
    """One value per (col_pos, cleaned feature name): the mean of the merged rows.

    ``names`` is ``usable_feature_names`` of the matrix, so rows whose cleaned
    name is NULL, empty or '?' are dropped.  Cells are grouped on integer
    (col_pos, feature id) keys and the names joined back afterwards, which
    keeps string hashing out of the per-cell aggregation.  The aggregation
    combines map-side, so a probe repeated on a tenth of all feature rows
    costs no more than any other name after the partial step.
    """
    fids = feature_ids(names).persist()
    tagged = cells.join(F.broadcast(fids.select("feature_pos", "gene_id", "fid")),
                        ["feature_pos", "gene_id"])
    aggs = [_mean_skipping_missing(ids.nullify_nan("value")).alias("value")]
    if with_counts:
        aggs.insert(0, F.count(F.lit(1)).alias("n_rows"))
    merged = tagged.groupBy("col_pos", "fid").agg(*aggs)
    lookup = fids.select("fid", "feature").distinct()
    return merged.join(F.broadcast(lookup), "fid").drop("fid")


# --------------------------------------------------------------------------- dataset cache

def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, whatever store it is in."""
    sc = spark.sparkContext
    at = sc._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(sc._jsc.hadoopConfiguration())


def _file_states(df: DataFrame) -> list[tuple[str, int, int]]:
    states = []
    for name in df.inputFiles():
        # Spark gives file names as URLs.
        at, store = _hadoop_path(df.sparkSession, unquote(name))
        status = store.getFileStatus(at)
        states.append((name, status.getLen(), status.getModificationTime()))
    return states


def dataset_key(sources: dict[str, DataFrame], params: dict) -> str:
    """Digest of the source files (name, size, time of change) and every cohort parameter."""
    files = {name: sorted(map(str, _file_states(df))) for name, df in sources.items()}
    blob = json.dumps({"files": files, "params": params}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:24]


def _complete_copy(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        spark.read.text(f"{path}/_SUCCESS").schema  # fails when the marker is absent
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def cache_folder(spark: SparkSession, cache_dir: str | None) -> str:
    return cache_dir or f"{wsession.store_root(spark).rstrip('/')}/widelab-datasets"


LABELLED_MATRIX_COLUMNS = ["col_pos", "sample_col", "label", "feature", "value"]


def _add_absent_names(path: str, chosen: DataFrame, names: DataFrame) -> None:
    """Append a NULL value for each feature name of which a stored column has no cell."""
    spark = chosen.sparkSession
    stored = spark.read.parquet(path)
    features = [r["feature"] for r in names.select("feature").distinct().collect()]  # bounded by the feature rows
    short = stored.groupBy("col_pos").count().where(F.col("count") < len(features)).select("col_pos").collect()  # cohort columns
    if not short:
        return
    short_rows = chosen.where(F.col("col_pos").isin([r["col_pos"] for r in short]))
    every = short_rows.withColumn("feature", F.explode(F.lit(features)))
    absent = every.join(stored.select("col_pos", "feature"), ["col_pos", "feature"], "left_anti")
    kind = stored.schema["value"].dataType
    (absent.withColumn("value", F.lit(None).cast(kind)).select(*stored.columns)
     .write.mode("append").parquet(path))


def load_labelled_matrix(expression: DataFrame, matrix_columns: DataFrame, clinical: DataFrame,
                         cohorts: DataFrame | None = None, classes=None, top_n_classes: int | None = 20,
                         cap: int | None = 1000, primary_only: bool = True,
                         seed: int = sampling.DEFAULT_SEED, cache_dir: str | None = None,
                         use_cache: bool = True) -> DataFrame:
    """The labelled long matrix of the cohort: col_pos, sample_col, label, feature, value.

    Steps: build the cohort from the header and labels, scan only its
    columns, merge rows sharing a cleaned name, attach labels, write the
    result as a Parquet table under a key of the sources and parameters, and
    fail if a cohort column has no cells.  A complete stored copy with the
    same key is returned without touching ``expression``.  The written table
    also cuts the lineage for everything downstream.
    """
    spark = expression.sparkSession
    classes = cohort_ops.resolve_classes(cohorts, classes)
    params = {"classes": classes, "top_n_classes": top_n_classes, "cap": cap,
              "primary_only": primary_only, "seed": seed}
    key = dataset_key({"expression": expression, "matrix_columns": matrix_columns,
                       "clinical": clinical}, params)
    path = f"{cache_folder(spark, cache_dir).rstrip('/')}/labelled-{key}"
    if use_cache:
        stored = _complete_copy(spark, path)
        if stored is not None:
            return stored.select(*LABELLED_MATRIX_COLUMNS)
    chosen = cohort_ops.build_cohort(matrix_columns, clinical, cohorts, classes=classes,
                                     top_n_classes=top_n_classes, cap=cap,
                                     primary_only=primary_only, seed=seed)
    chosen = chosen.select("col_pos", "sample_col", "label")
    chosen = chosen.persist()
    bound = cohort_ops.cohort_bound(top_n_classes, cap)
    cells = matrix_scan(expression, chosen, bound)
    merged = merge_duplicate_features(cells, usable_feature_names(expression))
    labelled = (sampling.join_small(merged, chosen, "col_pos", known_rows=bound)
                .select(*LABELLED_MATRIX_COLUMNS))
    # The copy gets its final name only when it is whole, so a failed load leaves nothing to be reused.
    draft = f"{path}-{uuid.uuid4().hex[:12]}"
    try:
        labelled.write.parquet(draft)
        require_all_present(chosen, spark.read.parquet(draft))
        _add_absent_names(draft, chosen, usable_feature_names(expression))
    finally:
        chosen.unpersist()
    (source, store), (target, _) = _hadoop_path(spark, draft), _hadoop_path(spark, path)
    named = not store.exists(target) and store.rename(source, target)
    stored = spark.read.parquet(path if named else draft)
    return stored.select(*LABELLED_MATRIX_COLUMNS)


def align_labels(cells: DataFrame, cohort: DataFrame) -> DataFrame:
    """Label of every scanned column; a column without a label is an error."""
    cols = cells.select("col_pos").distinct()
    out = cols.join(cohort.select("col_pos", "label"), "col_pos", "left")
    bad = out.where(F.col("label").isNull()).limit(5).collect()
    if bad:
        raise MatrixError(f"scanned columns without a label, e.g. {bad}")
    return out


# --------------------------------------------------------------------------- reshaping

def feature_positions(labelled: DataFrame) -> DataFrame:
    """Distinct features with a 0-based position in ascending byte order.

    The feature set is bounded by the matrix's feature rows, so this small
    table is ordered in one partition and broadcast to the cells.
    """
    feats = labelled.select("feature").distinct()
    rank = F.row_number().over(Window.orderBy("feature")) - 1
    return feats.select("feature", rank.cast("int").alias("pos"))


def assemble_vectors(cells: DataFrame, positions: DataFrame, value_col: str, n: int,
                     fill: list | None = None, group_cols: Sequence[str] = ("col_pos",),
                     out_col: str = "values") -> DataFrame:
    """One array per sample with the value of feature ``pos`` at index ``pos``.

    Cells are grouped by sample (bounded: one entry per feature) and sorted by
    position, so a complete sample is its sorted values.  A sample missing
    some positions gets ``fill[pos]`` there (NULL when ``fill`` is None); the
    fill vector is one folded literal, not one expression per feature.
    """
    joined = cells.join(F.broadcast(positions), "feature")
    entries = F.array_sort(F.collect_list(F.struct(F.col("pos").cast("int").alias("pos"),
                                                   F.col(value_col).cast("double").alias("v"))))
    grouped = joined.groupBy(*group_cols).agg(entries.alias("__e"))
    if fill is None:
        filler = F.array_repeat(F.lit(None).cast("double"), F.lit(int(n)))
    else:
        filler = F.from_json(F.lit(json.dumps([float(x) for x in fill])), "array<double>")
    lookup = F.map_from_entries(F.col("__e"))
    gaps = F.transform(filler, lambda f, i: F.coalesce(F.element_at(lookup, i), f))
    vec = F.when(F.size("__e") == F.lit(int(n)), F.col("__e.v")).otherwise(gaps)
    return grouped.select(*group_cols, vec.alias(out_col))


def transpose_matrix(labelled: DataFrame) -> DataFrame:
    """One row per sample: col_pos, label, values in ascending feature-name order."""
    positions = feature_positions(labelled)
    n = positions.count()
    vecs = assemble_vectors(labelled, positions, "value", n, group_cols=("col_pos", "label"))
    return vecs.select("col_pos", "label", "values")


def top_variance_over_all(labelled: DataFrame, n: int) -> list[str]:
    """Names of the ``n`` features of largest sample variance over finite values."""
    finite = labelled.withColumn("v", ids.nullify_nonfinite("value"))
    stats = finite.groupBy("feature").agg(F.var_samp("v").alias("var"))
    rows = (stats.where(F.col("var").isNotNull())
            .orderBy(F.desc("var"), F.asc("feature")).limit(int(n)).collect())
    return [r[0] for r in rows]


def project_features(labelled: DataFrame, features: Sequence[str] | None) -> DataFrame:
    """Each sample's values of a fitted feature list, in the list's order.

    An unfitted (None) or empty list, or a listed feature the matrix lacks, is
    an error.  Non-finite values become NULL.
    """
    if not features:
        raise MatrixError("the feature selector is not fitted (empty feature list)")
    spark = labelled.sparkSession
    positions = spark.createDataFrame(list(zip(features, range(len(features)))), "feature string, pos int")
    present = {r[0] for r in labelled.select("feature").distinct()
               .join(F.broadcast(positions), "feature", "left_semi").collect()}
    absent = [f for f in features if f not in present]
    if absent:
        raise MatrixError(f"fitted features absent from the matrix: {absent[:5]}")
    cells = labelled.withColumn("v", ids.nullify_nonfinite("value"))
    return assemble_vectors(cells, positions, "v", len(features)).select("col_pos", "values")
