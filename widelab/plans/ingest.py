"""Jobs over the raw tables: ids, header, cohort, scan, load, cache, sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelab.functions import ids
from widelab.operators import cohort as cohort_ops
from widelab.operators import matrix
from widelab.plans import common
from widelab.sources import sinks, tables


# --------------------------------------------------------------------------- column functions

def subject_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject id of every header column (first 12 characters of the normalised text)."""
    mc = tables.matrix_columns(spark, data_dir)
    return mc.select("col_pos", ids.subject_key("sample_col").alias("subject_id"))


def sample_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample id of every header column (first 15 characters)."""
    mc = tables.matrix_columns(spark, data_dir)
    return mc.select("col_pos", ids.sample_key("sample_col").alias("sample_key"))


def sample_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-character sample type code of every header column."""
    mc = tables.matrix_columns(spark, data_dir)
    return mc.select("col_pos", ids.sample_type("sample_col").alias("sample_type"))


def clean_feature_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned name of every distinct raw feature id of the matrix."""
    ex = tables.expression(spark, data_dir)
    return matrix.clean_feature_names(ex).select("feature_pos", "gene_id", "feature")


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort code of every clinical record."""
    cl = tables.clinical(spark, data_dir)
    return cl.select("row_pos", ids.normalize_label("type").alias("label"))


def nullify_nonfinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell with NaN and infinities as NULL."""
    ex = tables.expression(spark, data_dir)
    return ex.select("feature_pos", "col_pos", ids.nullify_nonfinite("value").alias("value"))


# --------------------------------------------------------------------------- filters and joins

def _labelled_header(spark: SparkSession, data_dir: str) -> DataFrame:
    header = cohort_ops.parse_header(tables.matrix_columns(spark, data_dir))
    labels = cohort_ops.subject_labels(tables.clinical(spark, data_dir))
    return header, labels


def filter_classes(spark: SparkSession, data_dir: str, classes="20") -> DataFrame:
    """Labelled header columns whose class is in a preset or list."""
    header, labels = _labelled_header(spark, data_dir)
    joined = cohort_ops.label_samples(header, labels, check_empty=False)
    keep = cohort_ops.resolve_classes(tables.cohorts(spark, data_dir), classes)
    return cohort_ops.filter_classes(joined, keep).select("col_pos", "subject_id", "label")


def filter_sample_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-tumour header columns."""
    header = cohort_ops.parse_header(tables.matrix_columns(spark, data_dir))
    return cohort_ops.filter_sample_type(header).select("col_pos", "sample_col")


def filter_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with a usable cleaned name."""
    ex = tables.expression(spark, data_dir)
    return matrix.usable_feature_names(ex).select("feature_pos", "feature").distinct()


def label_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled record per subject, first in file order."""
    cl = tables.clinical(spark, data_dir)
    keep = ["gender", "age_at_diagnosis", "vital_status", "os_days", "os_event"]
    return cohort_ops.subject_labels(cl, keep=keep).select(
        "row_pos", "subject_id", "label", *keep)


def label_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header columns joined to subject labels; an empty join is an error."""
    header, labels = _labelled_header(spark, data_dir)
    return cohort_ops.label_samples(header, labels).select("col_pos", "sample_col", "subject_id", "label")


def first_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """First primary-tumour column of each subject, in header order."""
    header = cohort_ops.parse_header(tables.matrix_columns(spark, data_dir))
    firsts = cohort_ops.first_per_subject(cohort_ops.filter_sample_type(header))
    return firsts.select("subject_id", "col_pos", "sample_col")


def _uncapped_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.cohort(spark, data_dir, top_n_classes=None, cap=None)


def top_classes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The N largest classes of labelled primary samples (one per subject)."""
    return cohort_ops.top_classes(_uncapped_samples(spark, data_dir), n).select("label", "n_samples", "rank")


def cap_per_class(spark: SparkSession, data_dir: str, cap: int = 25) -> DataFrame:
    """At most ``cap`` random cohort samples per class (25 makes the cap bite at small scale)."""
    samples = common.cohort(spark, data_dir, cap=None)
    from widelab.operators import sampling

    return sampling.cap_per_class(samples, cap).select("col_pos", "label")


def class_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of the label table with display names and subject counts."""
    labels = cohort_ops.subject_labels(tables.clinical(spark, data_dir))
    return cohort_ops.class_display_names(labels, tables.cohorts(spark, data_dir)).orderBy("class")


def build_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's cohort with default parameters."""
    return common.cohort(spark, data_dir)


# --------------------------------------------------------------------------- matrix

def matrix_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.matrix_header(tables.matrix_columns(spark, data_dir))


def matrix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the cohort's columns only, NaN as NULL; an absent column fails."""
    chosen = common.cohort(spark, data_dir).persist()
    cells = matrix.matrix_scan(tables.expression(spark, data_dir), chosen,
                               cohort_ops.cohort_bound(20, 1000))
    matrix.require_all_present(chosen, cells)
    return cells


def missing_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort columns with no cell in the matrix (empty when the load can go on)."""
    chosen = common.cohort(spark, data_dir)
    ex = tables.expression(spark, data_dir)
    return matrix.missing_samples(chosen, ex)


def align_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort label of every scanned column; an unlabelled column fails."""
    chosen = common.cohort(spark, data_dir).persist()
    cells = matrix.matrix_scan(tables.expression(spark, data_dir), chosen,
                               cohort_ops.cohort_bound(20, 1000))
    return matrix.align_labels(cells, chosen)


def merge_duplicate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample, the mean of the matrix rows sharing a cleaned name, with the row count."""
    chosen = common.cohort(spark, data_dir).persist()
    ex = tables.expression(spark, data_dir)
    cells = matrix.matrix_scan(ex, chosen, cohort_ops.cohort_bound(20, 1000))
    merged = matrix.merge_duplicate_features(cells, matrix.usable_feature_names(ex), with_counts=True)
    return merged.select("col_pos", "feature", "n_rows", "value")


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort's labelled long matrix (written once, then reused)."""
    return common.labelled_matrix(spark, data_dir)


def dataset_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled matrix through the parameter-keyed store."""
    return common.labelled_matrix(spark, data_dir, use_cache=True).select("col_pos", "label", "feature", "value")


def transpose_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sample with values in ascending feature-name order."""
    return matrix.transpose_matrix(common.labelled_matrix(spark, data_dir))


PROJECTED_FEATURES = 48


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's values of the 48 most variable features, in that order."""
    labelled = common.labelled_matrix(spark, data_dir)
    feats = matrix.top_variance_over_all(labelled, PROJECTED_FEATURES)
    return matrix.project_features(labelled, feats)


# --------------------------------------------------------------------------- sinks

def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model leaderboard as CSV (overwriting) and read it back."""
    from widelab.operators import evaluation

    board = evaluation.model_leaderboard(common.predictions(spark, data_dir),
                                         common.declared_classes(spark, data_dir))
    return sinks.write_csv(board, common.out_dir(spark, "leaderboard-csv"))


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset summary as UTF-8 JSON lines (overwriting) and read it back."""
    from widelab.operators import profile

    summary = profile.dataset_summary(common.labelled_matrix(spark, data_dir))
    return sinks.write_json(summary, common.out_dir(spark, "summary-json"))
