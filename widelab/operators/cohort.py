"""Cohort construction: labels, header parsing, joins, class presets, caps.

The cohort is the set of matrix columns (samples) the study uses: labelled,
primary-tumour, one per subject, from the largest classes, capped per class.
Every step is a DataFrame transformation; "first per group" is a
``min_by`` aggregate, which combines map-side and so stays cheap even when
one subject or class is very large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widelab.functions import ids
from widelab.operators import sampling

# Column names accepted for the subject id and the class label of a label
# file, in order of preference.
SUBJECT_COLUMNS = ["bcr_patient_barcode", "patient", "submitter_id", "case_submitter_id"]
LABEL_COLUMNS = ["type", "cancer_type", "project_id", "cohort", "study"]
# Number of non-null values probed when guessing the subject column by prefix.
SUBJECT_PROBE_ROWS = 20


class CohortError(ValueError):
    """The inputs give no usable cohort (empty join, unknown preset, ...)."""


class EmptyCohortError(CohortError):
    """No sample fits the cohort's definition."""


def trim_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.strip() for c in df.columns])


def find_subject_column(df: DataFrame, id_prefix: str | None = None) -> str:
    for c in SUBJECT_COLUMNS:
        if c in df.columns:
            return c
    if id_prefix:
        string_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        for c in string_cols:
            probe = df.where(F.col(c).isNotNull()).select(c).limit(SUBJECT_PROBE_ROWS).collect()
            if any(str(r[0]).upper().startswith(id_prefix.upper()) for r in probe):
                return c
    raise CohortError(f"no subject column among {df.columns}")


def find_label_column(df: DataFrame) -> str:
    for c in LABEL_COLUMNS:
        if c in df.columns:
            return c
    raise CohortError(f"no label column among {df.columns}")


def subject_labels(clinical: DataFrame, order_col: str = "row_pos",
                   id_prefix: str | None = None, keep: Sequence[str] | None = ()) -> DataFrame:
    """One row per subject: the first record (by ``order_col``) with a label.

    ``subject_id`` is the normalised barcode's first 12 characters and
    ``label`` the upper-cased cohort text without the study prefix.  Columns
    named in ``keep`` (``None``: all others) ride along from the winning
    record; by default none do, so long free-text columns stay out of the
    shuffle.
    """
    df = trim_column_names(clinical)
    subj = find_subject_column(df, id_prefix)
    lab = find_label_column(df)
    if keep is None:
        keep = [c for c in df.columns if c not in (subj, lab, order_col)]
    keep = list(keep)
    labelled = (df.withColumn("subject_id", ids.subject_key(subj))
                  .withColumn("label", ids.normalize_label(lab))
                  .where(F.col("label").isNotNull()))
    winner = F.min_by(F.struct(order_col, "label", *keep), F.col(order_col))
    first = labelled.groupBy("subject_id").agg(winner.alias("w"))
    return first.select(F.col(f"w.{order_col}").alias(order_col), "subject_id",
                        F.col("w.label").alias("label"), *[F.col(f"w.{c}").alias(c) for c in keep])


def recorded_labels(clinical: DataFrame) -> DataFrame:
    """``recorded``: every label on record for a subject, in ascending order."""
    df = trim_column_names(clinical)
    labelled = df.select(ids.subject_key(find_subject_column(df)).alias("subject_id"),
                         ids.normalize_label(find_label_column(df)).alias("label"))
    return labelled.groupBy("subject_id").agg(F.array_sort(F.collect_set("label")).alias("recorded"))


def parse_header(matrix_columns: DataFrame) -> DataFrame:
    """Header columns with subject id, sample key and sample type."""
    return matrix_columns.select(
        "col_pos", "sample_col",
        ids.sample_key("sample_col").alias("sample_key"),
        ids.subject_key("sample_col").alias("subject_id"),
        ids.sample_type("sample_col").alias("sample_type"),
    )


def label_samples(header: DataFrame, labels: DataFrame, check_empty: bool = True) -> DataFrame:
    """Inner join of header columns to subject labels on ``subject_id``."""
    out = header.join(labels.select("subject_id", "label"), "subject_id", "inner")
    if check_empty and out.isEmpty():
        raise CohortError("no header column has a labelled subject")
    return out


def resolve_classes(cohorts: DataFrame, classes: str | Sequence[str] | None) -> list[str] | None:
    """A preset name ('5', '10', '20', 'all') or an explicit list of codes.

    Presets are data: the ``presets`` array of the cohort dictionary.
    ``None`` keeps every class.
    """
    if classes is None:
        return None
    if isinstance(classes, str):
        name = classes.strip().lower()
        known = {r[0] for r in cohorts.select(F.explode("presets").alias("p")).distinct().collect()}
        if name not in {k.lower() for k in known}:
            raise CohortError(f"unknown class preset {classes!r}; known: {sorted(known)}")
        rows = (cohorts.where(F.exists("presets", lambda p: F.lower(p) == F.lit(name)))
                .select("code").collect())
        return sorted(r[0].upper() for r in rows)
    return sorted({c.strip().upper() for c in classes})


def filter_classes(labelled: DataFrame, class_list: list[str] | None,
                   label_col: str = "label") -> DataFrame:
    if class_list is None:
        return labelled
    return labelled.where(F.col(label_col).isin(class_list))


def filter_sample_type(header: DataFrame, code: str = ids.PRIMARY_TUMOUR) -> DataFrame:
    return header.where(F.col("sample_type") == F.lit(code))


def first_per_subject(header: DataFrame, order_col: str = "col_pos") -> DataFrame:
    """The first column (smallest ``order_col``) of each subject."""
    cols = [c for c in header.columns if c != "subject_id"]
    w = F.min_by(F.struct(*cols), F.col(order_col))
    return header.groupBy("subject_id").agg(w.alias("w")).select("subject_id", "w.*")


def top_classes(samples: DataFrame, n: int | None, label_col: str = "label") -> DataFrame:
    """The ``n`` most frequent classes: label, n_samples, rank (ties: label)."""
    counts = samples.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_samples"))
    # The class table has K rows, so one ordered window over it is cheap.
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_samples"), F.asc(label_col))).cast("int"))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(int(n)))
    return ranked


def build_cohort(matrix_columns: DataFrame, clinical: DataFrame, cohorts: DataFrame | None = None,
                 classes: str | Sequence[str] | None = None, top_n_classes: int | None = 20,
                 cap: int | None = 1000, primary_only: bool = True, seed: int = sampling.DEFAULT_SEED,
                 check_empty: bool = True) -> DataFrame:
    """The study's sample table, in the order of steps that defines it.

    Label join (and class filter), primary tumour only, first column per
    subject, the ``top_n_classes`` largest classes, at most ``cap`` random
    columns per class.  Columns: col_pos, sample_col, sample_key, subject_id,
    sample_type, label.
    """
    header = parse_header(matrix_columns)
    labels = subject_labels(clinical)
    labelled = label_samples(header, labels, check_empty=False)
    class_list = resolve_classes(cohorts, classes) if classes is not None else None
    labelled = filter_classes(labelled, class_list)
    if primary_only:
        labelled = filter_sample_type(labelled)
    # Three consumers below (class counts, bucket counts, ranking): keep the
    # per-subject table instead of recomputing the joins for each.
    firsts = first_per_subject(labelled).persist()
    if top_n_classes is not None:
        kept = top_classes(firsts, top_n_classes).select("label")
        firsts = firsts.join(F.broadcast(kept), "label", "left_semi")
    if cap is not None:
        firsts = sampling.cap_per_class(firsts, cap, key="col_pos", seed=seed)
    out = firsts.select("col_pos", "sample_col", "sample_key", "subject_id", "sample_type", "label")
    if check_empty and out.isEmpty():
        raise EmptyCohortError("no sample matches the cohort definition")
    return out


def cohort_bound(top_n_classes: int | None, cap: int | None) -> int | None:
    """Upper bound on cohort rows that holds by construction, if any."""
    if top_n_classes is None or cap is None:
        return None
    return int(top_n_classes) * int(cap)


def class_display_names(labels: DataFrame, cohorts: DataFrame, label_col: str = "label") -> DataFrame:
    """Distinct classes with a display name (the code itself when unknown)."""
    counts = labels.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_subjects"))
    names = cohorts.select(F.col("code").alias(label_col), "full_name")
    return (counts.join(F.broadcast(names), label_col, "left")
                  .select(F.col(label_col).alias("class"),
                          F.coalesce("full_name", label_col).alias("full_name"), "n_subjects"))
