"""Shared inputs of the jobs: tables of a data folder, the labelled matrix, classes.

Jobs take ``(spark, data_dir)``: the folder holding one Parquet dataset per
table.  The labelled matrix is written once per source and parameter set
(see ``load_labelled_matrix``) and reused by every job that needs it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelab import session as wsession
from widelab.operators import cohort as cohort_ops
from widelab.operators import matrix, prep
from widelab.sources import tables

# Class preset whose codes, ascending, define the probability order of the
# stored predictions.
PREDICTION_PRESET = "20"


def labelled_matrix(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The cohort's labelled long matrix; ``params`` are those of ``matrix.load_labelled_matrix``."""
    return matrix.load_labelled_matrix(
        tables.expression(spark, data_dir), tables.matrix_columns(spark, data_dir),
        tables.clinical(spark, data_dir), tables.cohorts(spark, data_dir), **params)


def stored_once(source: DataFrame, name: str, make: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``make(source)``, written once for the files of ``source`` and read from then on."""
    spark = source.sparkSession
    digest = hashlib.sha256(json.dumps(sorted(source.inputFiles())).encode()).hexdigest()[:24]
    path = f"{wsession.store_root(spark).rstrip('/')}/widelab-{name}/{digest}"
    if not wsession.is_complete(spark, path):
        make(source).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def samples(labelled: DataFrame) -> DataFrame:
    """``col_pos`` and ``label`` of each sample of the labelled matrix."""
    return stored_once(labelled, "samples", prep.sample_table)


def cohort(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return cohort_ops.build_cohort(tables.matrix_columns(spark, data_dir), tables.clinical(spark, data_dir),
                                   tables.cohorts(spark, data_dir), **params)


def declared_classes(spark: SparkSession, data_dir: str, preset: str = PREDICTION_PRESET) -> list[str]:
    classes = cohort_ops.resolve_classes(tables.cohorts(spark, data_dir), preset)
    return classes


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions, exact repeats (retried writes) counted once."""
    return tables.predictions(spark, data_dir).distinct()


def weights(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return tables.feature_weights(spark, data_dir).where(F.col("model") == F.lit(model))


def out_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder under the session's shared checkpoint folder."""
    return wsession.scratch_path(spark, name)


def items_frame(spark: SparkSession, pairs) -> DataFrame:
    rows = [(k, None if v is None else float(v)) for k, v in pairs]
    return spark.createDataFrame(rows, "item string, value double")
