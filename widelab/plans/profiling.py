"""Profiling jobs over the labelled matrix and the raw matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widelab.operators import profile
from widelab.plans import common
from widelab.sources import sinks, tables


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five summary items of the labelled matrix, also written as CSV."""
    out = profile.dataset_summary(common.labelled_matrix(spark, data_dir))
    return sinks.write_csv(out, common.out_dir(spark, "dataset-summary"))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-item missingness profile, also written as CSV."""
    out = profile.missing_value_report(common.labelled_matrix(spark, data_dir))
    return sinks.write_csv(out, common.out_dir(spark, "missing-value-report"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples and percentage per class with display names."""
    return profile.class_counts(common.labelled_matrix(spark, data_dir), tables.cohorts(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """80-bin histogram of every finite value of the labelled matrix."""
    return profile.value_histogram(common.labelled_matrix(spark, data_dir))


def feature_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts per cleaned feature over the whole raw matrix."""
    return profile.feature_missing_profile(tables.expression(spark, data_dir))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median per cleaned feature over every column of the raw matrix."""
    return profile.approx_feature_medians(tables.expression(spark, data_dir))
