"""Readers for the study's tables, always with a declared schema.

A data folder holds one Parquet dataset per table (``<name>.parquet``).  The
schemas are fixed and narrow: features are data (rows of ``expression``),
never columns, so no schema grows with the width of the matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXPRESSION_SCHEMA = T.StructType([
    T.StructField("gene_id", T.StringType()),
    T.StructField("feature_pos", T.IntegerType()),
    T.StructField("col_pos", T.LongType()),
    T.StructField("value", T.FloatType()),
])

MATRIX_COLUMNS_SCHEMA = T.StructType([
    T.StructField("col_pos", T.LongType()),
    T.StructField("sample_col", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
])

CLINICAL_SCHEMA = T.StructType([
    T.StructField("row_pos", T.LongType()),
    T.StructField("bcr_patient_barcode", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age_at_diagnosis", T.IntegerType()),
    T.StructField("vital_status", T.StringType()),
    T.StructField("os_days", T.IntegerType()),
    T.StructField("os_event", T.IntegerType()),
    T.StructField("treatment_notes", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

COHORTS_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("presets", T.ArrayType(T.StringType())),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("sample_col", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("predicted", T.StringType()),
    T.StructField("probs", T.ArrayType(T.DoubleType())),
])

FEATURE_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("class_code", T.StringType()),
    T.StructField("gene", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

CLASS_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("class_code", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

SCHEMAS = {
    "expression": EXPRESSION_SCHEMA,
    "matrix_columns": MATRIX_COLUMNS_SCHEMA,
    "clinical": CLINICAL_SCHEMA,
    "cohorts": COHORTS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "feature_weights": FEATURE_WEIGHTS_SCHEMA,
    "class_scores": CLASS_SCORES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def expression(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "expression")


def matrix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_columns")


def clinical(spark: SparkSession, data_dir: str) -> DataFrame:
    table = read_table(spark, data_dir, "clinical")
    # A declared column that the file lacks would read as NULL; without it, its use is an error.
    there = set(spark.read.parquet(table_path(data_dir, "clinical")).columns)
    return table.select([c for c in table.columns if c in there])


def cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cohorts")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_weights")


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_scores")
