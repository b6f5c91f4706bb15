"""Sinks: CSV with a header and UTF-8 JSON lines, both replacing earlier output.

Both write with ``mode("overwrite")``, so a second run replaces the folder's
content instead of appending, and both read the result back with the input's
schema, so callers get exactly what a downstream reader will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header (overwrite) and return the rows read back."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", True).csv(path)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as UTF-8 JSON lines (overwrite) and return the rows read back."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)
    return df.sparkSession.read.schema(df.schema).option("encoding", "UTF-8").json(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
