"""Tables written to the session's shared folder, so that later steps survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from widelab.session import scratch_path


def stored(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back; ``partition_by`` gives each value a folder."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
