"""Structured Streaming ingestion of matrix deliveries and clinical records.

Deliveries: new header rows (sample columns) land as Parquet files in a
folder.  Each micro-batch scans the matrix cells of just those columns,
cleans feature names through the bounded name table, merges duplicate names
per column, and appends the result to the cells table.  Columns are
independent, so late or out-of-order deliveries need no watermark.  Each
batch writes to its own ``batch=<id>`` folder in overwrite mode: a batch
replayed after a failure replaces its own output, so with the checkpoint a
stop and restart neither loses nor repeats rows.

Labels: clinical records land in any order.  The label table keeps, per
subject, the labelled record with the smallest file position.  Each batch
reduces its records to one candidate per subject (``min_by``), merges them
with the current table (the smaller position wins) and writes the next table
version; readers take the newest complete version.  A replayed batch
rewrites the same version from the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from widelab.functions import ids
from widelab.operators import cohort as cohort_ops
from widelab.operators import matrix
from widelab.sources import tables


def _stored(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/_SUCCESS").schema
        return True
    except Exception:
        return False


def ingest_deliveries(spark: SparkSession, landing_dir: str, expression: DataFrame, cells_dir: str,
                      checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Run the delivery stream until the landing folder is drained (available-now)."""
    names = matrix.usable_feature_names(expression)
    stream = spark.readStream.schema(tables.MATRIX_COLUMNS_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    header = stream.parquet(landing_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cols = batch.select("col_pos", ids.sample_key("sample_col").alias("sample_key")).distinct()
        cells = matrix.matrix_scan(expression, cols)
        merged = matrix.merge_duplicate_features(cells, names)
        out = merged.join(cols, "col_pos").select("col_pos", "sample_key", "feature", "value")
        out.write.mode("overwrite").parquet(f"{cells_dir}/batch={batch_id}")

    q = (header.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def read_cells(spark: SparkSession, cells_dir: str) -> DataFrame:
    return spark.read.parquet(cells_dir).select("col_pos", "sample_key", "feature", "value")


def _latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version of the label table (older than ``before``)."""
    try:
        table = spark.read.parquet(table_dir)
    except AnalysisException:
        return None
    if before is not None:
        table = table.where(F.col("version") < F.lit(before))
    latest = table.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return table.where(F.col("version") == F.lit(latest)).drop("version")


def maintain_labels(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                    files_per_batch: int | None = None) -> None:
    """Run the label upsert stream until the landing folder is drained."""
    stream = spark.readStream.schema(tables.CLINICAL_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    records = stream.parquet(landing_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        cand = (batch.withColumn("subject_id", ids.subject_key("bcr_patient_barcode"))
                .withColumn("label", ids.normalize_label("type")).where(F.col("label").isNotNull())
                .groupBy("subject_id").agg(F.min_by(F.struct("row_pos", "label", "updated_at"), "row_pos").alias("r"))
                .select("subject_id", "r.row_pos", "r.label", "r.updated_at"))
        # Never read a version this batch writes (a replay after a failure).
        current = _latest_version(spark, table_dir, before=batch_id)
        if current is not None:
            current = current.select("subject_id", "row_pos", "label", "updated_at")
            merged = (current.unionByName(cand).groupBy("subject_id")
                      .agg(F.min_by(F.struct("row_pos", "label", "updated_at"), "row_pos").alias("r"))
                      .select("subject_id", "r.row_pos", "r.label", "r.updated_at"))
        else:
            merged = cand
        merged.write.mode("overwrite").parquet(f"{table_dir}/version={batch_id:012d}")

    q = (records.writeStream.foreachBatch(upsert)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def read_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    current = _latest_version(spark, table_dir)
    if current is None:
        return spark.createDataFrame([], "subject_id string, label string, row_pos long, updated_at timestamp")
    return current.select("subject_id", "label", "row_pos", "updated_at")
