"""Delimited text sources: a feature x sample matrix file and a clinical file.

Studies often ship the matrix as one tab-separated text file (plain or gzip)
with a header line of sample ids and one line per feature, and the clinical
data as a delimited table.  These readers turn such files into the same
tables the Parquet layout holds (``matrix_columns``, ``expression``,
``clinical``), so every job runs unchanged on raw files.

The matrix is read as text lines, never with one Spark column per sample:
each line is split into an array, and only the chosen sample positions are
picked from it before exploding, so the width of the file never becomes
schema width and unchosen columns never become rows.  Gzip files do not
split, so the lines are repartitioned by a hash right after the read.  A large
matrix may come as a folder of parts, whose names give their order; only the
first has the header line, and all are read in parallel.
"""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widelab.functions import ids
from widelab.operators import cohort as cohort_ops
from widelab.sources import tables

# Tokens read as missing values in matrix files.
NA_TOKENS = ["", "NA", "N/A", "na", "null", "NULL", "None", "?"]


class SourceError(ValueError):
    """A source file lacks the structure a reader needs."""


def read_matrix_header(spark: SparkSession, path: str, sep: str = "\t", base: int = 0) -> DataFrame:
    """Header of a matrix file: (col_pos, sample_col) for every sample column.

    The first field names the feature column; sample positions start at ``base``.
    A header with fewer than two fields is an error.  Only the first line
    is read, of the first part that has any.
    """
    parts = (spark.read.text(unquote(name)).limit(1) for name in sorted(spark.read.text(path).inputFiles()))
    first = next((part for part in parts if not part.isEmpty()), spark.createDataFrame([], "value string"))
    fields = first.select(F.posexplode(F.split("value", sep, -1)).alias("i", "sample_col"))
    header = fields.where(F.col("i") >= 1).select((F.col("i") - 1 + F.lit(base)).cast("long").alias("col_pos"),
                                                  "sample_col")
    if header.isEmpty():
        raise SourceError(f"the header of {path} has fewer than two columns")
    return header.withColumn("delivered_at", F.lit(None).cast("timestamp"))


def read_matrix_cells(spark: SparkSession, path: str, chosen: list[int] | None = None, sep: str = "\t",
                      min_partitions: int | None = None, base: int = 0) -> DataFrame:
    """Long cells (gene_id, feature_pos, col_pos, value) of a matrix file.

    Positions of feature lines and sample columns start at ``base``.
    ``chosen`` lists the sample positions to keep (all when None).  Values
    are parsed with ``try_cast``: NA tokens and unparsable text become NULL,
    'NaN' and infinities keep their float meaning.  ``feature_pos`` is the
    line's order among feature lines; it is ranked over line ids only (one
    row per feature line, bounded by the feature count).
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("part"),
                                         F.monotonically_increasing_id().alias("line_id"))
    header_id = lines.agg(F.min_by("line_id", F.struct("part", "line_id"))).first()[0]
    body = lines.where(F.col("line_id") != F.lit(header_id))
    order = Window.orderBy("part", "line_id")
    positions = body.select("part", "line_id").withColumn(
        "feature_pos", (F.row_number().over(order) - 1 + F.lit(base)).cast("int")).drop("part")
    parts = min_partitions or spark.sparkContext.defaultParallelism
    body = body.repartition(max(1, parts), "line_id")
    # Lines are split in a step of their own: what stands beside an explode is worked out for every cell.
    body = body.select("line_id", F.split("value", sep, -1).alias("fields"))
    if chosen is None:
        picked, one_row_each = F.expr("slice(fields, 2, size(fields) - 1)"), lambda c: F.posexplode(c).alias("col_pos", "tok")
    else:
        wanted = F.from_json(F.lit(json.dumps([int(c) - base for c in chosen])), "array<int>")
        picked = F.transform(wanted, lambda c: F.struct(c.cast("long").alias("col_pos"), F.get("fields", c + 1).alias("tok")))
        one_row_each = F.inline
    exploded = (body.select("line_id", F.get("fields", F.lit(0)).alias("gene_id"), picked.alias("picked"))
                .select("line_id", "gene_id", one_row_each(F.col("picked"))))
    tok = F.trim(F.col("tok"))
    value = F.when(tok.isin(NA_TOKENS) | tok.isNull(), F.lit(None)).otherwise(F.expr("try_cast(trim(tok) AS float)"))
    cells = exploded.select("line_id", "gene_id", (F.col("col_pos") + F.lit(base)).cast("long").alias("col_pos"),
                            value.cast("float").alias("value"))
    return (cells.join(F.broadcast(positions), "line_id")
            .select("gene_id", "feature_pos", "col_pos", "value"))


def read_clinical_file(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """A delimited clinical table with a header, every column as text.

    Column names are trimmed; ``row_pos`` keeps file order (increasing, not
    necessarily consecutive), so "first record wins" rules hold.  Subject and
    label columns are found later by the cohort operators.
    """
    raw = spark.read.option("header", True).option("sep", sep).csv(path)
    renamed = raw.toDF(*[c.strip() for c in raw.columns])
    return renamed.withColumn("row_pos", F.monotonically_increasing_id())


def write_tables(matrix_path: str, clinical_path: str, cohorts: DataFrame, out_dir: str,
                 sep: str = "\t", id_prefix: str = ids.STUDY_PREFIX) -> str:
    """Convert raw study files to the Parquet layout the jobs read; returns ``out_dir``.

    The clinical file's subject and label columns are found by name (or, for
    the subject, by the id prefix of its first values) and stored under the
    standard names.
    """
    spark = cohorts.sparkSession
    read_matrix_header(spark, matrix_path, sep).write.mode("overwrite").parquet(
        tables.table_path(out_dir, "matrix_columns"))
    read_matrix_cells(spark, matrix_path, None, sep).write.mode("overwrite").parquet(
        tables.table_path(out_dir, "expression"))
    clinical = read_clinical_file(spark, clinical_path, sep)
    subject = cohort_ops.find_subject_column(clinical, id_prefix)
    label = cohort_ops.find_label_column(clinical)
    clinical = (clinical.drop(*[c for c in ("bcr_patient_barcode", "type") if c not in (subject, label)])
                .withColumnRenamed(subject, "bcr_patient_barcode").withColumnRenamed(label, "type"))
    typed = clinical.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in clinical.columns
                              else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in tables.CLINICAL_SCHEMA.fields])
    typed.write.mode("overwrite").parquet(tables.table_path(out_dir, "clinical"))
    cohorts.write.mode("overwrite").parquet(tables.table_path(out_dir, "cohorts"))
    return out_dir
