"""From raw documents to packed training sequences.

Toxic documents, near-duplicates and documents with benchmark passages are
dropped, secrets are redacted, and the rest is tokenised and packed.  Each
stage's result is written to the session's shared folder before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from widelab.llm import decontaminate, packing, secretscan, simhash, toxicity
from widelab.llm.store import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.score_column(F.col("text"), spark, model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str, ledger: str | None = None) -> DataFrame:
    """All documents, with each secret replaced by its kind; texts in the ledger at that path are not scanned again."""
    whole = docs.select("text", F.struct("*").alias("document"))  # whatever the other columns' names
    found = secretscan.scan_with_ledger(whole, ledger)
    clean = found.withColumn("clean", secretscan.redact(F.col("text"), F.col("findings")))
    new = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.size("findings") > 0, F.length("clean")).otherwise(F.col("document.n_chars")).cast("long")
    return clean.select([new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
