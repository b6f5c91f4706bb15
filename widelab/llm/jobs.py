"""One job per operator over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widelab.llm import (decontaminate, embeddings, langid, lines, packing, repeats, secretscan, shard, simhash,
                         toxicity, whitening)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.98 within a label."""
    return embeddings.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the 50-byte strings of earlier ones."""
    return repeats.document_repeats(_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle over 40 shards."""
    return shard.document_shards(_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.document_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of the benchmark found in each document."""
    return decontaminate.document_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.document_fingerprints(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document."""
    return langid.document_languages(_table(spark, data_dir, "documents"))


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    return secretscan.document_secrets(_table(spark, data_dir, "documents"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the lines that ten documents or more hold."""
    return lines.document_lines(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's first eight whitened components."""
    return whitening.whitened_components(_table(spark, data_dir, "embeddings"))
