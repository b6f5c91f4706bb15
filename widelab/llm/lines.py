"""Dropping lines that many documents share, with levelled sorted runs of line hashes.

Documents are taken in batches.  A run is a sorted table of line hashes with the
number of documents that hold each.  A new batch is merge-anti-joined with the
runs, which leaves out the lines they already prove common, and adds the rest as
a run of its own; once a level has ``FANOUT`` runs, they are merged into one run
of the next level.  With a threshold of one document this drops every line that
an earlier batch has seen.  The runs are written tables: keep ``LineRuns.runs``
to go on with later batches in another session.

Lines are told apart by a 64-bit hash.  A rare line is dropped by mistake if its
hash meets a common one's: with ten million common lines among a trillion, less
than one line is expected to.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from widelab.llm.store import stored
from widelab.session import scratch_path

LEAST_DOCUMENTS = 10
FANOUT = 4
BATCHES = 8
#: Rows of one line are dealt over this many keys, so a line of every document burdens no single task.
SPREAD = 16
SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: Column, least_chars: int = 1) -> Column:
    """Hash of each line without outer white space and in lower case (A-Z only); null where shorter than ``least_chars``."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    keys = F.transform(F.split(folded, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)))
    return F.transform(keys, lambda key: F.when(F.length(key) >= least_chars, F.xxhash64(key)))


class LineRuns:
    """Runs as (level, path of the written table); the oldest levels are the highest."""

    def __init__(self, spark: SparkSession, least_documents: int = LEAST_DOCUMENTS, runs: tuple[tuple[int, str], ...] = ()):
        self.spark, self.least_documents, self.runs = spark, least_documents, list(runs)

    def _read(self, runs: list[tuple[int, str]]) -> DataFrame:
        schema = "key long, documents long"
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[path for _, path in runs])

    def _write(self, counts: DataFrame, level: int) -> None:
        path = scratch_path(self.spark, f"line-run-{level}")
        counts.select("key", "documents").sortWithinPartitions("key").write.parquet(path)
        self.runs.append((level, path))

    def add(self, batch: DataFrame) -> None:
        """Take in a batch with one row per document and its ``keys``."""
        counts = (batch.select(F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL")
                  .groupBy("key").agg(F.count(F.lit(1)).alias("documents")))
        proven = self._read(self.runs).where(F.col("documents") >= self.least_documents).select("key")
        self._write(counts.join(proven.hint("merge"), "key", "left_anti"), 0)
        level = 0
        while len(full := [run for run in self.runs if run[0] == level]) >= FANOUT:
            self.runs = [run for run in self.runs if run[0] != level]
            level += 1
            self._write(self._merged(full), level)

    def _merged(self, runs: list[tuple[int, str]]) -> DataFrame:
        return self._read(runs).groupBy("key").agg(F.sum("documents").alias("documents"))

    def common(self) -> DataFrame:
        """``key`` of each line that at least ``least_documents`` documents hold."""
        return self._merged(self.runs).where(F.col("documents") >= self.least_documents).select("key")


def drop_common_lines(df: DataFrame, key: str = "doc_id", text: str = "text", least_documents: int = LEAST_DOCUMENTS,
                      least_chars: int = 1) -> DataFrame:
    """``key``, ``text`` without common lines, ``n_lines`` (before) and ``n_dropped`` of every row.

    A line in ``least_documents`` rows is dropped from all of them; repeated rows
    count like any other.  Null and empty texts are one empty line; lines of white
    space alone always stay.  Keys may repeat or be null.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # A key and its text's hash name a row; rows that share both lose the same lines.
    named = rows.withColumn("text_hash", F.xxhash64("text"))
    hashed = stored(named.select(F.col("key").alias("row_key"), "text_hash", line_keys(F.col("text"), least_chars).alias("keys"),
                                 F.pmod(F.xxhash64("key", "text_hash"), F.lit(BATCHES)).alias("batch")), "line-keys",
                    partition_by="batch")
    runs = LineRuns(spark, least_documents)
    for batch in range(BATCHES):
        runs.add(hashed.where(F.col("batch") == batch))
    common = runs.common().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    places = (hashed.select("row_key", "text_hash", F.posexplode("keys").alias("place", "key"))
              .withColumn("part", F.pmod(F.xxhash64("text_hash", "place"), F.lit(SPREAD)).cast("int")))
    drops = (places.join(common, ["key", "part"], "left_semi").groupBy("row_key", "text_hash")
             .agg(F.collect_set("place").alias("dropped")))
    joined = named.join(drops, named["key"].eqNullSafe(drops["row_key"]) & (named["text_hash"] == drops["text_hash"]), "left")
    lines = F.split("text", "\n", -1)

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
        return F.array_join(F.transform(kept, lambda place: lines[place]), "\n")

    # The array of one makes ``lines`` a variable, so a text is split once and not for every line.
    cleaned = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.transform(F.array(lines), rest)[0])
    return joined.select(named["key"].alias(key), cleaned.alias(text), F.size(lines).cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def document_lines(documents: DataFrame) -> DataFrame:
    """Line counts of every document and the hash of what stays of it."""
    return drop_common_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
