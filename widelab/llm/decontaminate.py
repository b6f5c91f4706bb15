"""Benchmark decontamination as a prefix-filtered set join.

A benchmark item is a set of windows of ten consecutive words (one shorter
window if the item is shorter).  A document holds a window only if it holds all
of its words, so one word is a sufficient prefix: the window's rarest.  Documents
keep the places of such words with the words around them; these join the windows
on the prefix word, positional bounds place the window, and all of its words are
compared.  Texts are read once and never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, functions as F

from widelab.llm.store import stored

WINDOW_WORDS = 10
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FILTER_BYTES = (1 << 16, 1 << 23)


def words(text: Column) -> Column:
    """Runs of digits, letters a-z (A-Z are lower-cased) and characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _NOT_WORD, -1), "")


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Windows (item_id, body, size) with their prefix word ``rare`` and its place ``at`` in the window."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    counts = items.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
    cut = (items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, length))).alias("body"))
           .distinct())
    ranked = (cut.select("item_id", "body", F.posexplode("body").alias("at", "rare")).join(counts, F.col("rare") == F.col("word"))
              .withColumn("order", F.row_number().over(Window.partitionBy("item_id", "body").orderBy(
                  "n", F.length("rare").desc(), "rare", "at"))))
    return ranked.where("order = 1").select("item_id", "body", F.size("body").alias("size"), "rare", "at")


def _word_filter(windows: DataFrame) -> tuple[bytes, int]:
    """One byte per hash value, 1 where a prefix word has it; at most 8 MB, whatever the benchmark's size."""
    low, high = _FILTER_BYTES
    size = low
    while size < high and size < 64 * windows.select("rare").distinct().count():
        size *= 2
    marks = bytearray(size)
    slot = F.pmod(F.xxhash64("rare"), F.lit(size)).cast("int")
    blocks = windows.groupBy(F.shiftright(slot, 12).alias("block")).agg(F.collect_set(slot.bitwiseAND(4095)).alias("marked"))
    for row in blocks.toLocalIterator():  # at most 2,048 blocks
        for at in row["marked"]:
            marks[(row["block"] << 12) + at] = 1
    return bytes(marks), size


def find_contamination(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside an occurrence of a window) and ``items`` found.

    Null and empty texts have no words; items without words match nothing.
    Repeated documents and items are handled each for itself.  Returned with
    doc_id is ``text_hash``, which tells repeated ids apart.
    """
    windows = stored(benchmark_windows(benchmark, length), "benchmark-windows")
    marks, size = _word_filter(windows)
    marked = lambda w: F.substring(F.lit(marks), (F.pmod(F.xxhash64(w), F.lit(size)) + 1).cast("int"), F.lit(1)) == F.lit(b"\x01")
    split = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when(marked(w), i)), lambda i: i.isNotNull())
    near = F.transform(places, lambda i: F.struct(
        i.alias("place"), F.element_at("words", i + 1).alias("word"), F.greatest(i - length + 1, F.lit(0)).alias("first"),
        F.slice("words", F.greatest(i - length + 1, F.lit(0)) + 1, 2 * length - 1).alias("around")))
    rows = stored(split.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash",
                               F.size("words").cast("long").alias("n_words"), near.alias("near")), "marked-words")
    candidates = rows.select("row", F.explode("near").alias("near")).select("row", "near.*")
    start = F.col("place") - F.col("at")
    found = candidates.join(windows, (F.col("word") == F.col("rare")) & (start >= F.col("first")) & (
        F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("size")) == F.col("body")))
    hits = found.groupBy("row").agg(
        F.collect_set(F.struct(start.alias("start"), "size")).alias("spans"), F.collect_set("item_id").alias("items"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    return rows.drop("near").join(hits, "row", "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark window."""
    hit = find_contamination(documents, benchmark).where("n_hit > 0").select(
        F.col("doc_id").alias("_hit"), "text_hash").distinct()
    return documents.join(hit, documents["doc_id"].eqNullSafe(hit["_hit"])
                          & (F.xxhash64(documents["text"]) == hit["text_hash"]), "left_anti")


def document_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Counts of hit words and a checksum of the benchmark items found in every document."""
    found = find_contamination(documents, benchmark)
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
