"""SimHash near-duplicates found through deletion-variant signatures.

Two 64-bit fingerprints that differ in at most two bits have a 32-bit half in
which they differ in at most one.  Each half is indexed 32 times, each time with
one bit masked, so such halves share a signature: an equality join finds every
pair, and each candidate is verified on the whole fingerprint.  Only distinct
fingerprints are indexed; copies follow their fingerprint.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from widelab.llm.components import connected_components
from widelab.llm.store import stored

SHINGLE_WORDS = 3
HASH_SEED = 42
_BYTE_LOWS = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if more than half of the shingle hashes have it; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, starts[words_per_shingle:])]
                      or [digest(joined, HASH_SEED)], dtype=np.uint64)
    # Each byte of a sum holds the count of one bit over at most 255 hashes.
    blocks = np.zeros(-(-len(hashes) // 255) * 255, dtype=np.uint64)
    blocks[:len(hashes)] = hashes
    blocks = blocks.reshape(-1, 255)
    bits = 0
    for low in range(8):
        sums = ((blocks >> np.uint64(low)) & _BYTE_LOWS).sum(axis=1, dtype=np.uint64)
        counts = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            bits |= 1 << (8 * int(byte) + low)
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_column(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf(LongType())
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return prints(text)


def _signatures(prints: DataFrame) -> DataFrame:
    """64 rows per fingerprint: half, masked bit and the rest of the half, as one number."""
    half = F.when(F.col("at") < 32, F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.shiftrightunsigned("fp", 32))
    masked = half.bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, at % 32)")))
    return (prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("at"))
            .select("fp", (F.col("at").cast("long") * F.lit(1 << 32) + masked).alias("signature")))


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints ``fp`` that differ in one or two bits, each pair once."""
    left = _signatures(prints).withColumnRenamed("fp", "a")
    right = _signatures(prints).withColumnRenamed("fp", "b")
    diff = "(a ^ b)"
    low, high = f"({diff} & 4294967295L)", f"shiftrightunsigned({diff}, 32)"
    at = "shiftright(signature, 32)"
    # A pair meets at each masked bit that covers its difference; the first such place reports it.
    here = (f"CASE WHEN {at} < 32 THEN {low} = shiftleft(1L, cast({at} as int)) OR ({low} = 0 AND {at} = 0) "
            f"ELSE bit_count({low}) > 1 AND ({high} = shiftleft(1L, cast({at} as int) - 32) OR ({high} = 0 AND {at} = 32)) END")
    # Spark sizes the signatures like the fingerprints, 64 times too small, and would broadcast them.
    return (left.join(right.hint("merge"), "signature").where(F.expr(f"a < b AND bit_count{diff} <= 2 AND {here}")).select("a", "b"))


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text",
                          words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``key``, ``text_hash``, ``fp``, ``group`` and ``component_id`` (smallest key of the group) of every row.

    Rows link when their fingerprints differ in at most two bits; groups are
    the connected components, numbered by one of their fingerprints.  Null and
    empty texts share fingerprint 0 and link like any other.  Repeated keys are
    rows of their own; null keys name a group only if it has no other.
    """
    rows = stored(df.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
                            fingerprint_column(F.col(text), words_per_shingle).alias("fp")), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("key").alias("least")), "distinct-fingerprints")
    groups = connected_components(close_pairs(prints.select("fp")))
    # These tables grow with the corpus: below Spark's size limit each would pass through the driver as a broadcast.
    named = (prints.join(groups.hint("merge"), prints["fp"] == groups["node"], "left")
             .select("fp", "least", F.coalesce("component", "fp").alias("group")))
    names = named.groupBy("group").agg(F.min("least").alias("component_id"))
    by_print = named.join(names.hint("merge"), "group").select("fp", "group", "component_id")
    return rows.join(by_print.hint("merge"), "fp").select(F.col("key").alias(key), "text_hash", "fp", "group", "component_id")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group: the one with the smallest key; among repeats of that key, one of them."""
    kept = (near_duplicate_groups(df, key, text).where(F.col(key).eqNullSafe(F.col("component_id")))
            .groupBy("group").agg(F.min(F.struct(F.col(key).alias("key"), "text_hash")).alias("kept"))
            .select("kept.*"))
    same = df[key].eqNullSafe(kept["key"]) & (F.xxhash64(df[text]) == kept["text_hash"])
    # Whole repeated rows can't be told apart, so one row is taken for each key and text.
    return df.join(kept.hint("merge"), same, "left_semi").dropDuplicates([key, text])


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint as 16 hexadecimal digits and near-duplicate group of every document."""
    return near_duplicate_groups(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
