"""Reproducible shuffle of a corpus into shards by a keyed permutation of row numbers.

Rows get global numbers in key order.  A Feistel network permutes the numbers
0..n-1: it permutes the next power of four, and numbers that land outside are
permuted again until they fall inside (cycle walking).  The permuted number p
gives shard p mod k and slot p div k, so shard sizes differ by one at most, any
row's place can be computed from its number alone, and the inverse tells which
row sits at a place.  No row is moved to find it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType

from widelab.llm.store import stored

ROUNDS = 6
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))  # splitmix64 multipliers


def _half_bits(n: int) -> int:
    return max(1, (max(n - 1, 1).bit_length() + 1) // 2)


def _round(half: np.ndarray, key: int, mask: np.uint64) -> np.ndarray:
    x = half + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return (x ^ (x >> np.uint64(31))) & mask


def _keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.default_rng(seed).integers(0, 2**63, ROUNDS)]


def _feistel(x: np.ndarray, bits: int, keys: list[int], backwards: bool) -> np.ndarray:
    shift, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    left, right = x >> shift, x & mask
    for key in reversed(keys) if backwards else keys:
        if backwards:
            left, right = right ^ _round(left, key, mask), left
        else:
            left, right = right, left ^ _round(right, key, mask)
    return (left << shift) | right


def permute(numbers: np.ndarray, n: int, seed: int, backwards: bool = False) -> np.ndarray:
    """The keyed permutation of 0..n-1 (or its inverse) at ``numbers``."""
    bits, keys = _half_bits(n), _keys(seed)
    out = np.asarray(numbers, dtype=np.uint64).copy()
    todo = np.arange(len(out))
    with np.errstate(over="ignore"):
        while len(todo):
            out[todo] = _feistel(out[todo], bits, keys, backwards)
            todo = todo[out[todo] >= np.uint64(n)]
    return out.astype(np.int64)


def number_rows(df: DataFrame, order: list[str], name: str = "row_number") -> tuple[DataFrame, int]:
    """``df`` with global numbers 0..n-1 in the given order, and n.

    A range shuffle sorts the rows; numbers are offsets of the sorted
    partitions plus places in them, so no single task sees all rows.
    """
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    starts, n = [], 0
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row per partition
        starts.append((row["part"], n))
        n += row["count"]
    first = df.sparkSession.createDataFrame(starts, "_part long, _start long")
    numbered = placed.join(F.broadcast(first), part == F.col("_part"))
    return numbered.withColumn(name, F.col("_start") + place).drop("_place", "_part", "_start"), n


def shuffle_into_shards(df: DataFrame, order: list[str], shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0 upwards without gaps) to each row.

    ``order`` names columns that order the rows; rows equal in all of them are
    interchangeable.  Nulls sort first, repeated rows get places of their own,
    an empty table stays empty.  Existing columns keep their names; ``shard``
    and ``slot`` are replaced if the input has them.
    """
    numbered, n = number_rows(df.drop("shard", "slot"), order, "_row")

    @F.pandas_udf(LongType())
    def permuted(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return (numbered.withColumn("_row", permuted("_row"))
            .withColumn("shard", (F.col("_row") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_row") / shards).cast("long"))
            .drop("_row"))


def document_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Shard and slot of each document, with its stored size and text checksum.

    ``size`` is the text's UTF-8 bytes (none for a null) plus 16 bytes of
    framing.  Shards have equal row counts (``law`` = rows), so nothing is said
    of a table with one more shard (``grown_shard`` is null).
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shuffle_into_shards(rows, ["doc_id", "text_crc32", "size"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
