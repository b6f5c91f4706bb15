"""Near-duplicate vectors found with randomly rotated binary codes.

A unit vector x is rotated at random and kept as its signs, with one stored
factor: the inner product of x with its own code.  Dividing by that factor makes
the code's inner product with another vector an unbiased estimate of the true
one, with an error bound that follows from the factor too.  Only pairs whose
upper confidence bound reaches the threshold are computed exactly.

Vectors are compared within a label.  Large labels are indexed by the signs of
random projections, in as many tables as it takes to meet every pair at the
threshold with the documented probability; buckets are cut into tiles of bounded
size, so a group of copies of any size spreads over many tasks.  Tasks return
link counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

from math import acos, log, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from widelab.llm.components import connected_components
from widelab.llm.store import stored

THRESHOLD = 0.98
TILE = 2048
#: Largest chance that no table holds both vectors of a pair at the threshold.
MISS = 1e-4
#: Confidence bounds are this many standard errors wide.
WIDTH = 4.5
_SEED = 11


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(_SEED).standard_normal((size, size)))[0]


def _table_signs(vectors: np.ndarray, table: int, bits: int) -> np.ndarray:
    planes = np.random.default_rng((_SEED, table)).standard_normal((vectors.shape[1], bits))
    return ((vectors @ planes) > 0) @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(len(vectors), np.int64)


def binary_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and each vector's inner product with its own code."""
    rotated = vectors @ _rotation(vectors.shape[1])
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(vectors.shape[1])


def tables_for(bits: int, threshold: float = THRESHOLD) -> int:
    """How many tables of so many sign bits keep the chance of a missed pair under ``MISS``."""
    same = (1 - acos(threshold) / pi) ** bits
    return 1 if same == 1 else int(np.ceil(log(MISS) / log(1 - same)))


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of one tile: per vector the vectors (with copies) linked to it, and its root in the tile's forest."""
    vectors = np.stack(rows["vector"].to_numpy()).astype(float)
    sides, copies = rows["side"].to_numpy(), rows["copies"].to_numpy()
    buckets, table = np.stack(rows["buckets"].to_numpy()), int(rows["table"].iloc[0])
    one_tile = bool(rows["tile_a"].iloc[0] == rows["tile_b"].iloc[0])
    size = vectors.shape[1]
    rotated = vectors @ _rotation(size)
    packed = np.frombuffer(b"".join(rows["code"]), dtype=np.uint8).reshape(len(rows), -1)
    codes = (2.0 * np.unpackbits(packed, axis=1, count=size) - 1) / np.sqrt(size)
    factors = rows["factor"].to_numpy()
    errors = WIDTH * np.sqrt(np.maximum(1 - factors**2, 0) / max(size - 1, 1)) / factors
    counts, root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    links = []
    right = np.arange(len(rows)) if one_tile else np.flatnonzero(sides == 1)
    left = right if one_tile else np.flatnonzero(sides == 0)
    for at in range(0, len(left), 256):
        some = left[at:at + 256]
        likely = (rotated[some] @ codes[right].T) / factors[right] + errors[right] >= threshold
        i, j = np.nonzero(likely)
        a, b = some[i], right[j]
        if one_tile:
            a, b = a[a < b], b[a < b]
        keep = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
        a, b = a[keep], b[keep]
        links.append((a, b))
        first = ~(buckets[a, :table] == buckets[b, :table]).any(axis=1)  # else an earlier table has counted the pair
        np.add.at(counts, a[first], copies[b[first]])
        np.add.at(counts, b[first], copies[a[first]])
    a, b = (np.concatenate(x) for x in zip(*links)) if links else (np.zeros(0, int), np.zeros(0, int))
    while len(a):
        least, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            break
    node = rows["node"].to_numpy()
    out = pd.DataFrame({"node": node, "links": counts, "root": node[root]})
    return out[(out["links"] > 0) | (out["root"] != out["node"])]


def near_duplicate_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                           threshold: float = THRESHOLD) -> DataFrame:
    """Per row: ``n_links`` (other rows at the threshold or above), ``component_id`` (smallest key reachable), ``kept``.

    Only rows of equal, non-null label are compared.  Vectors that are null,
    zero, or hold null or non-finite components link with nothing, nor do
    vectors of different sizes.  Equal vectors are compared once.
    """
    values = F.col(vector).cast("array<double>")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    usable = F.coalesce(F.col(label).isNotNull() & (norm > 0) & (norm < float("inf")), F.lit(False))
    rows = df.select(F.col(key).alias("key"), F.col(label).alias("label"), usable.alias("usable"),
                     F.when(usable, F.transform(values, lambda x: x / norm)).alias("vector"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()).withColumn("hash", F.xxhash64("label", "vector")),
                  "unit-vectors")
    distinct = stored(rows.where("usable").groupBy("label", "hash", "vector").agg(
        F.count(F.lit(1)).alias("copies"), F.min("row").alias("node")).withColumn("size", F.size("vector")), "distinct-vectors")
    sizes = distinct.groupBy("label", "size").agg(F.count(F.lit(1)).alias("n"))
    bits = F.greatest(F.ceil(F.log2(F.col("n") / F.lit(TILE))), F.lit(0)).cast("int")

    @F.pandas_udf("code binary, factor double, buckets array<long>")
    def index_entries(vectors: pd.Series, bits: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": None, "factor": 0.0, "buckets": None}, index=vectors.index).astype({"code": object, "buckets": object})
        shape = pd.DataFrame({"size": vectors.map(len), "bits": bits})
        for (_, k), at in shape.groupby(["size", "bits"]).groups.items():
            block = np.stack(vectors[at].to_numpy())
            codes, factors = binary_codes(block)
            buckets = np.column_stack([_table_signs(block, t, int(k)) for t in range(tables_for(int(k), threshold))])
            out.loc[at, "code"] = pd.Series([c.tobytes() for c in codes], index=at)
            out.loc[at, "factor"] = factors
            out.loc[at, "buckets"] = pd.Series(list(buckets), index=at)
        return out

    indexed = (distinct.join(sizes, ["label", "size"]).withColumn("entry", index_entries("vector", bits))
               .select("label", "size", "node", "copies", "vector", "entry.*")
               .select("*", F.posexplode("buckets").alias("table", "bucket")))
    indexed = stored(indexed, "vector-index")
    place = ["label", "size", "table", "bucket"]
    tiles = indexed.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    dealt = (indexed.join(tiles, place).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("tile_a", F.least("own", "other")).withColumn("tile_b", F.greatest("own", "other"))
             .withColumn("side", (F.col("own") == F.col("tile_b")).cast("int")))
    found = stored(dealt.groupBy(*place, "tile_a", "tile_b").applyInPandas(
        lambda group: _compare(group, threshold), "node long, links long, root long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (distinct.select("hash", "label", "vector", "node", "copies").join(counts, "node", "left")
             .join(groups, "node", "left")
             .select("hash", "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("group")))
    keyed = rows.join(named, ["label", "hash", "vector"], "left").withColumn("group", F.coalesce("group", "row"))
    names = keyed.groupBy("group").agg(F.min("key").alias("component_id"))
    return keyed.join(names, "group").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"))
