"""Seeded, exact, skew-safe ranking and sampling of rows within classes.

Randomness is a seeded 64-bit hash of (seed, purpose, key), so a draw never
depends on partitioning or on the order rows arrive in, and each purpose
(``cap``, ``split``, ``val``, ...) draws independently.

Ranking inside a class is the core of every sampler here.  One class may hold
a third of all rows, so a plain ``row_number()`` over ``partitionBy(class)``
would push that third through one task.  ``rank_within`` instead splits every
class into hash buckets: it counts rows per (class, bucket) - a tiny table -
turns the counts into running offsets, and ranks rows inside each bucket.  The
global rank is the bucket's offset plus the local rank, which is exactly the
rank under the order (bucket, hash, key).

Class quotas (K rows) are the only thing computed on the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_BUCKETS = 64
# Largest small table (rows) that is broadcast rather than shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


class SplitError(ValueError):
    """The samples are too few, or spread over too many classes, to be split."""


def draw_hash(key: str | Column, seed: int = DEFAULT_SEED, purpose: str = "draw") -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), k)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Join, broadcasting ``small`` only when its size is proven small.

    ``known_rows`` is an upper bound that holds by construction (for example
    classes x cap for a capped cohort); without one, the rows are counted.
    Beyond the limit the join is a regular shuffle join (AQE may still pick
    a broadcast at run time from measured sizes).
    """
    if known_rows is not None and known_rows <= max_rows:
        return big.join(F.broadcast(small), on, how)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def rank_within(df: DataFrame, group_cols: Sequence[str], key: str, seed: int = DEFAULT_SEED,
                purpose: str = "draw", n_buckets: int = DEFAULT_BUCKETS,
                rank_col: str = "rank") -> DataFrame:
    """Add an exact 1-based random rank of each row within its group.

    The order is (bucket, hash, key) with ``hash = xxhash64(seed, purpose, key)``
    and ``bucket = pmod(hash, n_buckets)``; ties are impossible because ``key``
    is unique within a group.  Work is spread over groups x buckets tasks.
    """
    groups = list(group_cols)
    h = "__h"
    b = "__b"
    staged = (df.withColumn(h, draw_hash(key, seed, purpose))
                .withColumn(b, F.pmod(F.col(h), F.lit(n_buckets)).cast("int")))
    counts = staged.groupBy(*groups, b).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*groups).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, b, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local = Window.partitionBy(*groups, b).orderBy(h, key)
    # Offsets have one row per (group, bucket); groups are classes, so the
    # table is bounded by classes x buckets.
    ranked = staged.join(F.broadcast(offsets), groups + [b])
    return (ranked.withColumn(rank_col, (F.col("__off") + F.row_number().over(local)).cast("long"))
                  .drop(h, b, "__off"))


def class_counts_local(df: DataFrame, label_col: str = "label") -> dict[str, int]:
    """Rows per class as a small Python dict (K entries)."""
    return {r[0]: int(r[1]) for r in df.groupBy(label_col).count().collect()}


def _quota_frame(spark, quotas: dict[str, int], label_col: str) -> DataFrame:
    rows = sorted(quotas.items())
    return spark.createDataFrame(rows, f"{label_col} string, __quota long")


def take_quota(df: DataFrame, quotas: dict[str, int], key: str, label_col: str = "label",
               seed: int = DEFAULT_SEED, purpose: str = "draw") -> DataFrame:
    """Keep exactly ``quotas[c]`` random rows of each class ``c``."""
    spark = df.sparkSession
    q = _quota_frame(spark, quotas, label_col)
    ranked = rank_within(df, [label_col], key, seed, purpose)
    return (ranked.join(F.broadcast(q), label_col)
                  .where(F.col("rank") <= F.col("__quota"))
                  .drop("rank", "__quota"))


def cap_per_class(df: DataFrame, cap: int, key: str = "col_pos", label_col: str = "label",
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """At most ``cap`` random rows per class, without replacement."""
    ranked = rank_within(df, [label_col], key, seed, "cap")
    return ranked.where(F.col("rank") <= F.lit(int(cap))).drop("rank")


def split_quotas(counts: dict[str, int], test_size: float = 0.2) -> dict[str, int]:
    """Exact training rows per class for a stratified split.

    ``n_test = ceil(test_size * n)``; class c gets ``floor(n_c * n_train / n)``
    training rows and the spare slots go to the largest remainders, ties to
    the class first in ascending order.  Integer arithmetic throughout.
    """
    n = sum(counts.values())
    k = len(counts)
    if n == 0:
        raise SplitError("cannot split an empty table")
    for label, n_c in counts.items():
        if n_c < 2:
            raise SplitError(f"class {label!r} has {n_c} sample(s); a stratified split needs 2")
    n_test = math.ceil(Fraction(str(test_size)) * n)
    n_train = n - n_test
    if n_train < k or n_test < k:
        raise SplitError(f"split sides ({n_train} train, {n_test} test) are smaller than {k} classes")
    train = {c: (n_c * n_train) // n for c, n_c in counts.items()}
    spare = n_train - sum(train.values())
    by_remainder = sorted(counts, key=lambda c: (-((counts[c] * n_train) % n), c))
    for c in by_remainder[:spare]:
        train[c] += 1
    return train


def stratified_split(df: DataFrame, key: str = "col_pos", label_col: str = "label",
                     test_size: float = 0.2, seed: int = DEFAULT_SEED, purpose: str = "split",
                     split_col: str = "split", names: tuple[str, str] = ("train", "test")) -> DataFrame:
    """Add ``split`` ('train'/'test') with exact per-class counts (one row per sample)."""
    counts = class_counts_local(df, label_col)
    quotas = split_quotas(counts, test_size)
    q = _quota_frame(df.sparkSession, quotas, label_col)
    ranked = rank_within(df, [label_col], key, seed, purpose)
    return (ranked.join(F.broadcast(q), label_col)
                  .withColumn(split_col, F.when(F.col("rank") <= F.col("__quota"), F.lit(names[0]))
                              .otherwise(F.lit(names[1])))
                  .drop("rank", "__quota"))


def assign_folds(df: DataFrame, folds: int, key: str = "col_pos", label_col: str = "label",
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold`` (1 to ``folds``) at random; a class's counts in two folds differ by at most one."""
    ranked = rank_within(df, [label_col], key, seed, "fold")
    return ranked.withColumn("fold", (F.pmod(F.col("rank") - 1, F.lit(folds)) + 1).cast("int")).drop("rank")


def balanced_quotas(counts: dict[str, int], limit: int | None) -> tuple[dict[str, int], int]:
    """Equal quota per class and the number of extra rows drawn from leftovers."""
    n = sum(counts.values())
    if limit is None or limit >= n:
        return dict(counts), 0
    k = len(counts)
    per = max(1, limit // k)
    quotas = {c: min(n_c, per) for c, n_c in counts.items()}
    return quotas, max(0, limit - sum(quotas.values()))


def balanced_sample(df: DataFrame, limit: int | None = None, key: str = "col_pos",
                    label_col: str = "label", seed: int = DEFAULT_SEED) -> DataFrame:
    """Equal quota per class, then a random top-up from the pooled leftovers."""
    counts = class_counts_local(df, label_col)
    quotas, extra = balanced_quotas(counts, limit)
    q = _quota_frame(df.sparkSession, quotas, label_col)
    ranked = (rank_within(df, [label_col], key, seed, "balanced")
              .join(F.broadcast(q), label_col))
    first = ranked.where(F.col("rank") <= F.col("__quota")).drop("rank", "__quota")
    if extra == 0:
        return first
    rest = ranked.where(F.col("rank") > F.col("__quota")).drop("rank", "__quota")
    pooled = rank_within(rest.withColumn("__all", F.lit(0)), ["__all"], key, seed, "topup",
                         n_buckets=1024)
    top = pooled.where(F.col("rank") <= F.lit(extra)).drop("rank", "__all")
    return first.unionByName(top)


def _lower_the_highest(heights: dict[str, int], units: int) -> dict[str, int]:
    """How much each height loses when single units come off the highest, ties in label order.

    All heights above some level fall to it; the units that remain come off the
    first labels at that level.
    """
    low, high = 0, max(heights.values(), default=0)
    while low < high:
        level = (low + high) // 2
        if sum(max(h - level, 0) for h in heights.values()) <= units:
            high = level
        else:
            low = level + 1
    cut = {label: max(h - low, 0) for label, h in heights.items()}
    at_level = sorted(label for label, h in heights.items() if h >= low > 0)
    for label in at_level[:units - sum(cut.values())]:
        cut[label] += 1
    return cut


def proportional_quotas(counts: dict[str, int], limit: int) -> dict[str, int]:
    """Quotas near each class's share of ``limit``, at least one row and at most the whole class.

    Rounding leaves a gap to ``min(limit, all rows)``.  Missing rows come from
    the classes with the most unused ones, excess rows from the largest quotas
    (which keep one row).
    """
    if limit is None or limit <= 0:
        raise ValueError("the sample size must be positive")
    total = sum(counts.values())
    shares = {label: min(size, max(1, size * limit // total)) for label, size in counts.items()}
    gap = min(limit, total) - sum(shares.values())
    if gap >= 0:
        more = _lower_the_highest({label: counts[label] - share for label, share in shares.items()}, gap)
        return {label: share + more[label] for label, share in shares.items()}
    less = _lower_the_highest({label: share - 1 for label, share in shares.items()}, -gap)
    return {label: share - less[label] for label, share in shares.items()}


def proportional_sample(df: DataFrame, limit: int = 3000, key: str = "col_pos",
                        label_col: str = "label", seed: int = DEFAULT_SEED) -> DataFrame:
    counts = class_counts_local(df, label_col)
    return take_quota(df, proportional_quotas(counts, limit), key, label_col, seed, "proportional")
