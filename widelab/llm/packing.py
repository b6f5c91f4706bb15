"""Packing of tokenised documents into training sequences by cutting-stock column generation.

Documents are cut into pieces of a whole sequence and a rest.  The rests are a
cutting-stock problem over the histogram of their lengths: a linear program
chooses how often to use each pattern of lengths that fits a sequence, and a
knapsack dynamic program prices new patterns until none improves it.  Patterns
are rounded down, the few rests left over are packed best-fit, and the ranked
pieces of each length take the places the patterns hold for them.  Short pieces
need no program: those of one length fill sequences of their own.  The driver
sees the histogram and the patterns only; both are bounded by the sequence length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from widelab.llm.shard import number_rows
from widelab.llm.store import stored
from widelab.llm.tokens import encoder

SEQUENCE_TOKENS = 1024
#: Pieces up to this length are packed by their true length, with others of it.
SHORT = 64
#: Longer ones are rounded up to a multiple of the step (second) of the first limit (first) that holds them.
STEPS = ((128, 4), (256, 8), (SEQUENCE_TOKENS, 16))
#: The linear program measures lengths in units of so many tokens; all steps are multiples of it.
UNIT = 4
_TEXTS_AT_ONCE = 2000
#: The linear program stops when its sequences exceed the lower bound by at most this share.
GAP = 1e-3
PIVOTS_PER_SIZE = 20


def _best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits the capacity (unbounded knapsack)."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = sizes <= room
        worth = np.where(fits, values + best[np.where(fits, room - sizes, 0)], -np.inf)
        i = int(np.argmax(worth))
        best[room], taken[room] = (worth[i], i) if worth[i] > best[room - 1] else (best[room - 1], -1)
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return float(best[capacity]), pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often the linear program uses each, for ``demand`` pieces of each size."""
    basis = np.diag((capacity // sizes).astype(float))
    demand = demand + 1e-4 * np.arange(1, len(sizes) + 1) / len(sizes)  # distinct ratios: no cycling between equal ones
    bound = demand @ sizes / capacity
    inverse, used = np.diag(1 / np.diag(basis)), demand / np.diag(basis)
    for pivot in range(1, PIVOTS_PER_SIZE * len(sizes) + 1):  # every basis is a valid plan; pivots only improve it
        value, column = _best_pattern(inverse.sum(axis=0), sizes, capacity)
        bound = max(bound, used.sum() / max(value, 1))
        if used.sum() <= (1 + GAP) * bound or value <= 1 + 1e-6:
            break
        step = inverse @ column
        ratios = np.where(step > 1e-7, used / np.where(step > 1e-7, step, 1), np.inf)
        leaves = int(np.argmax(np.where(ratios <= ratios.min() + 1e-9, step, 0)))  # the safest pivot of equal ratios
        basis[:, leaves] = column
        if pivot % 50 == 0:  # a fresh inverse keeps rounding errors small
            inverse = np.linalg.inv(basis)
        else:
            row = inverse[leaves] / step[leaves]
            inverse = inverse - np.outer(step, row)
            inverse[leaves] = row
        used = np.maximum(inverse @ demand, 0)
    return basis, np.maximum(np.linalg.solve(basis, demand), 0)


def plan_places(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs of places (size, first_rank, count, first_sequence, per_sequence) for all pieces of each size in tokens.

    The piece of rank r in a run goes to sequence first_sequence + (r - first_rank) div per_sequence.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    demand = np.array([histogram[s] for s in sizes])
    short = int(np.searchsorted(sizes, SHORT, side="right"))
    patterns, used = np.diag(capacity // sizes), demand / (capacity // sizes)
    if short < len(sizes):
        patterns[short:, short:], used[short:] = solve_patterns(sizes[short:] // UNIT, demand[short:].astype(float), capacity // UNIT)
    runs, ranks, sequence = [], np.zeros(len(sizes), dtype=np.int64), 0

    def place(pattern: Counter, times: int) -> None:
        nonlocal sequence
        for i, each in pattern.items():
            runs.append((int(sizes[i]), int(ranks[i]), times * each, sequence, each))
            ranks[i] += times * each
        sequence += times

    for pattern, times in zip(patterns.T.astype(int), np.floor(used + 1e-6).astype(int)):
        pattern = Counter({i: int(pattern[i]) for i in np.flatnonzero(pattern)})
        times = min([int(times), *((demand[i] - ranks[i]) // n for i, n in pattern.items())])
        if times > 0:
            place(pattern, int(times))
    open_sequences: list[tuple[int, Counter]] = []
    for i in range(len(sizes) - 1, -1, -1):  # what rounding left over, longest first
        for _ in range(int(demand[i] - ranks[i])):
            fitting = [k for k, (room, _) in enumerate(open_sequences) if room >= sizes[i]]
            k = min(fitting, key=lambda k: open_sequences[k][0], default=None)
            if k is None:
                k = len(open_sequences)
                open_sequences.append((capacity, Counter()))
            room, pattern = open_sequences[k]
            pattern[i] += 1
            open_sequences[k] = (room - int(sizes[i]), pattern)
    for _, pattern in open_sequences:
        place(pattern, 1)
    return runs


def cut_into_pieces(documents: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces (doc_id, start, length, ids_crc32, doc_tokens) of each document's ids and a closing id 0."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer_dir)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                rows = []
                for key, ids in zip(part.column(0).to_pylist(), ids_of.encode(part.column(1))):
                    ids += bytes(4)
                    total = len(ids) // 4
                    rows += [(key, start, min(length, total - start), zlib.crc32(ids[4 * start:4 * (start + length)]), total)
                             for start in range(0, total, length)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with ``sequence_id`` and ``offset``; each sequence holds at most ``length`` tokens.

    ``length`` is a multiple of the largest step, 16.  Null and empty texts are
    documents of the closing id alone.  Repeated rows are packed each for itself;
    null ids stay null.  An empty table gives no pieces.  Columns other
    than doc_id and text are ignored.
    """
    spark = documents.sparkSession
    pieces = stored(cut_into_pieces(documents, tokenizer_dir or os.environ["TOKENIZER_DIR"], length), "pieces")
    step = F.when(F.col("length") <= SHORT, 1)
    for limit, tokens in STEPS[:-1]:
        step = step.when(F.col("length") <= limit, tokens)
    step = step.otherwise(STEPS[-1][1])
    ranked, _ = number_rows(pieces.withColumn("_size", (F.ceil(F.col("length") / step) * step).cast("int")), ["_size", "doc_id", "start", "ids_crc32"], "_rank")
    histogram = {r["_size"]: r["n"] for r in ranked.groupBy("_size").agg(F.count(F.lit(1)).alias("n")).collect()}
    first, before = {}, 0
    for size in sorted(histogram):
        first[size], before = before, before + histogram[size]
    runs = [(size, rank + first[size], rank + first[size] + count, sequence, each)
            for size, rank, count, sequence, each in plan_places(histogram, length)]
    places = spark.createDataFrame(runs, "_of int, _from long, _to long, _sequence long, _each long")
    placed = ranked.join(F.broadcast(places), (F.col("_size") == F.col("_of")) & (F.col("_rank") >= F.col("_from"))
                         & (F.col("_rank") < F.col("_to")))
    sequence = (F.col("_sequence") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))).cast("long")
    earlier = Window.partitionBy("sequence_id").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("sequence_id", sequence)
            .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))
