"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A conversation is mended when its roles read ``(s?(ua)+)?`` by their initials: a
system turn at most, then user and assistant in turn.  Edits and their costs:
(K)eep a turn 0, (R)e-role it to user or assistant 1, (D)elete it 2, (I)nsert an
empty user or assistant turn 5.  Blank and repeated turns must go; a truncated
turn that stays costs 5 more.  The cheapest edits are found by depth-first
branch and bound, and of equally cheap ones those whose initials sort first.

Turns are sorted by Spark and streamed through the tasks.  A conversation is
solved in blocks of turns, each for every state the text before may leave it in;
edits are given out once all remaining solutions agree on them.  So the length
of a conversation does not bound what a task holds in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
BLOCK = 256
OUT_ROWS, OUT_CHARS = 2000, 8_000_000
SPACE = " \t\n\x0b\x0c\r"
#: States by what the repaired turns so far end with: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
WHOLE = frozenset({NOTHING, ASSISTANT})
#: The state that a kept turn leads to, by state and initial.
LEGAL = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
FAULTS = {"": 0, "truncated": 1, "blank": 2, "duplicate": 2}
EMPTY_SHA256 = hashlib.sha256().hexdigest()
EDIT_FIELDS = [("place", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("turn", pa.int64()),
               ("role", pa.string()), ("repaired_role", pa.string()), ("text", pa.string())]
REPORT_FIELDS = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
    ("repaired_sha256", pa.string()), ("audit", pa.string())]


def _due(state: int) -> int:
    """The state after the user or assistant turn that is due."""
    return ASSISTANT if state == USER else USER


def _moves(turns: str, row: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edit, cost, next row and next state; a turn is two characters: its initial and its fault's number."""
    if 2 * row < len(turns):
        initial, fault = turns[2 * row], int(turns[2 * row + 1])
        yield "D", DELETE, row + 1, state
        if fault < 2:
            if (state, initial) in LEGAL:
                yield "K", KEEP + TRUNCATED * fault, row + 1, LEGAL[state, initial]
            yield "R", REROLE + TRUNCATED * fault, row + 1, _due(state)
    yield "I", INSERT, row, _due(state)


def _lower_bounds(turns: str, ends: frozenset[int]) -> list[list[float]]:
    """Least cost from each row and state to one of the ``ends`` behind the last row."""
    after = [0.0 if state in ends else float("inf") for state in range(4)]
    bounds = []
    for row in range(len(turns) // 2, -1, -1):
        here = after if 2 * row == len(turns) else [
            min(cost + after[to] for _, cost, at, to in _moves(turns, row, state) if at > row) for state in range(4)]
        for _ in range(2):  # two insertions lead to every state that insertions can reach
            here = [min(cost, INSERT + here[_due(state)]) for state, cost in enumerate(here)]
        bounds.append(here)
        after = here
    return bounds[::-1]


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: str, start: int = NOTHING, ends: frozenset[int] = WHOLE) -> tuple[float, str, int] | None:
    """Cost, initials and last state of the cheapest edits from ``start`` to one of the ``ends``; None if there are none."""
    bounds = _lower_bounds(turns, ends)
    if bounds[0][start] == float("inf"):
        return None
    best: tuple[float, str, int] = (float("inf"), "", start)
    dominant: dict[tuple[int, int], tuple[float, str]] = {}
    stack = [(0, start, 0.0, "")]
    while stack:
        row, state, cost, audit = stack.pop()
        # A prefix can't win if its bound is above the best cost, or equal to it while its edits sort behind.
        if (cost + bounds[row][state], audit) >= best[:2] or (cost, audit) >= dominant.get((row, state), (float("inf"), "")):
            continue
        dominant[row, state] = cost, audit
        if 2 * row == len(turns) and state in ends:
            best = cost, audit, state
            continue
        steps = [(cost + price + bounds[at][to], edit, at, to, cost + price) for edit, price, at, to in _moves(turns, row, state)]
        # The most promising step is taken first, so the first whole solution is a good one.
        stack += [(at, to, spent, audit + edit) for _, edit, at, to, spent in sorted(steps, reverse=True)]
    return best


class _Conversation:
    """Edits of one conversation's turns, which arrive in order."""

    def __init__(self, key: object):
        self.key = key
        self.block: list[str] = []
        self.waiting: list[tuple] = []  # turns whose edits are not settled yet
        self.state, self.place = NOTHING, 0
        self.open: dict[int, tuple[float, str]] = {NOTHING: (0.0, "")}

    def add(self, turn: object, role: str, text: str, fault: str) -> Iterator[tuple]:
        self.waiting.append((turn, role, text, fault))
        self.block.append((role[:1] or " ") + str(FAULTS[fault]))
        if len(self.block) == BLOCK:
            yield from self._solve([frozenset({state}) for state in range(4)])

    def end(self) -> Iterator[tuple]:
        yield from self._solve([WHOLE])
        yield from self._settle(min(self.open.values())[1])

    def _solve(self, targets: list[frozenset[int]]) -> Iterator[tuple]:
        turns, self.block = "".join(self.block), []
        found: dict[int, tuple[float, str]] = {}
        for start, (cost, audit) in self.open.items():
            for ends in targets:
                if edits := cheapest_edits(turns, start, ends):
                    found[edits[2]] = min(found.get(edits[2], (float("inf"), "")), (cost + edits[0], audit + edits[1]))
        agreed = commonprefix([audit for _, audit in found.values()])
        self.open = {state: (cost, audit[len(agreed):]) for state, (cost, audit) in found.items()}
        yield from self._settle(agreed)

    def _settle(self, audit: str) -> Iterator[tuple]:
        done = 0
        for edit in audit:
            turn, role, text, fault = (None, None, "", None) if edit == "I" else self.waiting[done]
            done += edit != "I"
            repaired = None
            if edit != "D":
                self.state = LEGAL[self.state, role[:1]] if edit == "K" else _due(self.state)
                repaired = role if edit == "K" else "user" if self.state == USER else "assistant"
            yield self.key, self.place, edit, fault, turn, role, repaired, text
            self.place += 1
        del self.waiting[:done]


def _streamed(change: Callable[[Iterator[tuple]], Iterator[tuple]], fields: list[tuple[str, pa.DataType]],
              batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``change`` over the rows of all batches; its rows lead with the input's first column and end with their longest text."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([first.schema.field(0), *fields])
    held, chars = [], 0
    whole = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
    for row in change(r for batch in chain([first], batches) for r in zip(*(column.to_pylist() for column in batch.columns))):
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) >= OUT_ROWS or chars > OUT_CHARS:
            yield whole()
            held, chars = [], 0
    if held:
        yield whole()


def _edits(turns: Iterator[tuple]) -> Iterator[tuple]:
    for key, rows in groupby(turns, key=itemgetter(0)):
        conversation = _Conversation(key)
        for _, turn, role, text, _, fault in rows:
            yield from conversation.add(turn, role, text, fault)
        yield from conversation.end()


def edit_turns(turns: DataFrame) -> DataFrame:
    """One row per edit of ``turns(conv_id, turn, role, text)``.

    Columns: ``conv_id``, ``place`` (from 0), ``edit`` (K, R, D or I), ``fault``
    (blank, duplicate, truncated or empty), ``turn``, ``role`` (as it was),
    ``repaired_role`` (null if deleted) and ``text``.  Turns are taken by ``turn``
    with nulls first, then by role and text.  Null roles and texts count as empty;
    null ids are one conversation.  Columns other than these are left out.
    """
    stripped = F.btrim("text", F.lit(SPACE))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    # Windows within a conversation need no other shuffle than the one by conversation.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("copy", F.row_number().over(same)).select(
        "conv_id", "turn", "role", "text", "copy",
        F.when(stripped == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("").alias("fault"))
    key_type = turns.schema["conv_id"].dataType.simpleString()
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text", "copy").mapInArrow(
        partial(_streamed, _edits, EDIT_FIELDS),
        f"conv_id {key_type}, place long, edit string, fault string, turn long, role string, repaired_role string, text string")


def _reports(edits: Iterator[tuple]) -> Iterator[tuple]:
    prices = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
    for key, rows in groupby(edits, key=itemgetter(0)):
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        digest, audit = hashlib.sha256(), []
        last = before = None
        gaps = illegal = cost = repaired = 0
        for _, _, edit, fault, turn, role, new_role, text in rows:
            audit.append(edit)
            cost += prices[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit != "I":
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
            if turn is not None:
                gaps += 0 if last is None else max(turn - last - 1, 0)
                last = turn
            if new_role is not None:
                digest.update(("\n" * (repaired > 0) + f"{new_role}:{text}").encode("utf-8", "surrogatepass"))
                repaired += 1
        yield key, gaps, *faults.values(), illegal, cost, digest.hexdigest(), "".join(audit)


def conversation_reports(edits: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation of ``edit_turns``, and the hash of its repaired turns.

    ``gaps`` counts the numbers missing between a conversation's turns, ``illegal``
    the neighbours that were out of order before the repair.  ``repaired_sha256``
    is over ``role:text`` of the repaired turns, joined by newlines.
    """
    key_type = edits.schema["conv_id"].dataType.simpleString()
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        partial(_streamed, _reports, REPORT_FIELDS),
        f"conv_id {key_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "repaired_sha256 string, audit string")
