"""Line dedup, whitening and conversation repair against plain Python and NumPy versions, on made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from widelab.llm import lines, repair, whitening

SPACE = " \t\n\x0b\x0c\r"


def plain_line_dedup(texts: list[str | None], least: int) -> list[tuple[str, int, int]]:
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(SPACE))

    split = [(t or "").split("\n") for t in texts]
    found = Counter(k for rows in split for k in {key(line) for line in rows})
    out = []
    for rows in split:
        kept = [line for line in rows if not key(line) or found[key(line)] < least]
        out.append(("\n".join(kept), len(rows), len(rows) - len(kept)))
    return out


def test_line_dedup(spark):
    pick = random.Random(5)
    pool = ["Share this", " share THIS\t", "ÄRGER", "ärger", "", "  ", "a.b", "x" * 5000, *[f"line {i}" for i in range(40)]]
    texts = [None, "", "\n", "share this\n" * 3000, *["\n".join(pick.choices(pool, k=pick.randint(1, 12))) for _ in range(150)]]
    texts += texts[-3:]  # repeated rows
    keys = [None, None, *range(len(texts) - 5), *range(len(texts) - 8, len(texts) - 5)]
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in zip(keys, texts)], "doc_id long, text string, dropped string, key long")
    found = lines.drop_common_lines(rows, least_documents=10).collect()
    wanted = [(k, *row) for k, row in zip(keys, plain_line_dedup(texts, 10))]
    assert Counter(tuple(r) for r in found) == Counter(wanted)
    assert any(r["n_dropped"] for r in found) and lines.drop_common_lines(rows.limit(0)).count() == 0


def test_line_runs_drop_what_earlier_batches_hold(spark):
    runs = lines.LineRuns(spark, least_documents=1)
    for batch in ("a b", "b c", "c d", "a e", "f"):
        runs.add(spark.createDataFrame([([ord(x) for x in batch.split()],)], "keys array<long>"))
    assert sorted(level for level, _ in runs.runs) == [0, 1]
    merged = spark.read.parquet(*[path for _, path in runs.runs])
    assert sorted(map(tuple, merged.collect())) == [(ord(x), 1) for x in "abcdef"]  # each once: later batches added only new lines
    again = lines.LineRuns(spark, 1, tuple(runs.runs))  # a later session goes on with the written runs
    assert again.common().count() == 6


def test_refined_eigenvectors_with_clusters():
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((30, 30)))[0]
    for values in ([9.0] * 3 + [5, 5 + 1e-8, 5 - 1e-5] + list(range(1, 25)), [2.0] * 30, [1e6] + [1e-3] * 29, [0.0] * 30):
        matrix = (basis * np.array(values)) @ basis.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.refined_eigen(matrix)
        assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-15 * max(max(values), 1)
        assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-15
        assert np.allclose(found.astype(float), sorted(values, reverse=True), atol=1e-9)


def test_whitening(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((300, 12)) * np.linspace(1, 3, 12)).astype(np.float32).astype(float).tolist()
    vectors += vectors[:5]
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows = spark.createDataFrame([(i if i else None, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>")
    found = {(r["vec_id"], r["component"]): r for r in whitening.whitened_components(rows).collect()}
    x = [[int(np.floor(1024 * c)) + 100_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    centred = np.array(x) - np.array(sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 8 * n
    for component in range(1, 9):
        wanted = centred @ axes[:, -component] / np.sqrt(values[-component])
        got = np.array([found[i or None, component]["whitened"] for i in range(n)])
        assert np.allclose(got * np.sign(got @ wanted), wanted, atol=1e-9)
        assert found[3, component]["explained"] == pytest.approx(values[-component] / values.sum())
    assert all(found[i or None, 1]["deviation"] == sum((n * c - s) ** 2 for c, s in zip(x[i], sums)) for i in range(n))
    assert found[3, 1]["n"] == n and found[3, 1]["identity_error"] < 1e-12
    assert whitening.whitened_components(rows.where("vec_id > 400")).count() == 0
    flat = whitening.whitened_components(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0])], rows.schema)).collect()
    assert [(r["whitened"] is None, r["explained"]) for r in sorted(flat, key=lambda r: r["component"])] == [(False, 1)] * 2 + [(True, 0)] * 2


def cheapest_by_search(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """All edits by rising cost, then by their initials, until the roles are in order."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, row, roles = heapq.heappop(heap)
        if row == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (row, roles) in seen:
            continue
        seen.add((row, roles))
        if row < len(turns):
            initial, fault = turns[row]
            heapq.heappush(heap, (cost + 2, audit + "D", row + 1, roles))
            if fault < 2:
                heapq.heappush(heap, (cost + 5 * fault, audit + "K", row + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + 1 + 5 * fault, audit + "R", row + 1, roles + role))
        if len(roles) < len(turns) + 2:
            for role in "ua":
                heapq.heappush(heap, (cost + 5, audit + "I", row, roles + role))


def plain_report(rows: list[tuple]) -> tuple:
    """What a conversation's report must be, for (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        last = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = cheapest_by_search([(r[:1] or " ", repair.FAULTS[f]) for (_, r, _), f in zip(rows, faults)])
    out, left, before = [], iter(rows), ""
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            role = role if edit == "K" else "assistant" if before == "u" else "user"
            before = role[:1]
            out.append(f"{role}:{text}")
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def test_conversation_repair(spark):
    # Made up: short chats with every kind of damage, null turns, roles and ids, and odd role names.
    pick = random.Random(8)
    chats = {}
    for conversation in [None, *range(120)]:
        turns = sorted(pick.choices([None, *range(9)], k=pick.randint(1, 6)), key=lambda t: (t is not None, t or 0))
        chats[conversation] = [(t, pick.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                                pick.choice(["Yes.", "No!", "and then", " \t", "", "Why?", "So. ", "Ünd"])) for t in turns]
    rows = [(c, t, r or None, x or None, "y") for c, chat in chats.items() for t, r, x in chat]
    pick.shuffle(rows)
    edits = repair.edit_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copy string"))
    found = {r["conv_id"]: tuple(r[c] for c in REPORT) for r in repair.conversation_reports(edits).collect()}
    order = lambda turn: (turn[0] is not None, turn[0] or 0, turn[1], turn[2])
    assert found == {c: plain_report(sorted(chat, key=order)) for c, chat in chats.items()}


def test_long_conversation_is_solved_in_blocks():
    pick = random.Random(9)
    for length in (0, 1, 50, repair.BLOCK, 3 * repair.BLOCK + 7):
        turns = [(pick.choice(["system", "user", "assistant", "tool"]), pick.choice(["", "", "", "truncated", "blank"])) for _ in range(length)]
        conversation = repair._Conversation(1)
        found = [e for i, (role, fault) in enumerate(turns) for e in conversation.add(i, role, str(i), fault)]
        found += conversation.end()
        whole = repair.cheapest_edits("".join(r[0] + str(repair.FAULTS[f]) for r, f in turns))
        assert "".join(e[2] for e in found) == whole[1]
        assert [e[4] for e in found if e[4] is not None] == list(range(length))
