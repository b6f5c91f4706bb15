"""The stored labelled matrix, quotas, nearest-neighbour ties and missing label columns."""

from __future__ import annotations

import os

import numpy as np
import pytest

from widelab.operators import embed, matrix, sampling
from widelab.operators.cohort import CohortError, subject_labels
from widelab.sources import tables


def one_at_a_time(counts, limit):
    n = sum(counts.values())
    quotas = {c: min(k, max(1, k * limit // n)) for c, k in counts.items()}
    while sum(quotas.values()) < min(limit, n):
        quotas[min(quotas, key=lambda c: (quotas[c] - counts[c], c))] += 1
    while sum(quotas.values()) > limit and max(quotas.values()) > 1:
        quotas[min(quotas, key=lambda c: (-quotas[c], c))] -= 1
    return quotas


def test_proportional_quotas_equal_single_steps():
    rng = np.random.default_rng(3)
    for _ in range(500):
        counts = {f"c{i}": int(n) for i, n in enumerate(rng.integers(1, 30, rng.integers(1, 9)))}
        limit = int(rng.integers(1, 90))
        assert sampling.proportional_quotas(counts, limit) == one_at_a_time(counts, limit)


def test_neighbours_break_ties_by_position(spark):
    rows = [(i, [0.0, 0.0] if i == 40 else [float(np.cos(i % 4 * np.pi / 2)), float(np.sin(i % 4 * np.pi / 2))])
            for i in range(41)]
    graph = embed.knn_graph(spark.createDataFrame(rows, "col_pos long, coords array<double>"), k=3, block_rows=100)
    assert [r["neighbor"] for r in graph.where("col_pos = 40").orderBy("rank").collect()] == [0, 1, 2]


def sources(spark, folder, values):
    """A made-up study of two samples and two features; the second cell row has no feature id."""
    cells = [("A|1", 1, c, values[c]) for c in (0, 1)] + [(None if c else "B|2", 2, c, 5.0) for c in (0, 1)]
    header = [(c, f"PCSA-AA-000{c}-01A-11R-AAAA-07") for c in (0, 1)]
    clinical = [(c, f"PCSA-AA-000{c}", "CADM") for c in (0, 1)]
    for name, rows, schema in (
            ("expression", cells, "gene_id string, feature_pos int, col_pos long, value float"),
            ("matrix_columns", header, "col_pos long, sample_col string"),
            ("clinical", clinical, "row_pos long, bcr_patient_barcode string, type string")):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("expression", "matrix_columns", "clinical")]


def test_stored_matrix_follows_its_source_and_is_whole(spark, tmp_path):
    load = lambda values: {(r["col_pos"], r["feature"]): r["value"] for r in matrix.load_labelled_matrix(
        *sources(spark, str(tmp_path / "in"), values), cache_dir=str(tmp_path / "cache")).collect()}
    first = load([1.0, 2.0])
    assert len(first) == 4 and sorted(v for v in first.values() if v is not None) == [1.0, 2.0, 5.0]
    assert sorted(v for v in load([10.0, 20.0]).values() if v is not None) == [5.0, 10.0, 20.0]


def test_failed_load_leaves_no_copy(spark, tmp_path):
    expression, header, clinical = sources(spark, str(tmp_path / "in"), [1.0, 2.0])
    with pytest.raises(matrix.MatrixError):
        matrix.load_labelled_matrix(expression.where("col_pos = 0"), header, clinical, cache_dir=str(tmp_path / "cache"))
    whole = matrix.load_labelled_matrix(expression, header, clinical, cache_dir=str(tmp_path / "cache"))
    assert whole.select("col_pos").distinct().count() == 2


def test_label_file_without_label_column_is_an_error(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(0, "PCSA-AA-0000")], "row_pos long, bcr_patient_barcode string").write.parquet(
        os.path.join(folder, "clinical.parquet"))
    with pytest.raises(CohortError):
        subject_labels(tables.clinical(spark, folder))
