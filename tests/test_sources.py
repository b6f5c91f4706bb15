"""Delimited sources and sinks: small files built here, including odd rows."""

from __future__ import annotations

import gzip
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from widelab.operators import cohort as cohort_ops
from widelab.sources import delimited, sinks

# A made-up matrix: three sample columns, feature lines with NA tokens, NaN,
# infinities, a duplicate cleaned name and a name that cleans to '?'.
MATRIX = "\n".join([
    "gene_id\tPCSA-AA-0001-01A\tPCSA-AA-0002-01A\tpcsa_aa_0003-11A",
    "ABC1|101\t1.5\tNA\t2.0",
    "XYZ.2\tNaN\t-inf\t3",
    "?|7\t0\t0\t0",
    "ABC1|102\t2.5\t\tinf",
])

# Made-up clinical rows: subject column under another name, a repeated
# subject (first record wins) and a record without a type.
CLINICAL = "\n".join([
    " patient \tcancer_type\tgender",
    "PCSA-AA-0001\tpcsa-brnv\tF",
    "PCSA-AA-0002\t\tM",
    "PCSA-AA-0001\tKVDN\tF",
    "pcsa_aa_0003\tMrlc\tM",
])


@pytest.fixture()
def files():
    root = tempfile.mkdtemp(prefix="widelab-src-")
    plain = os.path.join(root, "matrix.tsv")
    with open(plain, "w") as fh:
        fh.write(MATRIX + "\n")
    packed = os.path.join(root, "matrix.tsv.gz")
    with gzip.open(packed, "wt") as fh:
        fh.write(MATRIX + "\n")
    clinical = os.path.join(root, "clinical.tsv")
    with open(clinical, "w") as fh:
        fh.write(CLINICAL + "\n")
    return plain, packed, clinical


def _cells(spark, path, chosen=None):
    rows = delimited.read_matrix_cells(spark, path, chosen).collect()
    return {(r["feature_pos"], r["col_pos"]): (r["gene_id"], r["value"]) for r in rows}


@pytest.mark.parametrize("which", [0, 1])
def test_matrix_header_plain_and_gzip(spark, files, which):
    header = delimited.read_matrix_header(spark, files[which]).orderBy("col_pos").collect()
    assert [(r["col_pos"], r["sample_col"]) for r in header] == [
        (0, "PCSA-AA-0001-01A"), (1, "PCSA-AA-0002-01A"), (2, "pcsa_aa_0003-11A")]


@pytest.mark.parametrize("which", [0, 1])
def test_matrix_cells_parse_tokens(spark, files, which):
    cells = _cells(spark, files[which])
    assert len(cells) == 12
    assert cells[(0, 0)] == ("ABC1|101", 1.5)
    assert cells[(0, 1)][1] is None
    assert math.isnan(cells[(1, 0)][1])
    assert cells[(1, 1)][1] == -math.inf
    assert cells[(3, 1)][1] is None
    assert cells[(3, 2)][1] == math.inf
    assert cells[(2, 0)] == ("?|7", 0.0)


def test_matrix_cells_only_chosen_columns(spark, files):
    cells = _cells(spark, files[0], chosen=[2, 0])
    assert {c for _, c in cells} == {0, 2}
    assert len(cells) == 8


def test_matrix_in_parts_reads_like_one_file(spark, files, tmp_path):
    lines = MATRIX.split("\n")
    for number, part in enumerate([[], lines[:1], lines[1:2], lines[2:]]):  # Spark lists larger files first
        with gzip.open(tmp_path / f"part-{number}.gz", "wt") as fh:
            fh.writelines(line + "\n" for line in part)
    whole, parts = (_cells(spark, path) for path in (files[0], str(tmp_path)))
    assert {k: str(v) for k, v in parts.items()} == {k: str(v) for k, v in whole.items()}  # NaN equals no NaN
    columns = [delimited.read_matrix_header(spark, path).select("col_pos", "sample_col").collect() for path in (files[0], str(tmp_path))]
    assert columns[0] == columns[1]


def test_header_with_one_field_is_an_error(spark):
    root = tempfile.mkdtemp(prefix="widelab-src-")
    path = os.path.join(root, "bad.tsv")
    with open(path, "w") as fh:
        fh.write("gene_id\nA\n")
    with pytest.raises(delimited.SourceError):
        delimited.read_matrix_header(spark, path)


def test_clinical_file_columns_found_and_first_record_wins(spark, files):
    clinical = delimited.read_clinical_file(spark, files[2])
    assert "patient" in clinical.columns
    labels = cohort_ops.subject_labels(clinical).orderBy("subject_id").collect()
    assert [(r["subject_id"], r["label"]) for r in labels] == [
        ("PCSA-AA-0001", "BRNV"), ("PCSA-AA-0003", "MRLC")]


def test_csv_and_json_sinks_round_trip(spark):
    # Made-up report rows with a NULL, unicode text and an extreme double.
    df = spark.createDataFrame([("a", 1.0), ("β-ñ", None), ("big", 1e300)], "item string, value double")
    root = tempfile.mkdtemp(prefix="widelab-sink-")
    for write in (sinks.write_csv, sinks.write_json):
        first = write(df, os.path.join(root, write.__name__)).collect()
        assert sorted(first, key=str) == sorted(df.collect(), key=str)
        again = write(df.where(F.col("item") != "a"), os.path.join(root, write.__name__))
        assert again.count() == 2


@pytest.mark.parametrize("chosen", [None, [0, 2]])
def test_matrix_lines_are_not_split_for_every_cell(spark, tmp_path, chosen):
    (tmp_path / "m.tsv").write_text("gene_id\tA\tB\tC\nG1\t1\t2\t3\nG2\t4\t\t6\n")
    cells = delimited.read_matrix_cells(spark, str(tmp_path / "m.tsv"), chosen)
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    per_cell, explode, _ = plan.partition("Generate")
    assert explode and "split(" not in per_cell
    assert cells.count() == 2 * len(chosen or "ABC")
