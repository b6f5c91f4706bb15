"""A small made-up study: four classes, clear signals, and gaps, repeats and odd values among the features."""

from __future__ import annotations

import datetime

import numpy as np

SIZES = {"AAC": 15, "BBC": 15, "CCC": 20, "DDC": 10}
LABELS = np.array([c for c, n in SIZES.items() for _ in range(n)])
NAMES = [f"G{i:02d}" for i in range(30)]
GAPPY, CONSTANT, DOUBLED, INFINITE = 3, 4, 5, 6


def study_values() -> np.ndarray:
    """Samples x features as the loader should see them; gaps are NaN."""
    rng = np.random.default_rng(8)
    values = rng.standard_normal((len(LABELS), len(NAMES))) * np.linspace(0.5, 3, len(NAMES))
    for k, label in enumerate(SIZES):
        values[LABELS == label, 10 + k] += 12
    values[rng.random(values.shape) < 0.03] = np.nan
    values[:30, GAPPY] = np.nan
    values[:, CONSTANT] = 7
    values[:, DOUBLED] = np.round(np.nan_to_num(values[:, DOUBLED]), 1)
    values[0, INFINITE] = np.inf
    return values.astype(np.float32).astype(float)


def delivery(column: int) -> datetime.datetime:
    """The last class comes late as a whole, and so does every fourth sample of the others."""
    late = LABELS[column] == list(SIZES)[-1] or column % 4 == 0
    return datetime.datetime(2026 if late else 2025, 1 + column % 3, 15, tzinfo=datetime.timezone.utc)


def write_study(spark, folder: str) -> None:
    values = study_values()
    cells = [(f"{name}|{i}", i, c, None if np.isnan(v) else float(v))
             for i, name in enumerate(NAMES) for c, v in enumerate(values[:, i]) if i != DOUBLED]
    for step, row in ((-0.5, DOUBLED), (0.5, 99)):  # one name on two rows; their mean counts
        cells += [(f"{NAMES[DOUBLED]}|{row}", row, c, float(v) + step) for c, v in enumerate(values[:, DOUBLED])]
    patients = [f"PCSA-AA-{c:04d}" for c in range(len(LABELS))]
    for name, rows, schema in (
            ("expression", cells, "gene_id string, feature_pos int, col_pos long, value float"),
            ("matrix_columns", [(c, f"{p}-01A-11R-AAAA-07", delivery(c)) for c, p in enumerate(patients)],
             "col_pos long, sample_col string, delivered_at timestamp"),
            ("clinical", [(c, p, str(LABELS[c])) for c, p in enumerate(patients)],
             "row_pos long, bcr_patient_barcode string, type string"),
            ("cohorts", [(c, c, ["20"]) for c in SIZES], "code string, full_name string, presets array<string>")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
