"""Survival and tissue tests against plain NumPy, on values made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from widelab.functions import pvalues
from widelab.operators import cohort, outcome
from widelab.plans import ingest
from widelab.sources import tables


def selected(p_values, rate=0.05):
    """Benjamini and Hochberg's rule, step by step."""
    ordered = sorted(p_values)
    passed = [p for k, p in enumerate(ordered, 1) if p <= rate * k / len(ordered)]
    return max(passed, default=-1)


def test_student_tail_matches_the_known_quantiles():
    t = [12.706204736, 2.570581836, 2.228138852, 3.169272673, 1.962339081, 0, 1]
    freedom = [1, 5, 10, 10, 1000, 7, 1]
    assert pvalues.student_tail(t, freedom) == pytest.approx([0.05, 0.05, 0.05, 0.01, 0.05, 1, 0.5], rel=1e-8)


def test_discoveries(spark):
    draw = np.random.default_rng(2)
    rows = [(family, float(p)) for family, power in (("a", 4), ("b", 1), ("c", 30)) for p in draw.random(60) ** power]
    rows += [("a", rows[0][1]), ("a", None), ("none", None)]
    found = pvalues.mark_discoveries(spark.createDataFrame(rows, "family string, p double"), "family", "p").collect()
    assert len(found) == len(rows)
    for r in found:
        limit = selected([p for family, p in rows if family == r["family"] and p is not None])
        assert r["significant"] == (None if r["p"] is None else r["p"] <= limit)
    assert {r["significant"] for r in found if r["family"] == "a"} == {True, False, None}


def log_rank(values):
    """(n_high, n_low, deaths_high, expected_high, chi2) for (value, days, event) rows."""
    median = np.median([v for v, *_ in values])
    high = [(days, event) for v, days, event in values if v > median]
    expected = variance = 0
    for day in {days for _, days, event in values if event}:
        n, h = sum(r[1] >= day for r in values), sum(days >= day for days, _ in high)
        d = sum(r[1] == day and r[2] == 1 for r in values)
        expected += d * h / n
        variance += d * (h / n) * (1 - h / n) * (n - d) / (n - 1) if n > 1 else 0
    deaths = sum(event for _, event in high)
    gap = deaths - expected if abs(deaths - expected) >= 1e-9 else 0
    return len(high), len(values) - len(high), deaths, expected, gap**2 / variance if variance else None


def test_survival(spark):
    draw = np.random.default_rng(4)
    rows = []
    for sample in range(150):
        label, days, event = "aab"[sample % 3], int(draw.integers(0, 40)), int(draw.integers(0, 2))
        if sample % 17 == 0:
            days, event = (None, event) if sample % 2 else (days, None)
        late = (days or 0) + draw.normal()
        values = {"follows": late, "ties": float(draw.integers(0, 3)), "flat": 1.0, "noise": draw.normal(),
                  "gaps": [None, math.nan, math.inf, draw.normal()][draw.integers(0, 4)], "none": None,
                  "single": 3.0 if sample == 1 else None}
        rows += [(label, f, v, days, event) for f, v in values.items()]
    cells = spark.createDataFrame(rows, "label string, feature string, value double, days int, event int")
    found = {(r["label"], r["feature"]): tuple(r)[2:] for r in outcome.survival_tests(cells).collect()}
    groups = {}
    for label, feature, v, days, event in rows:
        if None not in (v, days, event) and math.isfinite(v):
            groups.setdefault((label, feature), []).append((v, days, event))
    assert found.keys() == groups.keys()
    wanted = {key: log_rank(values) for key, values in groups.items()}
    tail = lambda chi2: math.erfc(math.sqrt(chi2 / 2))
    for (label, feature), row in found.items():
        chi2 = wanted[label, feature][-1]
        limit = selected([tail(w[-1]) for key, w in wanted.items() if key[0] == label and w[-1] is not None])
        assert row[:5] == pytest.approx(wanted[label, feature], abs=1e-9), (label, feature)
        assert row[5] == (None if chi2 is None else tail(chi2) <= limit)
    assert found["a", "follows"][5] and found["a", "flat"][4:] == (None, None)


def test_tissue_changes(spark):
    samples = spark.createDataFrame(
        [(5, "s1", "01", "a"), (3, "s1", "01", "a"), (4, "s1", "11", "a"), (9, "s2", "01", "a"), (8, "s3", "11", "a"),
         (1, "s4", "06", "a"), (2, "s4", "11", "a")], "col_pos long, subject_id string, sample_type string, label string")
    columns = outcome.pair_columns(outcome.tissue_pairs(samples))
    assert {tuple(r) for r in columns.select("subject_id", "col_pos", "side").collect()} == {("s1", 3, 1), ("s1", 4, -1)}

    draw = np.random.default_rng(5)
    rows, changes = [], {}
    for subject in range(24):
        label = "aab"[subject % 3]
        pairs = {"up": (900 + draw.random(), 90 + draw.random()), "noise": tuple(draw.random(2).tolist()), "equal": (7.0, 3.0),
                 "low": (1.5, [-1.0, None, math.inf, 2.0][subject % 4]), "one": (4.0, 1.0 if subject == 0 else None)}
        for feature, (tumour, normal) in pairs.items():
            rows += [(f"s{subject}", label, 1, feature, tumour), (f"s{subject}", label, -1, feature, normal)]
            if normal is not None and -1 < normal < math.inf:
                changes.setdefault((label, feature), []).append(math.log2(tumour + 1) - math.log2(normal + 1))
    cells = spark.createDataFrame(rows, "subject_id string, label string, side int, feature string, value double")
    found = {(r["label"], r["feature"]): tuple(r)[2:] for r in outcome.paired_changes(cells).collect()}
    swapped = outcome.paired_changes(cells.withColumn("side", -F.col("side"))).collect()
    assert found.keys() == changes.keys()
    for key, values in changes.items():
        differ = len(set(values)) > 1
        t = np.mean(values) / (np.std(values, ddof=1) / math.sqrt(len(values))) if differ else None
        assert found[key][:3] == pytest.approx((len(values), np.mean(values), t)), key
        assert (found[key][3] is None) == (not differ)
    assert found["a", "up"][3] and not found["a", "noise"][3]
    for r in swapped:
        n, mean, t, chosen = found[r["label"], r["feature"]]
        assert (r["n_pairs"], r["mean_change"], r["significant"]) == (n, pytest.approx(-mean), chosen)
        assert r["t"] == (None if t is None else pytest.approx(-t))


@pytest.fixture(scope="module")
def parts(spark, sf001):
    """Labelled header columns, and the matrix by column and cleaned name, both through pandas."""
    header = ingest.label_samples(spark, sf001).join(ingest.sample_type(spark, sf001).select("col_pos", "sample_type"), "col_pos")
    names = ingest.clean_feature_name(spark, sf001).toPandas().drop_duplicates(["feature_pos", "gene_id"])
    cells = tables.expression(spark, sf001).toPandas().merge(names, on=["feature_pos", "gene_id"])
    cells = cells[cells["feature"].notna() & ~cells["feature"].isin(["", "?"])]
    table = cells.astype({"value": float}).pivot_table(index="col_pos", columns="feature", values="value", aggfunc="mean")
    return header.toPandas().sort_values("col_pos"), table
