"""Preparation and model jobs on a small made-up study, against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from widelab.plans import ingest, modelling, preparation

from small_study import CONSTANT, DOUBLED, GAPPY, LABELS, NAMES, SIZES, study_values

@pytest.fixture(scope="module")
def wanted(spark, study):
    """Statistics of the training samples by NumPy."""
    split = preparation.stratified_split(spark, study).toPandas().sort_values("col_pos")
    assert split.groupby(["label", "split"]).size().unstack()["test"].to_dict() == {c: n // 5 for c, n in SIZES.items()}
    train = (split["split"] == "train").to_numpy()
    values = study_values()
    values[~np.isfinite(values)] = np.nan
    missing, median = np.isnan(values[train]).mean(axis=0), np.nanmedian(values[train], axis=0)
    filled = np.where(np.isnan(values), median, values)
    variance = filled[train].var(axis=0, ddof=1)
    kept = missing <= 0.2
    order = [i for i in np.argsort(-variance) if kept[i] and i != CONSTANT]
    z = (filled - filled[train].mean(axis=0)) / np.where(filled[train].std(axis=0) == 0, 1, filled[train].std(axis=0))
    return {"train": train, "missing": missing, "median": median, "filled": filled, "variance": variance, "kept": kept,
            "order": order, "z": z}


def grid(df, column):
    """A long table as samples x features."""
    return df.toPandas().pivot(index="col_pos", columns="feature", values=column)


def test_fitted_statistics(spark, study, wanted):
    stats = preparation.feature_statistics(spark, study).toPandas().set_index("feature").loc[NAMES]
    np.testing.assert_allclose(stats["missing_fraction"], wanted["missing"])
    np.testing.assert_allclose(stats["median"], wanted["median"], rtol=1e-6)
    assert stats["variance"].isna().tolist() == (~wanted["kept"]).tolist() and not wanted["kept"][GAPPY]
    np.testing.assert_allclose(stats["variance"][wanted["kept"]], wanted["variance"][wanted["kept"]], rtol=1e-6, atol=1e-9)
    kept = {r["feature"]: r["kept"] for r in preparation.missingness_filter(spark, study).collect()}
    assert kept == dict(zip(NAMES, wanted["kept"].tolist()))
    varied = {r["feature"] for r in preparation.variance_filter(spark, study).where("kept").collect()}
    assert varied == {NAMES[i] for i in wanted["order"]}
    top = preparation.top_variance_features(spark, study).orderBy("pos").collect()
    assert [r["feature"] for r in top] == [NAMES[i] for i in wanted["order"]]


def test_filled_and_scaled_values(spark, study, wanted):
    kept = [i for i in range(len(NAMES)) if wanted["kept"][i]]
    filled = grid(preparation.median_impute(spark, study), "value")
    np.testing.assert_allclose(filled[[NAMES[i] for i in kept]], wanted["filled"][:, kept], rtol=1e-6, atol=1e-6)
    scaled = grid(preparation.standardize(spark, study), "z")
    np.testing.assert_allclose(scaled[[NAMES[i] for i in wanted["order"]]], wanted["z"][:, wanted["order"]], atol=1e-5)
    rows = preparation.prepare_model_data(spark, study).toPandas().sort_values("col_pos")
    np.testing.assert_allclose(np.stack(rows["features"]), wanted["z"][:, wanted["order"]], atol=1e-5)
    assert (rows["class_idx"].to_numpy() == np.searchsorted(list(SIZES), LABELS)).all()


def test_matrices_without_a_split(spark, study):
    values = study_values()
    values[~np.isfinite(values)] = np.nan
    kept = [i for i in range(len(NAMES)) if np.isnan(values[:, i]).mean() <= 0.2]
    filled = np.where(np.isnan(values), np.nanmedian(values, axis=0), values)
    clean = grid(preparation.clean_matrix(spark, study), "value")
    varied = [i for i in kept if i != CONSTANT]
    assert list(clean.columns) == [NAMES[i] for i in varied]
    np.testing.assert_allclose(clean, filled[:, varied], rtol=1e-6, atol=1e-6)
    scaled = grid(preparation.eda_matrix(spark, study), "z")
    spread = filled.std(axis=0)
    np.testing.assert_allclose(scaled, ((filled - filled.mean(axis=0)) / np.where(spread == 0, 1, spread))[:, kept], atol=1e-5)


def test_report_weights_and_codes(spark, study, wanted):
    report = {r["item"]: r["value"] for r in preparation.cleaning_report(spark, study).collect()}
    assert report["original_genes"] == len(NAMES) and report["original_missing_values"] == (~np.isfinite(study_values())).sum()
    assert report["selected_top_variable_genes"] == len(wanted["order"])
    assert report["train_remaining_missing_values"] == report["test_remaining_missing_values"] == 0
    weights = {r["label"]: r["weight"] for r in preparation.class_weights(spark, study).collect()}
    assert weights == pytest.approx({c: 48 / (4 * 0.8 * n) for c, n in SIZES.items()})
    merged = ingest.merge_duplicate_features(spark, study).where(F.col("feature") == NAMES[DOUBLED]).toPandas()
    np.testing.assert_allclose(merged.sort_values("col_pos")["value"], study_values()[:, DOUBLED], atol=1e-5)


def test_ridge_regression_is_at_its_optimum(spark, study, wanted):
    prepared = preparation.prepared(spark, study)
    model = modelling.fitted(spark, prepared, "logreg_l2")
    table = modelling.coefficient_table(spark, study).toPandas().pivot(index="class", columns="feature", values="coef")
    coefs = table[[NAMES[i] for i in wanted["order"]]].to_numpy()
    scores = wanted["z"][:, wanted["order"]] @ coefs.T + model.interceptVector.toArray()
    probs = np.exp(scores - scores.max(axis=1, keepdims=True))
    probs /= probs.sum(axis=1, keepdims=True)
    scored = modelling.logreg_l2(spark, study).toPandas().sort_values("col_pos")
    np.testing.assert_allclose(np.stack(scored["probs"]), probs[~wanted["train"]], atol=1e-5)
    train, codes = wanted["train"], np.searchsorted(list(SIZES), LABELS)
    weight = np.array([train.sum() / (4 * (LABELS[train] == c).sum()) for c in LABELS[train]])
    error = (probs[train] - np.eye(4)[codes[train]]) * weight[:, None]
    gradient = error.T @ wanted["z"][train][:, wanted["order"]] / train.sum() + coefs / train.sum()
    assert np.abs(gradient).max() < 1e-3


def test_models_tell_clear_classes_apart(spark, study, wanted):
    scored = modelling.train_and_score_models(spark, study).toPandas()
    assert (scored.groupby("model").size() == (~wanted["train"]).sum()).all()
    np.testing.assert_allclose([sum(p) for p in scored["probs"]], 1)
    right = (scored["label"] == scored["predicted"]).groupby(scored["model"]).mean()
    assert right["majority"] == pytest.approx(4 / 12) and right.drop("majority").min() >= 0.8
