"""Jobs over the small study that no other test runs, against plain NumPy and counts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from widelab.plans import embedding, evaluating, ingest, modelling, preparation, profiling, study as study_plans

from small_study import LABELS, NAMES, SIZES, delivery, study_values


@pytest.fixture(scope="module")
def known():
    """The study's values with NaN for NULL only."""
    return study_values()


def items(df):
    return {r["item"]: r["value"] for r in df.collect()}


def test_cohort_and_labels(spark, study):
    everyone = dict(enumerate(LABELS))
    for job in (ingest.build_cohort, ingest.align_labels, ingest.filter_classes):
        rows = job(spark, study).collect()
        assert {r["col_pos"]: r["label"] for r in rows} == everyone and len(rows) == len(LABELS)
    some = ingest.filter_classes(spark, study, ["aac", "DDC "]).collect()
    assert {r["label"] for r in some} == {"AAC", "DDC"} and len(some) == 25
    codes = [(r["class_idx"], r["label"]) for r in preparation.encode_labels(spark, study).orderBy("class_idx").collect()]
    assert codes == list(enumerate(SIZES))


def test_summaries(spark, study, known):
    gaps = np.isnan(known)
    assert items(profiling.dataset_summary(spark, study)) == pytest.approx(
        {"n_samples": 60, "n_genes": 30, "n_classes": 4, "missing_values": gaps.sum(), "missing_fraction": gaps.mean()})
    report = items(profiling.missing_value_report(spark, study))
    assert report == pytest.approx({
        "n_values": gaps.size, "missing_values": gaps.sum(), "missing_fraction": gaps.mean(),
        "genes_with_any_missing": gaps.any(axis=0).sum(), "genes_with_>20pct_missing": (gaps.mean(axis=0) > 0.2).sum(),
        "samples_with_any_missing": gaps.any(axis=1).sum(), "max_gene_missing_fraction": gaps.mean(axis=0).max(),
        "max_sample_missing_fraction": gaps.mean(axis=1).max()})
    counts = [(r["cancer_type"], r["n_samples"], r["sample_percent"]) for r in profiling.class_counts(spark, study).collect()]
    assert counts == [(c, n, round(100 * n / 60, 2)) for c, n in SIZES.items()]
    bins = profiling.value_histogram(spark, study).orderBy("bin").collect()
    wanted, edges = np.histogram(known[np.isfinite(known)], 80)
    assert np.abs(np.array([b["n_values"] for b in bins]) - wanted).sum() <= 2  # values on an edge
    np.testing.assert_allclose([b["lower"] for b in bins], edges[:-1], atol=1e-6)


def test_raw_medians(spark, study, known):
    found = {r["feature"]: r for r in profiling.approx_feature_medians(spark, study).collect()}
    for i in (0, 10, 29):
        values = np.sort(known[np.isfinite(known[:, i]), i])
        assert found[NAMES[i]]["n_values"] == len(values)
        assert found[NAMES[i]]["approx_median"] == pytest.approx(values[(len(values) - 1) // 2])


def test_reshaped_matrix(spark, study, known):
    rows = ingest.transpose_matrix(spark, study).orderBy("col_pos").collect()
    np.testing.assert_allclose(np.array([r["values"] for r in rows], dtype=float), known, atol=1e-5)
    finite = np.where(np.isfinite(known), known, np.nan)
    order = np.argsort(-np.nanvar(finite, axis=0, ddof=1))
    picked = ingest.project_features(spark, study).orderBy("col_pos").collect()
    np.testing.assert_allclose(np.array([r["values"] for r in picked], dtype=float), finite[:, order], atol=1e-5)


def test_merged_leaderboards(spark, tmp_path):
    rows = [(m, str(i), "ab"[i % 2], "ab"[i % 2 if i > hits else 0], [0.6, 0.4]) for m, hits in (("mlp", 2), ("other", 9)) for i in range(12)]
    spark.createDataFrame(rows, "model string, sample_col string, label string, predicted string, probs array<double>").write.parquet(f"{tmp_path}/predictions.parquet")
    spark.createDataFrame([(c, c, ["20"]) for c in "AB"], "code string, full_name string, presets array<string>").write.parquet(f"{tmp_path}/cohorts.parquet")
    found = evaluating.merge_leaderboards(spark, str(tmp_path)).collect()
    assert [r["model"] for r in found] == ["mlp", "other"] and found[0]["macro_f1"] > found[1]["macro_f1"]
    assert found[1]["roc_auc_ovr_macro"] is None and found[0]["accuracy"] == pytest.approx(11 / 12)


def test_projections_and_clusters(spark, study):
    flat = embedding.embedding_table(spark, study, " PCA").toPandas().sort_values("col_pos")
    points = embedding.pca_prereduce(spark, study).toPandas().sort_values("col_pos")
    rows, names = embedding.eda_rows(spark, study)
    vectors = np.stack(rows.orderBy("col_pos").toPandas()["features"])
    left, sizes, _ = np.linalg.svd(vectors - vectors.mean(0), full_matrices=False)
    assert np.stack(points["coords"]).shape == (60, min(50, len(names)))
    np.testing.assert_allclose(np.abs(flat[["dim1", "dim2"]]), np.abs(left[:, :2] * sizes[:2]), atol=1e-6)
    explored = embedding.eda_embedding(spark, study).toPandas().sort_values("col_pos")
    np.testing.assert_allclose(explored["dim1"], flat["dim1"], atol=1e-9)
    with pytest.raises(ValueError):
        embedding.embedding_table(spark, study, "map")
    clusters = embedding.kmeans(spark, study).toPandas()
    assert clusters["cluster"].nunique() == 4
    most = clusters.groupby("cluster")["label"].agg(lambda c: c.value_counts().iloc[0]).sum()
    assert most >= 45


def test_new_samples(spark, study):
    since = [c for c in range(len(LABELS)) if delivery(c).year == 2026]
    rows = preparation.prepare_new_samples(spark, study).toPandas().set_index("col_pos")
    known = preparation.prepare_model_data(spark, study).toPandas().set_index("col_pos")
    assert sorted(rows.index) == since
    np.testing.assert_allclose(np.stack(rows.loc[since, "features"]), np.stack(known.loc[since, "features"]), atol=1e-9)
    for _ in range(2):  # a second run returns the same and adds nothing
        scored = modelling.score_new_samples(spark, study).toPandas()
        assert scored.groupby("model").size().to_dict() == {m: len(since) for m in modelling.MODEL_NAMES}


def test_feature_sets(spark, study):
    rows = modelling.feature_set_comparison(spark, study, [("all", None), ("few", 5)]).collect()
    used = {r["feature_set"]: r["n_features_used"] for r in rows}
    assert used["few"] == 5 and used["all"] == rows[0]["n_genes_after_missing_variance_filter"] > 20
    assert all(r["n_original_genes"] == 30 and r["accuracy"] > 0.6 for r in rows)


def test_whole_study(spark, study, monkeypatch):
    train = modelling.trained_network
    monkeypatch.setattr(modelling, "trained_network", lambda *a, **k: train(*a, **{"epochs": 25, **k}))
    index = {r["table"]: r for r in study_plans.full_analysis(spark, study).collect()}
    assert index["test_predictions"]["rows"] == 4 * 12 and index["mlp_predictions"]["rows"] == 12
    assert index["model_leaderboard"]["rows"] == 5 and index["cluster_space_comparison"]["rows"] == 2
    for name in ("dataset_summary", "cleaning_report", "marker_consensus", "feature_set_comparison", "confusion_counts"):
        assert spark.read.option("header", True).csv(index[name]["path"]).count() == index[name]["rows"] > 0
    network = modelling.mlp_classifier(spark, study).toPandas()
    assert len(network) == 12 and (network["label"] == network["predicted"]).mean() > 0.5
    spaces = embedding.cluster_space_comparison(spark, study).toPandas().set_index("space")
    assert spaces.loc["mlp_latent", "ari"] > 0.3 and spaces["silhouette"].between(-1, 1).all()
    latent = embedding.latent_embedding(spark, study).toPandas()
    vectors = np.stack(latent["latent"])
    left, sizes, _ = np.linalg.svd(vectors - vectors.mean(0), full_matrices=False)
    np.testing.assert_allclose(np.abs(latent[["pca1", "pca2"]]), np.abs(left[:, :2] * sizes[:2]), atol=1e-6)
    assert len(latent) == 60 and (vectors >= 0).all() and np.isfinite(latent[["umap1", "umap2"]]).all(axis=None)


def test_new_samples_are_prepared_once_for_all_models(spark, study):
    """Reading the scores must not scan the matrix again."""
    assert not [f for f in modelling.score_new_samples(spark, study).inputFiles() if "expression" in f]
