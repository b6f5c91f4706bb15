"""Operators checked against brute-force NumPy/pandas versions on rows built here.

The rows are made up for the tests; they include odd cases: NULLs, NaN,
infinities, repeated keys, ties, singleton clusters and tiny classes.
"""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from widelab.operators import cluster, embed, evaluation, mlp, prep, sampling
from widelab.operators import models as M


# --------------------------------------------------------------------------- sampling and split

def _labelled_samples(spark, sizes: dict[str, int]):
    rows, pos = [], 0
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((pos, label))
            pos += 1
    return spark.createDataFrame(rows, "col_pos long, label string")


def test_split_quotas_largest_remainder():
    counts = {"A": 7, "B": 5, "C": 3}
    train = sampling.split_quotas(counts, 0.2)
    n = 15
    n_test = math.ceil(0.2 * n)
    assert sum(train.values()) == n - n_test
    floors = {c: v * (n - n_test) // n for c, v in counts.items()}
    assert all(train[c] - floors[c] in (0, 1) for c in counts)


def test_split_rejects_singleton_class():
    with pytest.raises(ValueError):
        sampling.split_quotas({"A": 5, "B": 1}, 0.2)


def test_stratified_split_exact_counts(spark):
    sizes = {"A": 9, "B": 6, "C": 4, "D": 2}
    df = _labelled_samples(spark, sizes)
    out = sampling.stratified_split(df).toPandas()
    assert len(out) == sum(sizes.values()) and out["col_pos"].is_unique
    train = out[out["split"] == "train"].groupby("label").size().to_dict()
    assert train == sampling.split_quotas(sizes, 0.2)


def test_cap_balanced_proportional(spark):
    sizes = {"A": 30, "B": 5, "C": 12}
    df = _labelled_samples(spark, sizes)
    capped = sampling.cap_per_class(df, 10).groupBy("label").count().toPandas().set_index("label")["count"]
    assert capped.to_dict() == {"A": 10, "B": 5, "C": 10}
    bal = sampling.balanced_sample(df, 24).toPandas()
    assert len(bal) == 24 and bal["col_pos"].is_unique
    assert (bal.groupby("label").size() >= 5).all()
    prop = sampling.proportional_sample(df, 20).toPandas()
    assert len(prop) == 20 and prop["col_pos"].is_unique
    assert prop.groupby("label").size().to_dict() == sampling.proportional_quotas(sizes, 20)


# --------------------------------------------------------------------------- fitted statistics

def test_feature_stats_match_pandas(spark):
    rng = np.random.default_rng(3)
    rows = []
    for s in range(12):
        label = "A" if s < 6 else "B"
        for f in range(5):
            v = float(rng.normal())
            if f == 1 and s % 3 == 0:
                v = None
            if f == 2 and s == 4:
                v = float("inf")
            if f == 3:
                v = 2.0
            rows.append((s, label, f"g{f}", v))
    rows.append((0, "A", "g4", float("nan")))
    rows = [r for r in rows if not (r[0] == 0 and r[2] == "g4" and r[3] is not None and not math.isnan(r[3]))]
    df = spark.createDataFrame(rows, "col_pos long, label string, feature string, value double")
    stats = prep.fit_feature_stats(df, None, 12, max_missing=0.5, min_variance=0.0, top_n=3).toPandas()
    stats = stats.set_index("feature")
    pdf = pd.DataFrame(rows, columns=["s", "label", "feature", "v"])
    pdf["v"] = pdf["v"].replace([np.inf, -np.inf], np.nan)
    wide = pdf.pivot(index="s", columns="feature", values="v")
    for f in wide.columns:
        col = wide[f]
        miss = col.isna().mean()
        assert stats.loc[f, "missing_fraction"] == pytest.approx(miss)
        med = col.median()
        assert stats.loc[f, "median"] == pytest.approx(med)
        filled = col.fillna(med)
        assert stats.loc[f, "variance"] == pytest.approx(filled.var(ddof=1), rel=1e-9, abs=1e-12)
    assert pd.isna(stats.loc["g3", "pos"])
    chosen = stats.dropna(subset=["pos"]).sort_values("pos")
    ranked = wide.apply(lambda c: c.fillna(c.median()).var(ddof=1)).drop("g3").sort_values(ascending=False)
    assert list(chosen.index) == list(ranked.index[:3])
    strict = prep.fit_feature_stats(df, None, 12, max_missing=0.1).toPandas().set_index("feature")
    assert strict.loc["g1", "median"] == pytest.approx(wide["g1"].median())  # also above the missing limit
    assert pd.isna(strict.loc["g1", "variance"]) and pd.isna(strict.loc["g1", "pos"])
    for f in chosen.index:
        filled = wide[f].fillna(wide[f].median())
        assert chosen.loc[f, "mean"] == pytest.approx(filled.mean())
        assert chosen.loc[f, "scale"] == pytest.approx(filled.std(ddof=0))


# --------------------------------------------------------------------------- evaluation

def _brute_auc(scores, positive):
    pos = [s for s, p in zip(scores, positive) if p]
    neg = [s for s, p in zip(scores, positive) if not p]
    if not pos or not neg:
        return None
    total = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return total / (len(pos) * len(neg))


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(7)
    classes = ["A", "B", "C"]
    rows = []
    for i in range(40):
        label = classes[i % 3]
        raw = np.round(rng.random(3), 1)
        p = (raw / raw.sum()).tolist() if raw.sum() > 0 else [1 / 3] * 3
        rows.append(("m", str(i), label, classes[int(np.argmax(p))], p))
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "model string, sample_col string, label string, predicted string, "
                                     "probs array<double>")
    got = {r["class"]: r["auc"] for r in evaluation.roc_auc_ovr(evaluation.distinct_predictions(df), classes).collect()}
    uniq = list({(r[1]): r for r in rows}.values())
    for i, c in enumerate(classes):
        want = _brute_auc([r[4][i] for r in uniq], [r[2] == c for r in uniq])
        assert got[c] == pytest.approx(want)


def test_constant_scorer_auc_is_half(spark):
    rows = [("m", str(i), "A" if i % 2 else "B", "A", [1.0, 0.0]) for i in range(6)]
    df = spark.createDataFrame(rows, "model string, sample_col string, label string, predicted string, "
                                     "probs array<double>")
    assert {r["auc"] for r in evaluation.roc_auc_ovr(df, ["A", "B"]).collect()} == {0.5}


# --------------------------------------------------------------------------- clustering

def _brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(s))


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_silhouette_matches_all_pairs(spark, block_rows):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(17, 3))
    labels = np.array(["a"] * 7 + ["b"] * 9 + ["c"])
    rows = [("g", i, str(labels[i]), x[i].tolist()) for i in range(len(x))]
    df = spark.createDataFrame(rows, "g string, pid long, cl string, vec array<double>")
    got = cluster.silhouette(df, "g", "pid", "cl", "vec", block_rows=block_rows).first()["silhouette"]
    assert got == pytest.approx(_brute_silhouette(x, labels))


def test_silhouette_undefined_for_one_cluster(spark):
    rows = [("g", i, "a", [float(i), 0.0]) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, pid long, cl string, vec array<double>")
    assert cluster.silhouette(df, "g", "pid", "cl", "vec").first()["silhouette"] is None


def test_ari_nmi_against_formulas(spark):
    truth = ["a", "a", "a", "b", "b", "c", "c", "c", "c"]
    pred = ["x", "x", "y", "y", "y", "z", "z", "x", "z"]
    df = spark.createDataFrame([("m", t, p) for t, p in zip(truth, pred)], "model string, t string, p string")
    ari = cluster.adjusted_rand(df, "t", "p", ["model"]).first()["ari"]
    nmi = cluster.normalized_mutual_info(df, "t", "p", ["model"]).first()["nmi"]
    ct = pd.crosstab(pd.Series(truth), pd.Series(pred)).to_numpy().astype(float)
    n = ct.sum()
    def comb(v):
        return v * (v - 1) / 2.0
    s, a, b = comb(ct).sum(), comb(ct.sum(1)).sum(), comb(ct.sum(0)).sum()
    e = a * b / comb(n)
    assert ari == pytest.approx((s - e) / ((a + b) / 2 - e))
    pij = ct / n
    pi, pj = pij.sum(1), pij.sum(0)
    nz = pij > 0
    mi = (pij[nz] * np.log(pij[nz] / np.outer(pi, pj)[nz])).sum()
    hi, hj = -(pi * np.log(pi)).sum(), -(pj * np.log(pj)).sum()
    assert nmi == pytest.approx(mi / ((hi + hj) / 2))


# --------------------------------------------------------------------------- projections and neighbours

def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(30, 6)) @ rng.normal(size=(6, 6))
    df = spark.createDataFrame([(i, x[i].tolist()) for i in range(30)], "col_pos long, features array<double>")
    coords, ratio = embed.pca(df, 2)
    got = np.array([r["coords"] for r in coords.orderBy("col_pos").collect()])
    xc = x - x.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    order = np.argsort(vals)[::-1]
    w = vecs[:, order[:2]]
    for c in range(2):
        if w[np.argmax(np.abs(w[:, c])), c] < 0:
            w[:, c] = -w[:, c]
    np.testing.assert_allclose(got, xc @ w, rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(ratio, vals[order[:2]] / vals.sum(), rtol=1e-6)


def test_pca_takes_little_memory_on_the_driver(spark):
    """The covariance must not arrive as single numbers, which take several times its size."""
    d = 600
    rows = spark.range(40).select(F.col("id").alias("col_pos"), F.transform(
        F.sequence(F.lit(1), F.lit(d)), lambda i: F.sin(F.col("id") * i)).alias("features"))
    embed.fit_pca(rows, 2)
    tracemalloc.start()
    try:
        mean, pc, _ = embed.fit_pca(rows, 2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    x = np.sin(np.outer(np.arange(40), np.arange(1, d + 1)))
    np.testing.assert_allclose(mean, x.mean(0), atol=1e-12)
    np.testing.assert_allclose(np.cov(x, rowvar=False) @ pc[:, 0], pc[:, 0] * (np.cov(x, rowvar=False) @ pc[:, 0] @ pc[:, 0]), atol=1e-9)
    assert peak < 5 * d * d * 8


def test_one_vs_rest_models_are_fitted_together(spark):
    """More classes must not take more passes over the rows, and each model is at its own optimum."""
    k, n, d = 8, 160, 12
    draw = np.random.default_rng(2)
    y = np.arange(n) % k
    x = draw.normal(size=(n, d)) + 1.5 * np.eye(k, d)[y]
    rows = spark.createDataFrame([(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(y, x))],
                                 "col_pos long, class_idx int, features array<double>").repartition(3).persist()

    def job_number(group: str) -> int:
        spark.sparkContext.setJobGroup(group, group)
        spark.sparkContext.parallelize([1], 1).count()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    before = job_number("before the fit")
    models = M.fit_logreg_l1_ovr(rows, list("abcdefgh"))
    assert job_number("after the fit") - before < 150
    for c, w, b in zip(range(k), models.coefficients, models.intercepts):
        sign, weight = np.where(y == c, 1, -1), np.where(y == c, n / (2 * (y == c).sum()), n / (2 * (y != c).sum()))
        slope = -sign * weight / (1 + np.exp(sign * (x @ w + b)))
        grad = x.T @ slope * 0.5  # C = 0.5
        assert abs(slope.sum()) < 0.3 and np.abs(grad).max() < 1.05
        np.testing.assert_allclose(grad[w != 0], -np.sign(w[w != 0]), atol=0.05)
    scored = M.ovr_predict(models, rows.withColumn("label", F.lit("?")), list("abcdefgh")).toPandas()
    np.testing.assert_allclose([sum(p) for p in scored["probs"]], 1)


def test_forest_groups_make_one_forest(spark):
    """Trees of all groups count alike, and each group is fitted on as few partitions as the rows need."""
    draw = np.random.default_rng(1)
    rows = spark.createDataFrame([(i, "ab"[i % 2], i % 2, [float(i % 2 + draw.normal() / 4), float(draw.normal())]) for i in range(60)],
                                 "col_pos long, label string, class_idx int, features array<double>").repartition(6)
    groups = M.fit_random_forest(rows, ["a", "b", "c"], n_trees=11, max_depth=4)
    assert sum(m.getNumTrees for m in groups) == 11 and len(groups) == M.FOREST_GROUPS
    scored = {r["col_pos"]: r for r in M.forest_predict(groups, rows, ["a", "b", "c"]).collect()}
    for r in rows.limit(5).collect():
        votes = [t.predictProbability(Vectors.dense(r["features"])).toArray() for m in groups for t in m.trees]
        assert scored[r["col_pos"]]["probs"] == pytest.approx([*np.mean(votes, axis=0), 0.0])
    assert sum(r["predicted"] == r["label"] for r in scored.values()) >= 57
    weights = {r["gene"]: r["weight"] for r in M.forest_importances(groups, ["signal", "noise"], spark).collect()}
    assert weights["signal"] > weights["noise"] and sum(weights.values()) == pytest.approx(1)


@pytest.mark.parametrize("block_rows", [4, 1024])
def test_knn_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(25, 3))
    df = spark.createDataFrame([(i, x[i].tolist()) for i in range(25)], "col_pos long, coords array<double>")
    got = embed.knn_graph(df, 4, block_rows=block_rows).toPandas()
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    for i in range(25):
        mine = got[got["col_pos"] == i].sort_values("rank")
        assert list(mine["neighbor"]) == list(np.argsort(d[i], kind="stable")[:4])
        np.testing.assert_allclose(mine["distance"], np.sort(d[i])[:4], rtol=1e-9)


# --------------------------------------------------------------------------- network

def test_stand_in_network_forward(spark):
    d, k = 6, 3
    net = mlp.stand_in_network(d, k)
    w1 = net.w[0]
    assert w1[2, 4] == pytest.approx((((7 * 1 + 3 * 2 + 5 * 4) % 11) - 5) / 50)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(5, d))
    df = spark.createDataFrame([(i, x[i].tolist()) for i in range(5)], "col_pos long, features array<double>")
    probs = mlp.apply_network(df, net, ["A", "B", "C"], "probs").orderBy("col_pos").toPandas()
    latent = mlp.apply_network(df, net, ["A", "B", "C"], "latent").orderBy("col_pos").toPandas()
    h2 = np.maximum(np.maximum(x @ net.w[0].T, 0) @ net.w[1].T, 0)
    z = h2 @ net.w[2].T
    p = np.exp(z - z.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    np.testing.assert_allclose(np.stack(probs["probs"]), p, rtol=1e-9)
    np.testing.assert_allclose(np.stack(latent["latent"]), h2, rtol=1e-9)
    assert (np.stack(latent["latent"]) >= 0).all()


def test_network_training_lowers_loss(spark):
    rng = np.random.default_rng(4)
    n, d, k = 120, 8, 3
    y = rng.integers(0, k, n)
    x = rng.normal(size=(n, d)) + np.eye(k, d)[y] * 3.0
    rows = [(i, str(y[i]), int(y[i]), x[i].tolist()) for i in range(n)]
    df = spark.createDataFrame(rows, "col_pos long, label string, class_idx int, features array<double>")
    fit, val = df.where(F.col("col_pos") % 5 != 0), df.where(F.col("col_pos") % 5 == 0)
    res = mlp.train_network(fit, val, k, d, np.ones(k), epochs=15, batch=32, patience=5)
    losses = [h["val_loss"] for h in res.history]
    assert min(losses) < losses[0]
    assert max(h["val_accuracy"] for h in res.history) > 0.8


def test_network_trains_in_every_shard_by_batches(spark):
    n, d, k = 400, 4, 2
    rows = [(i, i % 2, [float(i % 2), 1.0 - i % 2, 0.5, i / n]) for i in range(n)]
    df = spark.createDataFrame(rows, "col_pos long, class_idx int, features array<double>")
    fit, val = df.where("col_pos % 5 != 0"), df.where("col_pos % 5 = 0")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "20")
    try:
        res = mlp.train_network(fit, val, k, d, np.ones(k), epochs=6, batch=32, shard_rows=80)
    finally:
        spark.conf.set(key, before)
    assert res.history[-1]["val_accuracy"] == 1.0
    assert res.history[-1]["train_loss"] < res.history[0]["train_loss"]


# --------------------------------------------------------------------------- layouts

@pytest.mark.parametrize("method", ["tsne", "umap"])
def test_layout_keeps_clusters_apart(spark, method):
    from widelab.operators import layout

    rng = np.random.default_rng(13)
    centres = np.eye(3, 5) * 12.0
    labels = np.repeat(np.arange(3), 20)
    x = centres[labels] + rng.normal(size=(60, 5))
    df = spark.createDataFrame([(i, x[i].tolist()) for i in range(60)], "col_pos long, coords array<double>")
    out = layout.embed_layout(df, method, 60, iterations=200).orderBy("col_pos").toPandas()
    y = out[["dim1", "dim2"]].to_numpy()
    assert np.isfinite(y).all()
    d = np.sqrt(((y[:, None] - y[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    nearest = labels[np.argmin(d, axis=1)]
    assert (nearest == labels).mean() >= 0.9


def test_network_early_stopping_law(spark):
    rng = np.random.default_rng(6)
    n, d, k = 80, 6, 2
    y = rng.integers(0, k, n)
    x = rng.normal(size=(n, d))
    rows = [(i, str(y[i]), int(y[i]), x[i].tolist()) for i in range(n)]
    df = spark.createDataFrame(rows, "col_pos long, label string, class_idx int, features array<double>")
    fit, val = df.where(F.col("col_pos") % 4 != 0), df.where(F.col("col_pos") % 4 == 0)
    res = mlp.train_network(fit, val, k, d, np.ones(k), epochs=40, batch=16, lr=0.02, patience=3)
    epochs = [h["epoch"] for h in res.history]
    assert epochs == list(range(1, len(epochs) + 1))
    assert len(epochs) < 40
    assert res.best_epoch == len(epochs) - 3
    losses = [h["val_loss"] for h in res.history]
    assert losses[res.best_epoch - 1] == min(losses)


def test_approx_knn_recall(spark):
    rng = np.random.default_rng(21)
    x = rng.normal(size=(240, 4))
    df = spark.createDataFrame([(i, x[i].tolist()) for i in range(240)], "col_pos long, coords array<double>")
    got = embed.approx_knn_graph(df, 5, block_rows=40).toPandas()
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    recalls = []
    for i in range(240):
        mine = got[got["col_pos"] == i]
        assert len(mine) <= 5
        np.testing.assert_allclose(mine["distance"], d[i, mine["neighbor"].to_numpy()], rtol=1e-9)
        recalls.append(len(set(mine["neighbor"]) & set(np.argsort(d[i])[:5])) / 5)
    assert np.mean(recalls) >= 0.9


@pytest.mark.parametrize("fall", [0.0, 1.5])  # even spread, and components that matter less and less
def test_approx_neighbours_reach_the_recall_over_many_blocks(spark, fall):
    x = np.random.default_rng(4).normal(size=(1500, 50)) / np.arange(1, 51) ** fall
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "col_pos long, coords array<double>")
    got = embed.approx_knn_graph(df, 5, block_rows=30).toPandas()
    d = ((x[:, None] - x[None]) ** 2).sum(-1)
    np.fill_diagonal(d, np.inf)
    near = np.argsort(d, axis=1)[:, :5]
    assert (near[got["col_pos"]] == got["neighbor"].to_numpy()[:, None]).any(axis=1).sum() >= 0.9 * near.size


def test_sampled_silhouette_exact_when_all_sampled(spark):
    rng = np.random.default_rng(17)
    x = rng.normal(size=(30, 2))
    labels = np.array(["a"] * 12 + ["b"] * 10 + ["c"] * 8)
    rows = [("g", i, str(labels[i]), x[i].tolist()) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, pid long, cl string, vec array<double>")
    est = cluster.sampled_silhouette(df, "g", "pid", "cl", "vec", sample=100).first()
    assert est["n_sampled"] == 30
    assert est["silhouette_estimate"] == pytest.approx(_brute_silhouette(x, labels))


def test_fitting_uses_all_cores_once_partitions_are_worth_it():
    from widelab.operators import models

    assert models.fit_partitions(5000, 2000, cores=12) == 12
    assert models.fit_partitions(100, 50, cores=12) == 1
    assert models.fit_partitions(500_000, 2000, cores=12) == 120


def test_network_training_keeps_no_broadcast_on_the_driver(spark, monkeypatch):
    sent, broadcast = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda sc, value: sent.append(broadcast(sc, value)) or sent[-1])
    rows = spark.createDataFrame([(i, i % 2, [float(i % 2), 1.0]) for i in range(20)], "col_pos long, class_idx int, features array<double>")
    mlp.train_network(rows, rows, 2, 2, np.ones(2), hidden=4, latent=2, epochs=2)
    assert len(sent) == 5 and not any(b._jbroadcast.isValid() for b in sent)


def test_network_states_are_averaged_before_the_driver(spark):
    """Nineteen shards give one row, with the mean of their weights by rows."""
    nets = [mlp.Network([np.full((2, 3), float(i))], [np.full(2, -float(i))]) for i in range(19)]
    rows = [("fit", i, bytearray(net.to_bytes()), bytearray(net.to_bytes()), 1.0, i + 1, i, 0.0, 0.0, 0) for i, net in enumerate(nets)]
    rows += [("val", i, None, None, 0.0, 2, 0, 1.5, 2.0, 1) for i in range(19)]
    merged = mlp.merged_passes(spark.createDataFrame(rows, mlp._PASS_SCHEMA), 19).orderBy("role").collect()
    mean = np.average(np.arange(19), weights=np.arange(1, 20))
    assert [(r["role"], r["n"], r["steps"], r["ok"]) for r in merged] == [("fit", 190, 18, 0), ("val", 38, 0, 19)]
    for blob in (merged[0]["net"], merged[0]["state"]):
        net = mlp.Network.from_bytes(bytes(blob))
        assert np.allclose(net.w[0], mean) and np.allclose(net.b[0], -mean)
    assert merged[1]["net"] is None and merged[1]["wl"] == 19 * 1.5
