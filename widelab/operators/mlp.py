"""Two-hidden-layer network: forward pass on executors, data-parallel training.

Architecture: linear d -> 256, ReLU, dropout, linear 256 -> 64, ReLU,
linear 64 -> K, softmax; loss is class-weighted cross-entropy
``sum(w * nll) / sum(w)`` per batch.

Training is data-parallel over hash shards of bounded size.  Each epoch
broadcasts the current weights and Adam moments, every shard runs Adam over
its own mini-batches in a pandas task (``applyInPandas`` over the shard
key), and the returned states are averaged by row count in Spark, so that the
driver receives one state an epoch, however many shards there are.  Validation loss and accuracy are
sums aggregated on the executors.  Early stopping keeps the best epoch's
weights.  Shards follow from the number of rows, and initialisation and
per-(epoch, shard) seeds are fixed, so a rerun gives the same history.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelab.operators import sampling

HIDDEN = 256
LATENT = 64
#: Training rows that one task takes; more rows train in more tasks at once.
SHARD_ROWS = 16_384
#: Model states that one task averages.
MERGED_AT_ONCE = 8


@dataclass
class Network:
    """Layer weights as (out, in) matrices and bias vectors."""

    w: list[np.ndarray]
    b: list[np.ndarray]

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        np.savez(buf, *self.w, *self.b)
        return buf.getvalue()

    @staticmethod
    def from_bytes(blob: bytes) -> "Network":
        z = np.load(io.BytesIO(blob))
        arrs = [z[f"arr_{i}"] for i in range(len(z.files))]
        half = len(arrs) // 2
        return Network(arrs[:half], arrs[half:])


def stand_in_network(d: int, k: int, hidden: int = HIDDEN, latent: int = LATENT) -> Network:
    """Fixed weights ((7 l + 3 i + 5 j) mod 11 - 5) / 50 at (layer l, row i, column j).

    Layers are numbered 1..3, rows index output units and columns input
    units (both from 0); biases are 0.
    """
    shapes = [(hidden, d), (latent, hidden), (k, latent)]
    ws = []
    for layer, (rows, cols) in enumerate(shapes, start=1):
        i = np.arange(rows)[:, None]
        j = np.arange(cols)[None, :]
        ws.append((((7 * layer + 3 * i + 5 * j) % 11) - 5) / 50.0)
    return Network(ws, [np.zeros(s[0]) for s in shapes])


def init_network(d: int, k: int, seed: int, hidden: int = HIDDEN, latent: int = LATENT) -> Network:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases."""
    rng = np.random.default_rng(seed)
    shapes = [(hidden, d), (latent, hidden), (k, latent)]
    ws, bs = [], []
    for rows, cols in shapes:
        bound = 1.0 / np.sqrt(cols)
        ws.append(rng.uniform(-bound, bound, size=(rows, cols)))
        bs.append(rng.uniform(-bound, bound, size=rows))
    return Network(ws, bs)


def forward(net: Network, x: np.ndarray):
    """Activations (h1, h2, logits) without dropout."""
    h1 = np.maximum(x @ net.w[0].T + net.b[0], 0.0)
    h2 = np.maximum(h1 @ net.w[1].T + net.b[1], 0.0)
    return h1, h2, h2 @ net.w[2].T + net.b[2]


def softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _label_of(probs_col: str, classes: list[str]) -> F.Column:
    arr = F.array(*[F.lit(c) for c in classes])
    return F.element_at(arr, F.array_position(F.col(probs_col), F.array_max(F.col(probs_col))).cast("int"))


def apply_network(rows: DataFrame, net: Network, classes: list[str], output: str = "probs") -> DataFrame:
    """Probabilities (``output='probs'``) or latent activations (``'latent'``) per row.

    One matrix product per Arrow batch on the executors; the weights travel
    as one broadcast.
    """
    bc = rows.sparkSession.sparkContext.broadcast(net.to_bytes())

    def run(batches):
        model = Network.from_bytes(bc.value)
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"col_pos": pd.Series(dtype="int64"), "out": pd.Series(dtype=object)})
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            _, h2, logits = forward(model, x)
            vals = softmax(logits) if output == "probs" else h2
            yield pd.DataFrame({"col_pos": pdf["col_pos"].to_numpy(), "out": list(vals)})

    out = rows.select("col_pos", "features").mapInPandas(run, "col_pos long, out array<double>")
    if output == "probs":
        return out.select("col_pos", F.col("out").alias("probs")).withColumn(
            "predicted", _label_of("probs", classes)).select("col_pos", "predicted", "probs")
    return out.select("col_pos", F.col("out").alias("latent"))


# --------------------------------------------------------------------------- training

@dataclass
class TrainResult:
    net: Network
    history: list[dict] = field(default_factory=list)
    best_epoch: int = 0


def _adam_epoch(net_blob: bytes, state_blob: bytes, x: np.ndarray, y: np.ndarray, w_cls: np.ndarray,
                batch: int, lr: float, dropout: float, seed: tuple[int, int], step0: int):
    """Adam over one shard's mini-batches; returns new weights, moments, loss sum, rows."""
    net = Network.from_bytes(net_blob)
    z = np.load(io.BytesIO(state_blob))
    params = net.w + net.b
    m = [z[f"m{i}"] for i in range(len(params))]
    v = [z[f"v{i}"] for i in range(len(params))]
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    b1, b2, eps = 0.9, 0.999, 1e-8
    step = step0
    loss_sum = 0.0
    for start in range(0, len(order), batch):
        idx = order[start:start + batch]
        xb, yb = x[idx], y[idx]
        wb = w_cls[yb]
        h1 = np.maximum(xb @ params[0].T + params[3], 0.0)
        keep = (rng.random(h1.shape) >= dropout) / (1.0 - dropout) if dropout > 0 else 1.0
        h1d = h1 * keep
        h2 = np.maximum(h1d @ params[1].T + params[4], 0.0)
        logits = h2 @ params[2].T + params[5]
        p = softmax(logits)
        nll = -np.log(np.clip(p[np.arange(len(yb)), yb], 1e-300, None))
        sw = wb.sum()
        loss_sum += float((wb * nll).sum() / sw) * len(yb)
        g = p.copy()
        g[np.arange(len(yb)), yb] -= 1.0
        g *= (wb / sw)[:, None]
        g_w3 = g.T @ h2
        g_b3 = g.sum(0)
        g_h2 = (g @ params[2]) * (h2 > 0)
        g_w2 = g_h2.T @ h1d
        g_b2 = g_h2.sum(0)
        g_h1 = (g_h2 @ params[1]) * keep * (h1 > 0)
        g_w1 = g_h1.T @ xb
        g_b1 = g_h1.sum(0)
        grads = [g_w1, g_w2, g_w3, g_b1, g_b2, g_b3]
        step += 1
        for i, gi in enumerate(grads):
            m[i] = b1 * m[i] + (1 - b1) * gi
            v[i] = b2 * v[i] + (1 - b2) * gi * gi
            mh = m[i] / (1 - b1 ** step)
            vh = v[i] / (1 - b2 ** step)
            params[i] = params[i] - lr * mh / (np.sqrt(vh) + eps)
    out = Network(params[:3], params[3:])
    buf = io.BytesIO()
    np.savez(buf, **{f"m{i}": m[i] for i in range(len(m))}, **{f"v{i}": v[i] for i in range(len(v))})
    return out.to_bytes(), buf.getvalue(), loss_sum, len(x), step - step0


def _zero_state(net: Network) -> bytes:
    params = net.w + net.b
    buf = io.BytesIO()
    np.savez(buf, **{f"m{i}": np.zeros_like(p) for i, p in enumerate(params)},
             **{f"v{i}": np.zeros_like(p) for i, p in enumerate(params)})
    return buf.getvalue()


def _average(blobs: list[bytes], counts: list[int], is_state: bool) -> bytes:
    total = float(sum(counts))
    loaded = [np.load(io.BytesIO(b)) for b in blobs]
    names = loaded[0].files
    avg = {n: sum(z[n] * (c / total) for z, c in zip(loaded, counts)) for n in names}
    buf = io.BytesIO()
    np.savez(buf, **avg)
    return buf.getvalue()


_PASS_SCHEMA = ("role string, shard int, net binary, state binary, loss double, n long, steps long, "
                "wl double, w double, ok long")


def _epoch_pass(bnet, bstate, wc: np.ndarray, batch: int, lr: float, dropout: float, seed: int,
                epoch: int, step: int):
    """One epoch's work per group, as a function over the group's Arrow batches.

    'fit' groups run Adam from the broadcast weights over their shard;
    'val' groups score the same broadcast weights (the result of the
    previous epoch) on their share of the validation rows.  A task holds one
    batch of rows at a time, whatever the size of its shard.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net, state = bnet.value, bstate.value
        role, sid, sums, steps = None, None, np.zeros(5), 0
        for pdf in batches:
            x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            y = pdf["class_idx"].to_numpy().astype(np.int64)
            role, sid = pdf["role"].iloc[0], int(pdf["shard"].iloc[0])
            if role == "val":
                p = softmax(forward(Network.from_bytes(net), x)[2])
                w = wc[y]
                nll = -np.log(np.clip(p[np.arange(len(y)), y], 1e-300, None))
                sums += [0.0, len(y), (w * nll).sum(), w.sum(), (p.argmax(1) == y).sum()]
            else:
                draw = (seed * 1_000_003 + epoch * 1009 + sid, steps)
                net, state, loss, n, done = _adam_epoch(net, state, x, y, wc, batch, lr, dropout, draw, step + steps)
                sums += [loss, n, 0.0, 0.0, 0.0]
                steps += done
        fit = role == "fit"
        yield pd.DataFrame({"role": [role], "shard": [sid], "net": [net if fit else None], "state": [state if fit else None],
                            "loss": [sums[0]], "n": [int(sums[1])], "steps": [steps], "wl": [sums[2]],
                            "w": [sums[3]], "ok": [int(sums[4])]})

    return run


def _merge_shards(group: pd.DataFrame) -> pd.DataFrame:
    """The results of a few shards of one role as those of one: states averaged by rows, sums added."""
    group = group.sort_values("shard")
    merged = group.iloc[:1].copy()
    merged["shard"] //= MERGED_AT_ONCE
    for total in ("loss", "n", "wl", "w", "ok"):
        merged[total] = group[total].sum()
    merged["steps"] = group["steps"].max()
    if merged["role"].iloc[0] == "fit":
        merged["net"] = [_average(list(group["net"]), list(group["n"]), False)]
        merged["state"] = [_average(list(group["state"]), list(group["n"]), True)]
    return merged


def merged_passes(passes: DataFrame, shards: int) -> DataFrame:
    """One row per role from the rows of shards 0 to ``shards - 1``, a few shards to a task."""
    while shards > 1:
        passes = passes.groupBy("role", F.expr(f"shard div {MERGED_AT_ONCE}")).applyInPandas(_merge_shards, _PASS_SCHEMA)
        shards = math.ceil(shards / MERGED_AT_ONCE)
    return passes


def _val_metrics(outs) -> tuple[float, float]:
    vals = [o for o in outs if o["role"] == "val"]
    w = sum(o["w"] for o in vals)
    n = sum(int(o["n"]) for o in vals)
    if not n:
        return float("nan"), float("nan")
    return sum(o["wl"] for o in vals) / w, sum(int(o["ok"]) for o in vals) / n


def train_network(train: DataFrame, val: DataFrame, k: int, d: int, class_weight: np.ndarray,
                  hidden: int = HIDDEN, latent: int = LATENT, dropout: float = 0.25, epochs: int = 120,
                  batch: int = 128, lr: float = 1e-3, patience: int = 15, min_delta: float = 1e-5,
                  seed: int = sampling.DEFAULT_SEED, shard_rows: int = SHARD_ROWS) -> TrainResult:
    """Data-parallel training with per-epoch averaging and early stopping.

    ``train`` and ``val`` have (col_pos, class_idx, features).  Rows of both
    are dealt to tasks of about ``shard_rows`` training rows, which read them in
    Arrow batches and take an Adam step for every ``batch`` rows.  Up to that
    many rows this is training in one sequence.  The states of several shards are
    averaged before they reach the driver.  Each epoch is
    one Spark job: the shards' Adam passes from the current weights, and the
    validation sums of those same weights (which closes the previous
    epoch's history row).  The last epoch's validation takes one more job.
    """
    sc = train.sparkSession.sparkContext
    shards = max(1, math.ceil(train.count() / shard_rows))
    net = init_network(d, k, seed, hidden, latent)
    state = _zero_state(net)
    fit_shard = F.pmod(sampling.draw_hash("col_pos", seed, "shard"), F.lit(shards)).cast("int")
    val_shard = F.pmod(sampling.draw_hash("col_pos", seed, "val-shard"), F.lit(shards)).cast("int")
    data = (train.select(F.lit("fit").alias("role"), fit_shard.alias("shard"), "class_idx", "features")
            .unionByName(val.select(F.lit("val").alias("role"), val_shard.alias("shard"), "class_idx", "features"))
            .persist())
    wc = np.asarray(class_weight, dtype=np.float64)
    best_loss, best_net, best_epoch, since = np.inf, net, 0, 0
    history = []
    step = 0
    pending = None   # (epoch, train_loss, weights) waiting for their validation
    stopped = False
    for epoch in range(1, epochs + 1):
        bnet, bstate = sc.broadcast(net.to_bytes()), sc.broadcast(state)
        run = _epoch_pass(bnet, bstate, wc, batch, lr, dropout, seed, epoch, step)
        job = data if pending is not None else data.where(F.col("role") == "fit")
        outs = merged_passes(job.groupBy("role", "shard").applyInPandas(run, _PASS_SCHEMA), shards).collect()
        bnet.destroy()  # unpersisting would leave a copy of every epoch on the driver
        bstate.destroy()
        if pending is not None:
            stopped, best_loss, best_net, best_epoch, since = _close_epoch(
                history, pending, _val_metrics(outs), best_loss, best_net, best_epoch, since, min_delta, patience)
            if stopped:
                break
        fits = [o for o in outs if o["role"] == "fit"]
        counts = [int(o["n"]) for o in fits]
        new_net = Network.from_bytes(_average([bytes(o["net"]) for o in fits], counts, False))
        state = _average([bytes(o["state"]) for o in fits], counts, True)
        step += max(int(o["steps"]) for o in fits)
        pending = (epoch, sum(o["loss"] for o in fits) / max(1, sum(counts)), new_net)
        net = new_net
    if pending is not None and not stopped:
        vdata = data.where(F.col("role") == "val").select("class_idx", "features")
        _, best_loss, best_net, best_epoch, since = _close_epoch(
            history, pending, evaluate_network(vdata, pending[2], wc), best_loss, best_net, best_epoch, since,
            min_delta, patience)
    data.unpersist()
    return TrainResult(best_net, history, best_epoch)


def _close_epoch(history, pending, metrics, best_loss, best_net, best_epoch, since, min_delta, patience):
    """Record an epoch's history row and apply the early-stopping rule."""
    epoch, train_loss, net = pending
    val_loss, val_acc = metrics
    history.append({"epoch": epoch, "train_loss": train_loss, "val_loss": val_loss, "val_accuracy": val_acc})
    if val_loss < best_loss - min_delta:
        return False, val_loss, net, epoch, 0
    since += 1
    return since >= patience, best_loss, best_net, best_epoch, since


def evaluate_network(rows: DataFrame, net: Network, class_weight: np.ndarray) -> tuple[float, float]:
    """Weighted cross-entropy and accuracy of ``net`` on rows, summed on executors."""
    bc = rows.sparkSession.sparkContext.broadcast(net.to_bytes())
    wc = np.asarray(class_weight, dtype=np.float64)

    def run(batches):
        model = Network.from_bytes(bc.value)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            y = pdf["class_idx"].to_numpy().astype(np.int64)
            p = softmax(forward(model, x)[2])
            w = wc[y]
            nll = -np.log(np.clip(p[np.arange(len(y)), y], 1e-300, None))
            yield pd.DataFrame({"wl": [float((w * nll).sum())], "w": [float(w.sum())],
                                "ok": [int((p.argmax(1) == y).sum())], "n": [len(y)]})

    r = (rows.mapInPandas(run, "wl double, w double, ok long, n long")
         .agg(F.sum("wl"), F.sum("w"), F.sum("ok"), F.sum("n")).first())
    bc.destroy()
    if not r[3]:
        return float("nan"), float("nan")
    return r[0] / r[1], r[2] / r[3]
