"""Price models on log price: ordinary least squares and a dense neural network.

Both train on the compact feature form (``x_num``, ``model_slot``,
``fuel_slot``), where the one-hot parts are slot numbers.

* OLS: the normal equations are summed on the executors per model name, whose
  unknowns are eliminated there. The rest, one unknown per numeric feature and
  fuel, is solved on the driver for the minimum norm: one-hot blocks are
  collinear with the intercept, but the fitted values are unique.
* Network: hidden ReLU layers and a linear output, mean squared error, Adam.
  Shards of all rows train copies in parallel, which are averaged between rounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.executors import ship_by_value
from motorlot.operators.features import NUMERIC_FEATURES
from motorlot.operators.indexing import checked_broadcast
from motorlot.session import materialize

K = len(NUMERIC_FEATURES)


# ---------------------------------------------------------------- linear


def min_norm_solve(A: np.ndarray, b: np.ndarray, squares: np.ndarray, rtol: float = 1e-11) -> np.ndarray:
    """Minimum-norm solution of the (possibly singular) symmetric system A w = b.

    ``squares`` are the unknowns' sums of squares, against which a direction
    counts as empty.
    """
    d = np.sqrt(squares)
    d[d == 0] = 1.0
    As = A / np.outer(d, d)
    vals, vecs = np.linalg.eigh(As)
    keep = vals > rtol * max(vals.max(), 1e-300)
    inv = np.zeros_like(vals)
    inv[keep] = 1.0 / vals[keep]
    ws = vecs @ (inv * (vecs.T @ (b / d)))
    return ws / d


@dataclass
class LinearModel:
    intercept: float
    w_num: list[float]
    w_fuel: list[float]
    w_model: DataFrame  # model_slot, w_model: one row per model name seen in training

    def score(self, encoded: DataFrame, name: str) -> DataFrame:
        """Add ``name``, the prediction on log scale; NULL for rows that are not encoded."""
        total = F.lit(self.intercept) + F.col("w_model")
        for i, w in enumerate(self.w_num):
            total = total + F.lit(w) * F.get("x_num", F.lit(i))
        fuel = F.get(F.array(*[F.lit(w) for w in self.w_fuel]).cast("array<double>"), F.col("fuel_slot"))
        return encoded.join(checked_broadcast(self.w_model), "model_slot", "left").withColumn(name, total + fuel).drop("w_model")


def train_linear(train: DataFrame, n_fuels: int) -> LinearModel:
    """Ordinary least squares with an intercept and no regularisation.

    In the normal equations the model names have a diagonal block, so each name's
    unknown follows from its own sums. The names are eliminated on the executors,
    which leaves the driver a system of the numeric features and the fuels,
    however many names there are.
    """
    z = [F.lit(1.0), *(F.get("x_num", F.lit(i)) for i in range(K)), *((F.col("fuel_slot") == k).cast("double") for k in range(n_fuels))]
    pairs = [(i, j) for i in range(len(z)) for j in range(i, len(z))]
    sums = [F.sum(z[i] * z[j]).alias(f"zz_{i}_{j}") for i, j in pairs] + [F.sum(z[i] * F.col("label")).alias(f"zy_{i}") for i in range(len(z))]
    by_model = train.groupBy("model_slot").agg(*sums).checkpoint(eager=True)

    of_name = [F.col(f"zz_0_{i}") / F.col("zz_0_0") for i in range(len(z))]
    left = [F.sum(F.col(f"zz_{i}_{j}") - of_name[i] * F.col(f"zz_0_{j}")).alias(f"zz_{i}_{j}") for i, j in pairs]
    left += [F.sum(F.col(f"zy_{i}") - of_name[i] * F.col("zy_0")).alias(f"zy_{i}") for i in range(len(z))]
    found = by_model.agg(*left, *[F.sum(f"zz_{i}_{i}").alias(f"squares_{i}") for i in range(len(z))]).first()
    system = np.array([[found[f"zz_{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(len(z))] for i in range(len(z))])
    side, squares = (np.array([found[f"{name}_{i}"] or 0.0 for i in range(len(z))]) for name in ("zy", "squares"))
    w = min_norm_solve(system, side, squares).tolist()

    rest = F.col("zy_0") / F.col("zz_0_0") - sum((F.lit(w[i]) * of_name[i] for i in range(1, len(z))), F.lit(w[0]))
    return LinearModel(w[0], w[1 : 1 + K], w[1 + K :], by_model.select("model_slot", rest.alias("w_model")))


# ---------------------------------------------------------------- network


# How a network is stored: one row per layer, its weights row by row.
LAYER_ROWS = "layer int, n_in int, weights array<double>, bias array<double>"


@dataclass
class MLPModel:
    layers: list  # [(W, b), ...]; the first W has rows for x_num, model slots, fuel slots
    n_models: int
    n_fuels: int

    def to_rows(self) -> list[tuple]:
        """One row per layer, as in ``LAYER_ROWS``."""
        return [(i, len(W), np.ravel(W).tolist(), np.ravel(b).tolist()) for i, (W, b) in enumerate(self.layers)]

    @staticmethod
    def from_rows(rows, n_models: int, n_fuels: int) -> "MLPModel":
        ordered = sorted(rows, key=lambda r: r["layer"])
        layers = [(np.array(r["weights"]).reshape(r["n_in"], -1), np.array(r["bias"])) for r in ordered]
        return MLPModel(layers, n_models, n_fuels)

    def score(self, encoded: DataFrame, name: str) -> DataFrame:
        """Add ``name``, the prediction on log scale; NULL for rows that are not encoded."""
        ship_by_value(__name__)

        def run(x_num: pd.Series, model_slot: pd.Series, fuel_slot: pd.Series) -> pd.Series:
            known = (x_num.notna() & model_slot.notna() & fuel_slot.notna()).to_numpy()
            out = np.full(len(x_num), np.nan)
            if known.any():
                x = np.stack(x_num[known].to_numpy()).astype(np.float64)
                slots = (s[known].to_numpy(np.int64) for s in (model_slot, fuel_slot))
                out[known], _ = _forward(self.layers, x, *slots, self.n_models)
            return pd.Series(out)

        return encoded.withColumn(name, F.pandas_udf(run, "double")("x_num", "model_slot", "fuel_slot"))


_DECAY = 0.9, 0.999  # of Adam's moments
_STACK = 8  # networks that train side by side in a task,
_STACKED_ROWS = 10_000  # if each has at least so many rows


def _first_layer(W, x_num, ms, fs, K_, nm):
    return x_num @ W[:K_] + W[K_ + ms] + W[K_ + nm + fs]


def _forward(layers, x_num, ms, fs, nm):
    acts = []
    W0, b0 = layers[0]
    h = _first_layer(W0, x_num, ms, fs, K, nm) + b0
    for W, b in layers[1:]:
        a = np.maximum(h, 0.0)
        acts.append(a)
        h = a @ W
        h += b
    return h[:, 0], acts


def _joined(layers, names) -> list[np.ndarray]:
    """Each layer as one array with its bias; of the first layer's names only those at the rows ``names``."""
    (W, b), *others = layers
    return [np.concatenate([b[None], W[:K], W[names]]), *(np.concatenate([W, b[None]]) for W, b in others)]


def _parted(joined) -> list[tuple[np.ndarray, np.ndarray]]:
    """The weights and bias of each layer of ``_joined``."""
    first, *others = joined
    return [(first[1:], first[0]), *((p[:-1], p[-1]) for p in others)]


def _inputs(x_num, ms, fs):
    """What batches feed to a joined first layer that holds the names of each of their cars, and what leads its gradient back.

    Cars of a batch with the same name have a row each, and all of these get the whole gradient of the name.
    """
    one = np.ones((*ms.shape, 1), x_num.dtype)
    own = np.broadcast_to(np.eye(ms.shape[-1], dtype=x_num.dtype), (*ms.shape, ms.shape[-1]))
    same = ((slots[..., None] == slots[..., None, :]).astype(x_num.dtype) for slots in (ms, fs))
    return np.concatenate([one, x_num, own, own], -1), np.concatenate([one, x_num, *same], -1)


def _backpropagate(weights, grads, forth, back, y, share) -> None:
    """Fill ``grads`` with the gradients of joined layers, for one network or a stack of them with a batch each.

    ``share`` is what each car's error counts.
    """
    acts, h = [], forth @ weights[0]
    for W in weights[1:]:
        a = np.ones((*h.shape[:-1], h.shape[-1] + 1), h.dtype)
        np.maximum(h, 0, out=a[..., :-1])
        acts.append(a)
        h = a @ W
    g = (h - y) * share
    for a, W, grad in zip(acts[::-1], weights[:0:-1], grads[:0:-1]):
        np.matmul(a.swapaxes(-1, -2), g, out=grad)
        g = g @ W[..., :-1, :].swapaxes(-1, -2)
        g *= np.sign(a[..., :-1])
    np.matmul(back.swapaxes(-1, -2), g, out=grads[0])


def _grads(layers, x_num, ms, fs, y, nm):
    """Gradients of one batch's mean squared error; those of the first layer as some of its rows and their numbers."""
    names = np.concatenate([K + ms, K + nm + fs])
    weights = _joined(layers, names)
    grads = [np.empty_like(W) for W in weights]
    _backpropagate(weights, grads, *_inputs(x_num, ms, fs), y[:, None], 2 / len(y))
    return _parted(grads), np.concatenate([np.arange(K), names])


def _adam(state: np.ndarray, gradient: np.ndarray, rate: float, eps: float) -> None:
    """One step in place; ``state`` has weights and the decaying sums of gradients and of their squares."""
    weights, mean, square = state
    mean *= _DECAY[0]
    mean += gradient
    square *= _DECAY[1]
    gradient *= gradient
    square += gradient
    np.sqrt(square, out=gradient)
    gradient += eps
    np.divide(mean, gradient, out=gradient)
    gradient *= rate
    weights -= gradient


def _descend(layers, rows: pd.DataFrame, epochs: range, seed: int, batch_size: int, lr: float, total: int, nm: int):
    """Adam over shuffled mini-batches for some of ``total`` epochs, in which the rate falls to zero.

    Batches are small, so the number of array operations decides the time. Many
    rows therefore train a stack of up to ``_STACK`` networks, one batch each in the same
    operations. Every epoch deals all rows anew among them and ends with their average.
    Stacks train in single precision, which halves the memory that a step goes through;
    for a network alone that would save little.

    A step touches only the first layer's rows of the names in its batches, so
    that its cost doesn't grow with the number of names. These are copied beside the
    other weights, which lie in one array, and updated with them.
    """
    stack = min(max(len(rows) // _STACKED_ROWS, 1), _STACK)
    precision = np.float32 if stack > 1 else np.float64
    rows = rows.sort_values("car_id", kind="mergesort")
    x_num = np.stack(rows["x_num"].to_numpy()).astype(precision)
    ms, fs = rows["model_slot"].to_numpy(np.int64), rows["fuel_slot"].to_numpy(np.int64)
    y = rows["label"].to_numpy(precision)[:, None]
    seen, slots = np.unique(np.stack([ms, nm + fs], 1), return_inverse=True)
    slots = slots.reshape(-1, 2)

    joined = _joined(layers, np.full(2 * batch_size, K))
    ends = np.cumsum([stack * p.size for p in joined]).tolist()
    state, gradient = np.zeros((3, ends[-1]), precision), np.zeros(ends[-1], precision)

    def by_layer(flat):
        parts = np.split(flat, ends[:-1], axis=-1)
        return [part.reshape(*flat.shape[:-1], stack, *p.shape) for part, p in zip(parts, joined)]

    states, weights, grads = by_layer(state), by_layer(state[0]), by_layer(gradient)
    for W, p in zip(weights, joined):
        W[:] = p
    used = states[0][:, :, 1 + K :]
    names = np.zeros((3, stack, len(seen), used.shape[-1]), precision)  # weights and both moments, as in state
    names[0] = layers[0][0][K + seen]
    by_name = names.reshape(3, -1, used.shape[-1])

    rng = np.random.default_rng([seed, epochs.start])
    (b1, b2), t = _DECAY, 0
    scale = math.sqrt(1 - b2)
    each = stack * batch_size
    steps = math.ceil(len(y) / each)
    real = (np.arange(steps * each) < len(y)).reshape(steps, stack, batch_size, 1)
    share = (2 * real / np.maximum(real.sum(axis=2, keepdims=True), 1)).astype(precision)
    for epoch in epochs:
        order = rng.permutation(len(y))
        # The last batches are filled up with a car that counts nothing there.
        order = np.append(order, np.full(steps * each - len(y), order[-1])).reshape(steps, stack, batch_size)
        forth, back = _inputs(x_num[order], ms[order], fs[order])
        actual = y[order]
        places = slots[order].swapaxes(2, 3).reshape(steps, stack, -1) + len(seen) * np.arange(stack)[:, None]
        for step, at in enumerate(places):
            t += 1
            used[:] = by_name.take(at, axis=1)
            _backpropagate(weights, grads, forth[step], back[step], actual[step], share[step])
            rate = lr * (1 - (epoch + step * each / len(y)) / total) * math.sqrt(1 - b2**t) / (1 - b1**t)
            _adam(state, gradient, rate * (1 - b1) / scale, 1e-7 / scale)
            if t % 128 == 0:  # fading moments would end as subnormal numbers, which are slow
                state[1:][np.abs(state[1:]) < 1e-30] = 0
            by_name[:, at] = used
        if stack > 1:
            for part in states:
                part[:] = part.mean(axis=1, keepdims=True)
            # A name's weights count by its cars, so that copies without any don't hold it back.
            cars = np.bincount(places.ravel(), minlength=stack * len(seen)).reshape(stack, -1)
            names[:] = np.einsum("kcnw,cn->knw", names, (cars / cars.sum(axis=0)).astype(precision))[:, None]
    (W, b), *others = _parted([W[0].astype(np.float64) for W in weights])
    first = layers[0][0].copy()
    first[:K], first[K + seen] = W[:K], names[0, 0]
    return [(first, b), *others]


def _init_layers(width_in: int, hidden, mean_label: float, seed: int):
    rng = np.random.default_rng(seed)
    sizes = [width_in, *hidden, 1]
    layers = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        lim = math.sqrt(6.0 / a)
        layers.append((rng.uniform(-lim, lim, size=(a, b)), np.zeros(b)))
    layers[0][0][K:] *= 0.1  # names with few cars stay near the average
    layers[-1] = (layers[-1][0] * 0.1, np.array([mean_label]))
    return layers


def _each_in_a_task(dealt: DataFrame, shards: int):
    """Rows grouped by shard, each shard in a task of its own; a hash would put several into one and none into others."""
    return dealt.repartitionById(shards, "shard").groupBy("shard")


def train_mlp(
    train: DataFrame,
    n_models: int,
    n_fuels: int,
    hidden=(100, 70, 35),
    epochs: int = 30,
    batch_size: int = 4,
    lr: float = 4e-3,
    seed: int = 0,
    shard_rows: int = 100_000,
    rounds: int = 6,
) -> MLPModel:
    """Train the network for ``epochs`` passes over all training rows.

    Rows are dealt to shards of about ``shard_rows`` by a hash of their id. In each
    of ``rounds`` every shard trains a copy of the network on its own rows for the
    round's share of the epochs, in a task of its own. The copies are averaged on
    the executors, weighted by their rows, or for the weights of a name by its rows.
    Only the averaged weights reach the driver.
    """
    ship_by_value(__name__)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).first()
    # Rounded, since the last digits of a mean depend on the order of the rows.
    model = MLPModel(_init_layers(K + n_models + n_fuels, hidden, round(stats["mean"] or 0.0, 6), seed), n_models, n_fuels)
    if not stats["n"]:
        return model
    shards = math.ceil(stats["n"] / shard_rows)
    shard = F.pmod(F.xxhash64(F.lit(seed), F.col("car_id")), F.lit(shards)).cast("int")
    dealt = train.select("car_id", "x_num", "model_slot", "fuel_slot", "label", shard.alias("shard"))
    dealt = materialize(dealt.repartitionById(shards, "shard"), "training-shards", partition_by="shard")
    cuts = [round(k * epochs / rounds) for k in range(rounds + 1)]
    for part in map(range, cuts, cuts[1:]):
        shared = train.sparkSession.sparkContext.broadcast(model.layers)

        def run(rows: pd.DataFrame) -> pd.DataFrame:
            fitted = _descend(shared.value, rows, part, seed, batch_size, lr, epochs, n_models)
            cars = np.bincount(np.concatenate([K + rows["model_slot"], K + n_models + rows["fuel_slot"]]), minlength=len(fitted[0][0]))
            cars[:K] = len(rows)
            flat = [
                (li, k, place, values, int(cars[place]) if (li, k) == (0, 0) else len(rows))
                for li, layer in enumerate(fitted) for k, p in enumerate(layer) for place, values in enumerate(np.atleast_2d(p))
            ]
            return pd.DataFrame([(*at, (values * n).tolist(), n) for *at, values, n in flat if n], columns=["layer", "part", "place", "w", "n"])

        copies = _each_in_a_task(dealt, shards).applyInPandas(run, "layer int, part int, place int, w array<double>, n long")
        # Decimal sums are the same in any order, so that training is repeatable.
        each = copies.select("layer", "part", "place", "n", F.posexplode("w").alias("at", "w")).groupBy("layer", "part", "place", "at")
        averaged = each.agg((F.sum(F.col("w").cast("decimal(28,14)")).cast("double") / F.sum("n")).alias("w")).groupBy("layer", "part", "place").agg(F.array_sort(F.collect_list(F.struct("at", "w"))).alias("w"))
        merged = [[np.atleast_2d(p).copy() for p in layer] for layer in model.layers]
        for r in averaged.select("layer", "part", "place", F.col("w.w").alias("w")).toLocalIterator():
            merged[r["layer"]][r["part"]][r["place"]] = r["w"]
        model = MLPModel([(W, b[0]) for W, b in merged], n_models, n_fuels)
        shared.unpersist()
    return model


def r_squared(scored: DataFrame) -> DataFrame:
    """n and R-squared of ``predicted`` against ``actual``; NULL when n < 2 or actual is constant."""
    s = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pow(F.col("actual") - F.col("predicted"), 2)).alias("sse"),
        F.var_pop("actual").alias("_var"),
    )
    sst = F.col("_var") * F.col("n")
    return s.select("n", F.when((F.col("n") >= 2) & (sst > 0), 1 - F.col("sse") / sst).alias("r2"))
