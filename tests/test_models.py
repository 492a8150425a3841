"""Price models: split laws, OLS against numpy, gradient check, quality law, bundle round trip."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from motorlot.operators import features as fx
from motorlot.operators import models
from motorlot.plans import pricing
from motorlot.session import new_work_dir
from motorlot.sources.bundle import load_bundle, save_bundle


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    return pricing.fit(spark, sf01)


def test_split_depends_on_id_only(spark, fitted):
    a = fitted.modelled.select("car_id", "split")
    b = fx.train_test_split(fitted.modelled.drop("split").repartition(11, "brand")).select("car_id", "split")
    assert a.exceptAll(b).count() == 0
    n = a.count()
    test = a.filter(F.col("split") == "test").count()
    assert abs(test - 0.2 * n) <= 0.01 * n + 10


def dense(rows, enc):
    X = np.zeros((len(rows), enc.width))
    for i, r in enumerate(rows):
        X[i, :5] = r["x_num"]
        X[i, 5 + r["model_slot"]] = 1
        X[i, 5 + enc.n_models + r["fuel_slot"]] = 1
    return X


def test_ols_matches_numpy(spark, fitted):
    enc = fitted.encoders
    model = pricing.fit_linear(fitted)
    train = fitted.encoded.filter(F.col("split") == "train").collect()
    test = fitted.encoded.filter(F.col("split") == "test").orderBy("car_id").collect()
    X = np.hstack([np.ones((len(train), 1)), dense(train, enc)])
    w, *_ = np.linalg.lstsq(X, np.array([r["label"] for r in train]), rcond=None)
    Xt = np.hstack([np.ones((len(test), 1)), dense(test, enc)])
    expected = Xt @ w
    got = {r["car_id"]: r["predicted"] for r in pricing.predictions(fitted, model).collect()}
    assert np.allclose([got[r["car_id"]] for r in test], expected, atol=1e-6)


def test_mlp_gradient(spark):
    rng = np.random.default_rng(0)
    nm, nf = 3, 2
    layers = models._init_layers(models.K + nm + nf, (6, 4), 1.0, 0)
    x = rng.normal(size=(5, models.K))
    ms, fs, y = rng.integers(0, nm, 5), rng.integers(0, nf, 5), rng.normal(size=5)

    def loss(ls):
        p, _ = models._forward(ls, x, ms, fs, nm)
        return np.mean((p - y) ** 2)

    grads, rows = models._grads(layers, x, ms, fs, y, nm)
    whole = np.zeros_like(layers[0][0])
    whole[rows] = grads[0][0]
    grads[0] = (whole, grads[0][1])
    eps = 1e-6
    for li in range(len(layers)):
        for k in range(2):
            arr = layers[li][k]
            for idx in list(np.ndindex(arr.shape))[:6]:
                old = arr[idx]
                arr[idx] = old + eps
                up = loss(layers)
                arr[idx] = old - eps
                down = loss(layers)
                arr[idx] = old
                assert abs((up - down) / (2 * eps) - grads[li][k][idx]) < 1e-5


def test_mlp_quality_and_repeatability(spark, fitted):
    lin = models.r_squared(pricing.predictions(fitted, pricing.fit_linear(fitted))).first()["r2"]
    train, sizes = fitted.encoded.filter("split = 'train'"), (fitted.encoders.n_models, fitted.encoders.n_fuels)
    for shard_rows in (100_000, train.count() // 3):
        model = models.train_mlp(train, *sizes, shard_rows=shard_rows)
        assert models.r_squared(pricing.predictions(fitted, model)).first()["r2"] >= lin - 0.05
    small = [models.train_mlp(rows, *sizes, epochs=2, rounds=2, shard_rows=500) for rows in (train, train.repartition(5))]
    assert all(np.array_equal(a[0], b[0]) for a, b in zip(*(m.layers for m in small)))


def test_every_training_row_is_used_once_an_epoch(spark, monkeypatch):
    """The steps of all shards add up to the epochs over all rows."""
    rows = [(str(k), [float(k % 7)] * 5, k % 3, 0, 1.0) for k in range(100)]
    train = spark.createDataFrame(rows, "car_id string, x_num array<double>, model_slot int, fuel_slot int, label double")
    steps = spark.sparkContext.accumulator(0)
    descend = models._descend

    def counted(layers, rows, epochs, *rest):
        steps.add(len(rows) * len(epochs))
        return descend(layers, rows, epochs, *rest)

    monkeypatch.setattr(models, "_descend", counted)
    models.train_mlp(train, 3, 1, epochs=5, rounds=2, shard_rows=30)
    assert steps.value == 5 * len(rows)


def test_each_shard_trains_in_a_task_of_its_own(spark, monkeypatch):
    """More shards than shuffle partitions; the hex digits of the sum count the shards of each task."""
    rows = [(str(k), [float(k % 7)] * 5, k % 3, 0, 1.0) for k in range(240)]
    train = spark.createDataFrame(rows, "car_id string, x_num array<double>, model_slot int, fuel_slot int, label double")
    tasks = spark.sparkContext.accumulator(0)

    def counted(layers, rows, *rest):
        from pyspark import TaskContext

        tasks.add(16 ** TaskContext.get().partitionId())
        return layers

    monkeypatch.setattr(models, "_descend", counted)
    models.train_mlp(train, 3, 1, epochs=1, rounds=1, shard_rows=20)
    assert f"{tasks.value:x}".strip("0").count("1") == 12 and set(f"{tasks.value:x}") <= {"0", "1"}


def test_many_rows_train_networks_side_by_side(monkeypatch):
    """Six networks share the operations of a step, every batch still has four cars, and their average fits."""
    rng, n, steps, adam = np.random.default_rng(0), 60_000, [], models._adam
    rows = pd.DataFrame({"car_id": np.arange(n).astype(str), "x_num": list(rng.normal(size=(n, models.K))), "model_slot": rng.integers(0, 50, n), "fuel_slot": rng.integers(0, 2, n)})
    rows["label"] = 12 + 0.3 * rows["x_num"].str[0] + rows["model_slot"] / 50
    monkeypatch.setattr(models, "_adam", lambda *args: steps.append(1) or adam(*args))
    layers = models._descend(models._init_layers(models.K + 52, (100, 70, 35), 12.0, 0), rows, range(2), 0, 4, 4e-3, 2, 50)
    assert len(steps) == 2 * n / 4 / 6
    predicted, _ = models._forward(layers, np.stack(rows["x_num"]), rows["model_slot"].to_numpy(), rows["fuel_slot"].to_numpy(), 50)
    assert np.mean((predicted - rows["label"]) ** 2) < 0.01 * rows["label"].var()


def test_a_name_is_averaged_over_the_shards_that_have_it(spark, monkeypatch):
    """Ten shards, of which one has the only car of a name."""
    rows = [(str(k), [0.0] * 5, int(k == 7), 0, 1.0) for k in range(100)]
    train = spark.createDataFrame(rows, "car_id string, x_num array<double>, model_slot int, fuel_slot int, label double")
    first = models.K

    def learned(layers, rows, *rest):
        (W, b), *others = layers
        W = W.copy()
        W[first + rows["model_slot"]] = 5.0
        return [(W, b), *others]

    monkeypatch.setattr(models, "_descend", learned)
    model = models.train_mlp(train, 2, 1, epochs=1, rounds=1, shard_rows=10)
    assert np.allclose(model.layers[0][0][first : first + 2], 5.0)


def test_linear_model_takes_many_model_names(spark):
    """Twenty thousand names with three cars each, whose prices follow the model exactly."""
    cars = spark.range(60_000).select(
        (F.col("id") % 20_000).cast("int").alias("model_slot"),
        (F.col("id") % 2).cast("int").alias("fuel_slot"),
        F.array(*[(F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1000)) / 1000).alias("x") for k in range(models.K)]).alias("x_num"),
    )
    label = F.col("model_slot") / 1000 + 0.5 * F.col("fuel_slot") + F.get("x_num", F.lit(0)) - 2 * F.get("x_num", F.lit(4))
    cars = cars.withColumn("label", label)
    wrong = models.train_linear(cars, 2).score(cars, "predicted").where("not abs(predicted - label) < 1e-6")
    assert wrong.count() == 0


def test_bundle_roundtrip_is_exact(spark, sf01, fitted):
    model = pricing.fit_linear(fitted)
    path = new_work_dir(spark, "test-bundle")
    b = pricing.build_bundle(spark, sf01, fitted, model, models.train_mlp(fitted.encoded.limit(50), fitted.encoders.n_models, fitted.encoders.n_fuels, epochs=1, rounds=1))
    save_bundle(spark, b, path)
    save_bundle(spark, b, path)
    loaded = load_bundle(spark, path)
    a = pricing.predictions(fitted, model)
    c = pricing.predictions(fitted, loaded.linear)
    assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0
    assert loaded.mlp is not None and loaded.encoders.n_models == fitted.encoders.n_models


def test_network_keeps_up_with_the_linear_model_on_little_data(spark, sf001):
    """The evaluation job's R-squared of the network is at most 0.05 below the linear one."""
    rows = {r["model"]: r["r2"] for r in pricing.evaluate_price_model(spark, sf001).collect()}
    assert rows["mlp"] >= rows["linear"] - 0.05


def test_roundtrip_scores_with_the_stored_encoders(spark, sf001, monkeypatch):
    """A damaged scaler in the stored bundle changes the predictions."""
    import dataclasses

    load, good = pricing.load_bundle, {r["car_id"]: r["predicted"] for r in pricing.model_bundle_roundtrip(spark, sf001).collect()}

    def damaged(spark, path):
        bundle = load(spark, path)
        scaler = bundle.encoders.scaler.withColumn("iqr", F.col("iqr") * 3)
        return dataclasses.replace(bundle, encoders=dataclasses.replace(bundle.encoders, scaler=scaler))

    monkeypatch.setattr(pricing, "load_bundle", damaged)
    bad = {r["car_id"]: r["predicted"] for r in pricing.model_bundle_roundtrip(spark, sf001).collect()}
    assert bad.keys() == good.keys() and any(abs(bad[k] - good[k]) > 1e-6 for k in good)


def test_whole_training_and_scoring_jobs(spark, sf001):
    """The stored bundle quotes every request, with either of its models."""
    from motorlot.sources import tables

    path = new_work_dir(spark, "test-training")
    rows = {r["model"]: r for r in pricing.train_price_model(spark, sf001, path).collect()}
    assert rows.keys() == {"linear", "mlp"} and rows["mlp"]["n"] == rows["linear"]["n"] > 0
    # Every modelled listing is a training row, a scored hold-out row, or counted as not encodable.
    held_out = pricing.train_test_split(spark, sf001).filter("split = 'test'").count()
    assert rows["linear"]["n"] + rows["linear"]["n_unencodable"] == held_out

    requests = tables.requests(spark, sf001)
    quotes = {
        network: {r["request_id"]: r for r in pricing.score_requests(spark, requests, path, f"{path}/quotes-{network}", network).collect()}
        for network in (False, True)
    }
    assert len(quotes[True]) == len(quotes[False]) == requests.count()
    ok = [k for k, r in quotes[False].items() if r["status"] == "ok"]
    assert ok and all(r["predicted_price"] is None for r in quotes[True].values() if r["status"] != "ok")
    ratios = sorted(quotes[True][k]["predicted_price"] / quotes[False][k]["predicted_price"] for k in ok)
    assert 0.7 < ratios[len(ratios) // 2] < 1.4
