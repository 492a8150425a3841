"""Distributed exact quantiles against numpy, and the sketch's rank error."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlot.operators import stats


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(1)
    rows = [("a", float(v)) for v in rng.integers(0, 50, 997)] + [("b", float(v)) for v in rng.normal(size=10)] + [("c", 3.0)]
    return spark.createDataFrame(rows, "g string, v double").repartition(5)


def test_linear_and_lower_quantiles(spark, values):
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p9": 0.9}
    lin = {r["g"]: r for r in stats.exact_quantiles(values, "v", probs, ["g"], "linear").collect()}
    low = {r["g"]: r for r in stats.exact_quantiles(values, "v", probs, ["g"], "lower").collect()}
    for g in "abc":
        x = np.array([r["v"] for r in values.filter(F.col("g") == g).collect()])
        for name, p in probs.items():
            assert abs(lin[g][name] - np.quantile(x, p)) < 1e-9
            assert low[g][name] == np.quantile(x, p, method="inverted_cdf")
        assert lin[g]["n"] == len(x)


def test_approx_quartiles_rank_error(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 10_000, 20_000)
    df = spark.createDataFrame([(int(v),) for v in x], "v int")
    r = stats.approx_quartiles(df, "v").first()
    s = np.sort(x)
    n = len(s)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        lo = np.searchsorted(s, r[name], "left") + 1
        hi = np.searchsorted(s, r[name], "right")
        target = p * n
        assert lo <= hi and min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame([("s", float(v)) for v in [1, 2, 3, 4, 100]], "series string, v double")
    r = stats.box_stats(df, ["series"]).first()
    assert (r["q1"], r["median"], r["q3"], r["lo"], r["hi"], r["n_outliers"]) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_histogram_constant_series(spark):
    df = spark.createDataFrame([("s", 5.0)] * 4, "series string, v double")
    rows = stats.histogram(df).collect()
    assert len(rows) == 1 and rows[0]["count"] == 4 and rows[0]["density"] is None


def test_approx_quartiles_on_listings(spark, sf01):
    from motorlot.plans import analysis

    got = {r["column_name"]: r for r in analysis.approx_quartiles(spark, sf01).collect()}
    exact = {r["column_name"]: r for r in analysis.numeric_summary(spark, sf01).collect()}
    for col in ("price", "km"):
        assert got[col]["n"] == exact[col]["count"]
    fr = analysis.analysis_frames(spark, sf01)
    for col, df in (("price", fr.clean), ("km", fr.modelled)):
        s = np.sort(np.array([r[0] for r in df.select(col).collect()]))
        n = len(s)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = got[col][name]
            lo, hi = np.searchsorted(s, v, "left") + 1, np.searchsorted(s, v, "right")
            assert lo <= hi
            t = p * n
            dist = 0 if lo <= t <= hi else min(abs(lo - t), abs(hi - t))
            assert dist <= 0.01 * n + 1
