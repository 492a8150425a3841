"""Listing history, price ranges, backtests and crawl gaps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from motorlot.operators import models
from motorlot.plans import history, market, pricing
from motorlot.plans import warehouse as wp
from motorlot.schemas import FACT
from motorlot.session import new_work_dir
from motorlot.sources import tables


@pytest.fixture(scope="module")
def states(spark, odd):
    """The stored states of the first four days."""
    listings, bodies = tables.listings(spark, odd), tables.bodies(spark, odd)
    root = new_work_dir(spark, "test-states")
    days = wp.snapshot_dates(listings)[:4]
    wp.replay(listings, bodies, root, days[0], days[-1])
    return root, days


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_restores_every_day(spark, states):
    root, days = states
    kept = new_work_dir(spark, "test-history")
    facts = {day: spark.read.parquet(f"{wp.state_dir(root, day)}/{wp.FACT_TABLE}") for day in days}
    for day in days:
        history.fold_state(spark, kept, facts[day], day)
    before = history.read_history(spark, kept).checkpoint()
    history.fold_state(spark, kept, facts[days[-1]], days[-1])
    assert _same(before, history.read_history(spark, kept))
    assert _same(before, history.warehouse_history(spark, "/no/such/folder", root))
    assert all(_same(history.restore_day(spark, kept, day), facts[day]) for day in days)
    assert before.count() > facts[days[-1]].count() and before.groupBy("car_id", "valid_from").count().where("count > 1").count() == 0
    with pytest.raises(ValueError):
        history.fold_state(spark, kept, facts[days[0]], days[0])


def test_a_value_that_returns_is_a_new_version(spark):
    """Three made-up states: one car's price changes and returns, another leaves and comes back."""
    kept, days = new_work_dir(spark, "test-versions"), [dt.date(2024, 1, d) for d in (1, 2, 5, 6)]
    schema = "car_id string, class_id int, model_year smallint, ad_date date, transmission boolean, price int, fingerprint string, km int, color string, fuel string, city string"
    car = lambda name, price: (name, 1, 2000, None, True, price, None, 5, None, "gas", None)
    states = [[car("a", 1), car("b", 1)], [car("a", 1)], [car("a", 2), car("b", 1)], [car("a", 1), car("b", 1)]]
    for day, rows in zip(days, states):
        history.fold_state(spark, kept, spark.createDataFrame(rows, schema), day)
    found = sorted((r.car_id, r.price, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.read_history(spark, kept).collect())
    assert found == [("a", 1, 1, 2), ("a", 1, 6, None), ("a", 2, 5, 5), ("b", 1, 1, 1), ("b", 1, 5, None)]


def test_backtest_prices_each_days_new_cars(spark, odd, states):
    root, days = states
    out = new_work_dir(spark, "test-backtest")
    cars = market.backtest_price_model(spark, odd, root, out)
    assert cars.count() == cars.select("car_id").distinct().count() > 0
    report = {r.as_of: r for r in spark.read.parquet(f"{out}/report").collect()}
    assert set(report) <= set(days[1:]) and sum(r.new_cars for r in report.values()) == cars.count()
    priced = cars.where("estimate is not null")
    assert sum(r.priced for r in report.values()) == priced.count()
    logs = priced.select(F.log1p("price").alias("actual"), F.log1p("estimate").alias("predicted"))
    assert models.r_squared(logs).first()["r2"] > 0.75


def test_a_state_is_read_once_to_fold_it_in(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    folder = new_work_dir(spark, "test-history")
    for day, price in ((1, 5), (2, 6)):
        cars = [(str(k), *[price if f.name == "price" and k < 3 else None for f in FACT.fields[1:]]) for k in range(10)]
        fact = spark.createDataFrame(cars, FACT).mapInArrow(counted, FACT)
        history.fold_state(spark, folder, fact, dt.date(2023, 11, day))
        assert read.value == 10 * day
    assert history.read_history(spark, folder).count() == 13


def test_ranges_hold_four_of_five_prices(spark, sf01):
    out = new_work_dir(spark, "test-ranges")
    cars = pricing.price_ranges(spark, sf01, out).toPandas()
    assert ((cars.low > 0) & (cars.low <= cars.estimate) & (cars.estimate <= cars.high)).all()
    inside = ((cars.low <= cars.price) & (cars.price <= cars.high)).mean()
    assert abs(inside - 0.8) <= 0.03 + 2 / len(cars) ** 0.5
    assert (cars.high / cars.low).median() < 0.5 * cars.price.quantile(0.9) / cars.price.quantile(0.1)
    asked = spark.read.parquet(f"{out}/requests")
    assert asked.count() > 0 and asked.where("not (low <= estimate and estimate <= high)").count() == 0
