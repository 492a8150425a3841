"""Market monitoring: comparable cars, valuations, price index, days on sale, trends and snapshot audits.

All listings and requests written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from motorlot.operators import comparables, market, models
from motorlot.operators.warehouse import rebuild_view
from motorlot.plans import analysis, pricing
from motorlot.plans import market as jobs
from motorlot.plans.warehouse import replay, snapshot_dates
from motorlot.session import new_work_dir
from motorlot.sources import tables

DAY = dt.date(2024, 5, 1)


def test_comparables_match_brute_force(spark):
    rng = random.Random(1)
    cars = [(f"{k:03d}", "A", rng.choice("xy"), 2000 + rng.choice([1, 2, 9, 15]), rng.choice([10, 20, 25, 90]), k) for k in range(80)]
    cars += [("900", "A", "z", 2001, 5, 1), ("901", "A", "X", 2001, 5, 1)]
    asked = [(k, "A", rng.choice("xyzw"), 1998 + rng.randrange(20), rng.randrange(100), "ok") for k in range(60)] + [(99, "A", "x", 2001, 5, "bad_km")]
    validated = spark.createDataFrame(asked + [(100, *asked[0][1:])], "request_id long, brand string, model string, year_value int, km_value int, status string")
    listed = spark.createDataFrame(cars, "car_id string, brand string, model string, model_year smallint, km int, price int")
    found = {}
    for r in comparables.comparable_listings(validated, listed).collect():
        found.setdefault(r.request_id, {})[r.rank] = r.car_id
    expected = {}
    for request, _, model, year, km, status in asked + [(100, *asked[0][1:])]:
        near = sorted((abs(c[3] - year), abs(c[4] - km), c[0]) for c in cars if c[2] == model)
        if near and status == "ok":
            expected[request] = {k: c[2] for k, c in enumerate(near[:5], 1)}
    assert found == expected


def test_comparables_of_a_popular_model_are_no_pairs(spark):
    """Many requests for one model meet a few cars each, not all of them."""
    n = 3000
    validated = spark.range(n).select(
        F.col("id").alias("request_id"), F.lit("A").alias("brand"), F.lit("x").alias("model"), F.lit(2001).alias("year_value"),
        F.col("id").cast("int").alias("km_value"), F.lit("ok").alias("status"),
    )
    listed = spark.range(n).select(
        F.lpad(F.col("id").cast("string"), 5, "0").alias("car_id"), F.lit("A").alias("brand"), F.lit("x").alias("model"),
        F.lit(2001).cast("smallint").alias("model_year"), F.col("id").cast("int").alias("km"), F.lit(1).alias("price"),
    )
    found = comparables.comparable_listings(validated, listed)
    assert found.count() == 5 * n
    assert found.where("rank = 1 and cast(car_id as long) != request_id").count() == 0


def _snapshots(spark, seen: dict[str, dict[int, str]]):
    """Listing rows of cars by the days on which they were seen, with their price then."""
    rows = [(car, 0, DAY + dt.timedelta(day), DAY, price) for car, days in seen.items() for day, price in days.items()]
    return spark.createDataFrame(rows, "car_id string, indx int, snapshot_date date, ad_date date, price string")


def test_share_on_sale_is_zero_once_the_last_car_has_left(spark):
    listings = _snapshots(spark, {"old": {0: "9", 5: "9"}, "a": {1: "9"}, "b": {1: "9", 3: "9"}, "c": {4: "9", 5: "9"}, "d": {2: "9", 3: "9"}})
    brands = spark.createDataFrame([("old", "X"), ("a", "X"), ("b", "X"), ("c", "Y"), ("d", "Y")], "car_id string, brand string")
    found = sorted(tuple(r) for r in market.days_on_market(listings.union(listings), brands).collect())
    assert found == [("X", 1, 2, 1, 0.5), ("X", 3, 1, 1, 0.0), ("Y", 2, 2, 1, 0.5)]


def test_price_index_ignores_cars_that_join_or_leave(spark):
    stays = {"a": {0: "100", 1: "110", 3: "121"}, "b": {0: "100", 1: "100", 2: "100", 3: "100"}}
    passing = {"c": {0: "900000"}, "d": {2: "5"}, "e": {1: "0", 2: "7", 3: "Call"}}
    brands = spark.createDataFrame([(c, "Y" if c == "d" else "X") for c in "abcde"], "car_id string, brand string")
    index = {}
    for name, seen in (("few", stays | {"d": {2: "5"}}), ("many", stays | passing)):
        found = market.price_index(_snapshots(spark, seen), brands).collect()
        index[name] = {(r.brand, (r.snapshot_date - DAY).days): round(r.price_index, 9) for r in found}
        assert len(found) == 3 * 4
    assert index["few"] == index["many"]
    # No car of brand Y is ever matched, and only one day has a car with a new price.
    assert [index["few"]["Y", k] for k in range(4)] == [100.0] * 4
    assert [index["few"]["X", k] for k in range(4)] == [100.0] + [round(100 * math.sqrt(1.1), 9)] * 3


def test_trend_reads_the_stored_states_alone(spark, sf001):
    listings, bodies = tables.listings(spark, sf001), tables.bodies(spark, sf001)
    days = snapshot_dates(listings)[:3]
    state_root = new_work_dir(spark, "test-trend")
    replay(listings, bodies, state_root, days[0], days[-1])
    found = {}
    for r in jobs.market_trend(spark, "/no/such/folder", state_root).collect():
        found.setdefault(r.as_of, {})[r.brand] = (r["count"], r.share_pct)
    assert sorted(found) == days
    for day in days:
        view = rebuild_view(listings, bodies, days[0], day, ["brand", "km", "price", "model_year"])
        counts = {r.brand: r["count"] for r in view.where("km > 0 and price > 0 and model_year > 1900").groupBy("brand").count().collect()}
        assert {b: n for b, (n, _) in found[day].items()} == counts
        assert sum(share for _, share in found[day].values()) == pytest.approx(100)
    for r in analysis.brand_share(spark, sf001, state_root).collect():
        assert found[days[-1]][r.brand] == (r["count"], pytest.approx(r.share_pct))


def test_audit_counts_every_row_and_stores_the_unusable(spark, odd):
    out = new_work_dir(spark, "test-audit")
    listings = tables.listings(spark, odd)
    counts = jobs.audit_snapshots(spark, odd, out).collect()
    stored = spark.read.parquet(f"{out}/quarantine")
    assert stored.columns == [*listings.columns, "status"]
    assert sum(r["count"] for r in counts) == listings.count()
    assert sum(r["count"] for r in counts if r.status != "usable") == stored.count()
    # Of a car's rows of one day, exactly one is left to load.
    left = listings.exceptAll(stored.where("status = 'superseded'").drop("status")).groupBy("snapshot_date", "car_id").count()
    assert left.where("count != 1").count() == 0 and left.count() == listings.select("snapshot_date", "car_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_valuations_are_as_good_as_the_hold_out(spark, folder, request):
    root = request.getfixturevalue(folder)
    valued = jobs.value_listings(spark, root).checkpoint()
    fitted = pricing.fit(spark, root)
    held_out = models.r_squared(pricing.predictions(fitted, pricing.fit_linear(fitted))).first()["r2"]
    logs = valued.where("estimate is not null").select(F.log1p("price").alias("actual"), F.log1p("estimate").alias("predicted"))
    assert models.r_squared(logs).first()["r2"] >= held_out - 0.05
    listings = tables.listings(spark, root)
    last = listings.agg(F.max("snapshot_date")).first()[0]
    on_sale = fitted.modelled.join(listings.where(F.col("snapshot_date") == F.lit(last)), "car_id", "left_semi").select("car_id")
    assert on_sale.exceptAll(valued.select("car_id")).count() == 0 and on_sale.count() == valued.count()
    alike = fitted.modelled.groupBy("brand", "model", "fuel").count().where("count > 20")
    missing = valued.where("estimate is null").join(fitted.modelled.select("car_id", "fuel"), "car_id").join(alike, ["brand", "model", "fuel"])
    assert missing.count() == 0
