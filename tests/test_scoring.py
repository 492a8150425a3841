"""Request validation, encoding, prediction and quotes. Requests here are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from motorlot.operators import scoring
from motorlot.plans import pricing

TS = dt.datetime(2023, 11, 5, 12, 0)


def requests(spark, rows):
    data = [(i + 1, TS, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        data, "request_id bigint, requested_at timestamp, brand string, model string, year string, km string, "
              "transmission string, fuel string, class string")


def test_validation_statuses(spark):
    rows = [
        ("A", "B", "2018", "12000", "Manual", "gas", "Base"),
        ("A", "B", "2018", None, "Manual", "gas", "Base"),
        ("A", "B", "2018", "12,000", "Manual", "gas", "Base"),
        ("A", "B", "2018", "-5", "Manual", "gas", "Base"),
        ("A", "B", "2018", "1000000", "Manual", "gas", "Base"),
        ("A", "B", "20l8", "5", "Manual", "gas", "Base"),
        ("A", "B", "1919", "5", "Manual", "gas", "Base"),
        ("A", "B", "2025", "5", "Manual", "gas", "Base"),
        (" A ", "B", " 2024 ", " 999999 ", "Manual", "gas", "Base"),
        ("A", "", "2018", "5", "Manual", "gas", "Base"),
    ]
    got = [(r["status"], r["km_value"], r["year_value"]) for r in scoring.validate_requests(requests(spark, rows)).orderBy("request_id").collect()]
    assert [g[0] for g in got] == ["ok", "missing", "bad_km", "km_out_of_range", "km_out_of_range", "bad_year",
                                   "year_out_of_range", "year_out_of_range", "ok", "missing"]
    assert got[0][1:] == (12000, 2018) and got[8][1:] == (999999, 2024) and got[1][1:] == (None, None)


@pytest.fixture(scope="module")
def bundle(spark, sf01):
    f = pricing.fit(spark, sf01)
    return f, pricing.build_bundle(spark, sf01, f, pricing.fit_linear(f))


def test_request_encodes_like_listing(spark, bundle):
    f, b = bundle
    car = f.encoded.filter(F.col("split") == "train").join(f.modelled.select("car_id", "model_year", "km", "transmission", "fuel"), "car_id").first()
    rows = [
        (car["brand"], car["model"], str(car["model_year"]), str(car["km"]), "AUTOMATIC" if car["transmission"] else "manual",
         "benzene" if car["fuel"] == "gas" else car["fuel"].upper(), car["class_new"].title()),
        ("NoSuchBrand", car["model"], "2018", "5", "Manual", "gas", "Base"),
        (car["brand"], car["model"], "2018", "5", "Manual", "kerosene", "Base"),
        (car["brand"], car["model"], "2018", "5", "Manual", "gas", "Base"),
    ]
    enc = scoring.encode_requests(scoring.validate_requests(requests(spark, rows)), b.encoders, b.catalog, b.fuels)
    got = enc.orderBy("request_id").collect()
    assert [r["status"] for r in got] == ["ok", "unknown_model", "unknown_fuel", "ok"]
    assert got[0]["x_num"] == car["x_num"] and got[0]["model_slot"] == car["model_slot"] and got[0]["fuel_slot"] == car["fuel_slot"]
    scored = scoring.predict_prices(enc, b.linear)
    quotes = scoring.price_quote(scored, b.averages).orderBy("request_id").collect()
    assert quotes[1]["message"] == scoring.NO_DATA and quotes[1]["estimate"] is None
    assert quotes[0]["message"].startswith("Estimated price: ") and quotes[0]["avg_price"] is not None
