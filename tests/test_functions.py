"""Hand-written cases for the column functions and the cleaning rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from motorlot.functions import text as T
from motorlot.operators import cleaning


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("title,year", [("Kia Rio 2018", 2018), ("Fiat Uno", None), ("Peugeot 3008", 3008),
                                        ("X 99999999999", None), (None, None)])
def test_title_year(spark, title, year):
    assert one(spark, T.title_year, title) == year


@pytest.mark.parametrize("text,value", [("85,000 Km", 85000), ("- Km", 0), ("-1.5", 15), (None, None),
                                        ("99999999999", None), ("2147483647", 2147483647), ("2147483648", None),
                                        ("000000000000123", 123)])
def test_digits_to_int(spark, text, value):
    assert one(spark, T.digits_to_int, text) == value


def test_price_token_and_fingerprint(spark):
    df = spark.createDataFrame([("101", "450,000 EGP")], "id string, p string")
    r = df.select(T.price_token("p").alias("t")).select("t", T.fingerprint(F.lit("101"), F.col("t")).alias("f")).first()
    assert (r["t"], r["f"]) == ("450000", "101-450000")


@pytest.mark.parametrize("raw,expected", [
    ("A/T / F/O", "full option"), ("M/T / Base", "base"), ("Automatic", "standard"), ("None", "standard"),
    ("Basic", "standard"), ("", "standard"), ("AUTOMATIC", "automatic"), ("Automtic / f/o", "full option"),
    ("A/T /  Style", "style"), ("Manual / Top  Line", "top  line"),
])
def test_clean_class(spark, raw, expected):
    assert one(spark, lambda c: T.standardize_class(T.clean_class(c)), raw) == expected


@pytest.mark.parametrize("raw,key", [(None, "Basic"), ("", "Basic"), ("None", "Basic"), ("None / None", "Basic / Basic"),
                                     ("none", "none"), ("A/T", "A/T")])
def test_class_key(spark, raw, key):
    assert one(spark, T.class_key, raw) == key


@pytest.mark.parametrize("raw,label", [("x-trail 4x4", "X-Trail 4X4"), ("ÉCLAIR gt", "Éclair Gt"), ("", ""), (None, None)])
def test_title_case_runs(spark, raw, label):
    assert one(spark, T.title_case_runs, raw) == label


def test_vehicle_age(spark):
    assert one(spark, lambda c: T.vehicle_age(c, dt.date(2023, 11, 1)), 2018, "v int") == 6


def test_body_and_fuel_relabel(spark):
    assert one(spark, T.normalize_body, "Minivan") == "mini Vans"
    assert one(spark, T.normalize_body, "sports car") == "sports"
    assert one(spark, T.normalize_body, "SUV") == "SUV"
    assert one(spark, T.fuel_alias, "gas") == "benzene"
    assert one(spark, T.fuel_alias, "natural gas") == "natural gas"


def test_strip_removes_newlines(spark):
    assert one(spark, T.strip_ws, " Rio \n") == "Rio"


def test_city_lookup_exact(spark):
    df = spark.createDataFrame([("Maadi",), ("maadi",), (None,), ("Bilbeis",)], "city string")
    mapping = spark.createDataFrame([("Maadi", "Cairo"), ("Bilbeis", "Sharkia")], "city string, governorate string")
    got = {r["city"]: r["governorate"] for r in cleaning.city_governorate(df, mapping).collect()}
    assert got == {"Maadi": "Cairo", "maadi": "", None: "", "Bilbeis": "Sharkia"}


def test_filters_boundaries(spark):
    rows = [("a", 10, 5, 1901), ("b", 0, 5, 2000), ("c", 10, 0, 2000), ("d", 10, 5, 1900), ("e", 10, 5, None)]
    df = spark.createDataFrame(rows, "car_id string, km int, price int, model_year int")
    assert [r["car_id"] for r in cleaning.valid_listings(df).collect()] == ["a"]
    prices = spark.createDataFrame([("x", 12_000_000), ("y", 12_000_001), ("z", 11_999_999)], "car_id string, price int")
    assert [r["car_id"] for r in cleaning.cap_price(prices).collect()] == ["z"]
    out = prices.withColumn("brand", F.lit("b")).withColumn("model", F.lit("m")).withColumn("model_year", F.lit(1)).withColumn("km", F.lit(1))
    assert [r["car_id"] for r in cleaning.price_outliers(out).collect()] == ["y"]
    cars = spark.createDataFrame([("p", 2024, 100), ("q", 2025, 101), ("r", 2024, 101), ("s", None, 500)],
                                 "car_id string, model_year int, km int")
    assert sorted(r["car_id"] for r in cleaning.drop_new_car_noise(cars).collect()) == ["p", "q", "s"]
