"""The analysis frames: valid, cleaned, capped and modelled listings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.functions.text import clean_class, normalize_body, standardize_class, vehicle_age
from motorlot.operators.indexing import checked_broadcast

PRICE_CAP = 12_000_000
NEW_CAR_YEAR = 2024
NEW_CAR_MAX_KM = 100

CLEAN_COLUMNS = [
    "car_id", "model_year", "ad_date", "transmission", "price", "km", "color", "fuel", "city",
    "model", "brand", "class", "class_new", "body", "governorate", "age",
]
# Columns that the frames' filters read.
FILTER_COLUMNS = ["model_year", "price", "km"]
DERIVED_FROM = {"class_new": "class", "age": "model_year", "governorate": "city"}


def valid_listings(view: DataFrame) -> DataFrame:
    """Listings with km > 0, price > 0 and model_year > 1900 (NULL fails)."""
    return view.filter((F.col("km") > 0) & (F.col("price") > 0) & (F.col("model_year") > 1900))


def city_governorate(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Exact, case-sensitive city lookup; a miss (or NULL city) gives ''.

    The mapping is a small fixed lookup, broadcast after a size check.
    """
    m = checked_broadcast(mapping.select("city", F.col("governorate").alias("_gov")))
    return df.join(m, "city", "left").withColumn("governorate", F.coalesce("_gov", F.lit(""))).drop("_gov")


def view_columns(columns: list[str]) -> list[str]:
    """The columns of the listing view that clean ``columns`` are made from."""
    return list(dict.fromkeys(DERIVED_FROM.get(c, c) for c in columns))


def clean_listings(view: DataFrame, mapping: DataFrame, as_of: _dt.date, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """Valid listings with governorate, cleaned trim, age and normalised body, or those of them in ``columns``."""
    df = valid_listings(view)
    if "governorate" in columns:
        df = city_governorate(df, mapping)
    made = {
        "class_new": standardize_class(clean_class("class")),
        "age": vehicle_age("model_year", as_of),
        "body": normalize_body("body"),
    }
    return df.withColumns({c: made[c] for c in columns if c in made}).select(*columns)


def cap_price(clean: DataFrame, limit: int = PRICE_CAP) -> DataFrame:
    """Listings priced strictly below the cap."""
    return clean.filter(F.col("price") < limit)


def price_outliers(clean: DataFrame, limit: int = PRICE_CAP) -> DataFrame:
    """Listings priced strictly above the cap, for review."""
    return clean.filter(F.col("price") > limit).select("car_id", "brand", "model", "price", "model_year", "km")


def drop_new_car_noise(capped: DataFrame, year: int = NEW_CAR_YEAR, max_km: int = NEW_CAR_MAX_KM) -> DataFrame:
    """Drop cars of exactly that model year that show more than ``max_km``."""
    noisy = (F.col("model_year") == year) & (F.col("km") > max_km)
    return capped.filter(~F.coalesce(noisy, F.lit(False)))


def price_pairs(modelled: DataFrame, brands: list[str] | None = None) -> DataFrame:
    """Price against model year and km per listing, for all or chosen brands."""
    df = modelled if brands is None else modelled.filter(F.col("brand").isin(*brands))
    return df.select("car_id", "brand", "model_year", "km", "price")
