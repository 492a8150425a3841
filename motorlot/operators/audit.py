"""Checking landed snapshots before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.functions.text import digits_to_int
from motorlot.operators.indexing import number_rows
from motorlot.schemas import STAGED_COLUMNS


def audit_listings(listings: DataFrame) -> DataFrame:
    """Every listing row with ``status``: usable, or the first reason why a load can't use it.

    superseded: another row of the car and day is the one that staging takes, be
    it an exact repeat; no_model: brand or model is unknown; no_price, no_km and
    no_year: what staging makes of the value is NULL or 0, for years up to 1900.
    """
    payload = [c for c in STAGED_COLUMNS if c not in ("car_id", "ad_date")]
    numbered = number_rows(listings, "_row")
    order = F.struct("ad_date", "indx", *payload, (-F.col("_row")).alias("_row"))
    taken = numbered.where("car_id is not null").groupBy("snapshot_date", "car_id").agg(F.max(order).alias("_w"))
    taken = taken.select((-F.col("_w._row")).alias("_row"), F.lit(True).alias("_taken"))
    unknown = lambda value, least: F.coalesce(value <= least, F.lit(True))
    status = (
        F.when(F.col("_taken").isNull(), "superseded")
        .when(F.col("brand").isNull() | F.col("model").isNull(), "no_model")
        .when(unknown(digits_to_int(F.col("price")), 0), "no_price")
        .when(unknown(digits_to_int(F.col("km")), 0), "no_km")
        .when(unknown(F.col("model_year").try_cast("smallint"), 1900), "no_year")
        .otherwise("usable")
    )
    return numbered.join(taken, "_row", "left").select(*listings.columns, status.alias("status"))
