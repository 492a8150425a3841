"""Scoring price requests from the web form: validate, encode, predict, quote.

Every request gets exactly one row and a status; bad input never fails the
job. Lookups (catalog pairs, fuels, ranks, slots) are joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.functions.text import strip_ws
from motorlot.operators.features import Encoders, dense_features, encode
from motorlot.operators.indexing import checked_broadcast
from motorlot.operators.models import LinearModel, MLPModel

FORM_FIELDS = ["brand", "model", "year", "km", "transmission", "fuel", "class"]
KM_MAX = 999_999
YEAR_MIN = 1920
NO_DATA = "Not enough data to predict price"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Stripped form fields plus ``status``, ``km_value`` and ``year_value``.

    Status, the first that applies: missing, bad_km, km_out_of_range,
    bad_year, year_out_of_range (the form allows 1920 up to the year after
    the request), ok.
    """
    df = requests.select("request_id", "requested_at", *[strip_ws(f).alias(f) for f in FORM_FIELDS])
    missing = F.lit(False)
    for f in FORM_FIELDS:
        missing = missing | F.col(f).isNull() | (F.col(f) == "")
    km = F.col("km").try_cast("bigint")
    year = F.col("year").try_cast("bigint")
    max_year = F.year("requested_at") + 1
    status = (
        F.when(missing, "missing")
        .when(~F.col("km").rlike(r"^-?[0-9]+$"), "bad_km")
        .when(~F.coalesce(km.between(0, KM_MAX), F.lit(False)), "km_out_of_range")
        .when(~F.col("year").rlike(r"^[0-9]+$"), "bad_year")
        .when(~F.coalesce(year.between(YEAR_MIN, max_year), F.lit(False)), "year_out_of_range")
        .otherwise("ok")
    )
    df = df.withColumn("status", status)
    ok = F.col("status") == "ok"
    return df.withColumn("km_value", F.when(ok, km).cast("int")).withColumn("year_value", F.when(ok, year).cast("int"))


def fuel_lookup(enc: Encoders) -> DataFrame:
    """One row per fuel slot: stored value, the label shown on the form ('gas' as 'benzene'), slot."""
    fuels = enc.vocabulary.filter(F.col("dimension") == "fuel")
    return fuels.select(
        F.col("value").alias("fuel"),
        F.when(F.col("value") == "gas", "benzene").otherwise(F.col("value")).alias("label"),
        "slot",
    )


def encode_requests(validated: DataFrame, enc: Encoders, catalog: DataFrame, fuels: DataFrame) -> DataFrame:
    """Add status unknown_model / unknown_fuel and the compact features of encodable requests."""
    pairs = catalog.select(F.col("brand").alias("_cb"), F.col("model").alias("_cm")).distinct().withColumn("_known", F.lit(True))
    names = fuels.select(F.col("fuel").alias("_fv"), F.col("fuel").alias("_stored")).unionByName(
        fuels.select(F.col("label").alias("_fv"), F.col("fuel").alias("_stored"))
    ).distinct()
    df = (
        validated.join(checked_broadcast(pairs), (F.col("brand") == F.col("_cb")) & (F.col("model") == F.col("_cm")), "left")
        .join(checked_broadcast(names), F.lower(F.col("fuel")) == F.col("_fv"), "left")
    )
    ok = F.col("status") == "ok"
    status = (
        F.when(~ok, F.col("status"))
        .when(F.col("_known").isNull(), "unknown_model")
        .when(F.col("_stored").isNull(), "unknown_fuel")
        .otherwise("ok")
    )
    df = df.withColumn("status", status).drop("_cb", "_cm", "_known", "_fv")
    enc_df = encode(
        df, enc,
        age=F.lit(enc.as_of_year + 1) - F.col("year_value"),
        km=F.col("km_value"),
        automatic=F.when(F.lower(F.col("transmission")) == "automatic", 1).otherwise(0),
        score=F.when(F.lower(F.col("class")) == "standard", 0).otherwise(1),
        model=F.col("model"), fuel=F.col("_stored"), brand=F.col("brand"), how="left",
    )
    keep = F.col("status") == "ok"
    return (
        enc_df.withColumn("x_num", F.when(keep, F.col("x_num")))
        .withColumn("model_slot", F.when(keep, F.col("model_slot")))
        .withColumn("fuel_slot", F.when(keep, F.col("fuel_slot")))
        .drop("_stored")
    )


def with_dense_features(encoded: DataFrame, enc: Encoders) -> DataFrame:
    return encoded.withColumn("features", F.when(F.col("x_num").isNotNull(), dense_features(enc)))


def predict_prices(encoded: DataFrame, model: LinearModel | MLPModel) -> DataFrame:
    """Price in EGP, exp(y) - 1 of the model's log-price output, for requests with status ok."""
    price = F.when((F.col("status") == "ok") & F.col("x_num").isNotNull(), F.expm1("log_price"))
    return model.score(encoded, "log_price").withColumn("predicted_price", price).drop("log_price")


def price_quote(scored: DataFrame, averages: DataFrame) -> DataFrame:
    """Rounded estimate (halves to even) beside the model's rounded mean price, or a no-data message."""
    avg = averages.select(F.col("brand").alias("_ab"), F.col("model").alias("_am"), F.col("avg_price").alias("_avg"))
    j = scored.join(checked_broadcast(avg), (F.col("brand") == F.col("_ab")) & (F.col("model") == F.col("_am")), "left")
    estimate = F.bround(F.col("predicted_price"), 0).cast("bigint")
    avg_price = F.when(estimate.isNotNull(), F.bround(F.col("_avg"), 0).cast("bigint"))
    message = F.when(
        estimate.isNotNull(),
        F.format_string("Estimated price: %d EGP. (Average price for this model is: %d EGP)", estimate, avg_price),
    ).otherwise(F.lit(NO_DATA))
    return j.withColumn("estimate", estimate).withColumn("avg_price", avg_price).withColumn("message", message).drop(
        "_ab", "_am", "_avg"
    )
