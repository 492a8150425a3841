"""Price-model features: split, brand ranks, one-hot vocabularies, km scaler, feature vectors.

Encoders are fitted on training rows only. A feature vector is kept in a
compact form while training and scoring, ``x_num`` (age, scaled km,
automatic flag, trim score, brand rank) plus the model-name slot and the fuel
slot; ``dense_features`` spells it out as one array when a caller needs it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlot.operators.indexing import checked_broadcast, contiguous_index
from motorlot.operators.stats import exact_quantiles

NUMERIC_FEATURES = ["age", "km_scaled", "automatic", "class_score", "brand_rank"]
TEST_FRACTION = 0.2
# Weyl-sequence multipliers (golden ratio and plastic number conjugates):
# consecutive ids land evenly spread in [0, 1), so the hold-out share stays
# close to its target even on small tables.
_PHI = 0.6180339887498949
_PSI = 0.7548776662466927


def split_unit(car_id: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by (seed, car_id) alone."""
    num = car_id.try_cast("bigint")
    weyl = F.pmod(F.pmod(num, F.lit(2**31)).cast("double") * F.lit(_PHI) + F.lit(seed * _PSI), F.lit(1.0))
    hashed = F.pmod(F.xxhash64(F.lit(seed), car_id), F.lit(1_000_003)).cast("double") / F.lit(1_000_003.0)
    return F.when(num.isNotNull(), weyl).otherwise(hashed)


def train_test_split(df: DataFrame, test: float = TEST_FRACTION, seed: int = 0) -> DataFrame:
    """Add ``split`` ('train' or 'test'); the choice depends only on seed and car_id."""
    return df.withColumn("split", F.when(split_unit(F.col("car_id"), seed) < test, "test").otherwise("train"))


def class_score(class_new: Column) -> Column:
    """0 for the standard trim, 1 otherwise (NULL included)."""
    return F.when(class_new == "standard", F.lit(0)).otherwise(F.lit(1))


def brand_rank(train: DataFrame) -> DataFrame:
    """Brands ranked 0.. from cheapest to dearest mean training price, ties by brand."""
    means = train.filter(F.col("brand").isNotNull()).groupBy("brand").agg(F.avg("price").alias("avg_price"))
    return contiguous_index(means, ["avg_price", "brand"], "brand_rank").select("brand", "avg_price", "brand_rank")


def model_vocabulary(train: DataFrame) -> DataFrame:
    """One slot per model name and per fuel seen in training, in ascending order within each."""
    values = (
        train.select(F.lit("model").alias("dimension"), F.col("model").alias("value"))
        .unionByName(train.select(F.lit("fuel").alias("dimension"), F.col("fuel").alias("value")))
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    return contiguous_index(values, ["value"], "slot", ["dimension"]).select("dimension", "value", "slot")


def km_scaler(train: DataFrame) -> DataFrame:
    """Median and interquartile range of training km (interpolated; a zero range counts as 1)."""
    q = exact_quantiles(train.select("km"), "km", {"q1": 0.25, "median": 0.5, "q3": 0.75}, method="linear")
    iqr = F.col("q3") - F.col("q1")
    return q.select("n", "q1", "median", "q3", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("iqr"))


@dataclass
class Encoders:
    """Everything fitted on training rows that turns a listing into a feature vector."""

    ranks: DataFrame  # brand, avg_price, brand_rank
    vocabulary: DataFrame  # dimension, value, slot
    scaler: DataFrame  # n, q1, median, q3, iqr (one row)
    n_models: int
    n_fuels: int
    as_of_year: int

    @property
    def width(self) -> int:
        return len(NUMERIC_FEATURES) + self.n_models + self.n_fuels


def fit_encoders(train: DataFrame, as_of_year: int) -> Encoders:
    vocab = model_vocabulary(train).checkpoint(eager=True)
    sizes = {r["dimension"]: r["n"] for r in vocab.groupBy("dimension").agg(F.count(F.lit(1)).alias("n")).collect()}
    return Encoders(
        ranks=brand_rank(train).checkpoint(eager=True),
        vocabulary=vocab,
        scaler=km_scaler(train).checkpoint(eager=True),
        n_models=int(sizes.get("model", 0)),
        n_fuels=int(sizes.get("fuel", 0)),
        as_of_year=as_of_year,
    )


def encode(df: DataFrame, enc: Encoders, age: Column, km: Column, automatic: Column, score: Column,
           model: Column, fuel: Column, brand: Column, how: str = "inner") -> DataFrame:
    """Attach ``x_num``, ``model_slot`` and ``fuel_slot``; ``how='left'`` keeps rows that do not encode.

    The lookups (brands, model names, fuels) are broadcast after a check of
    their size, so that a common brand or fuel doesn't gather in one task.
    """
    models = enc.vocabulary.filter(F.col("dimension") == "model").select(F.col("value").alias("_mv"), F.col("slot").alias("model_slot"))
    fuels = enc.vocabulary.filter(F.col("dimension") == "fuel").select(F.col("value").alias("_fv"), F.col("slot").alias("fuel_slot"))
    ranks = enc.ranks.select(F.col("brand").alias("_bv"), "brand_rank")
    out = (
        df.withColumn("_m", model).withColumn("_f", fuel).withColumn("_b", brand)
        .join(checked_broadcast(models), F.col("_m") == F.col("_mv"), how)
        .join(checked_broadcast(fuels), F.col("_f") == F.col("_fv"), how)
        .join(checked_broadcast(ranks), F.col("_b") == F.col("_bv"), how)
        .withColumn("_med", enc.scaler.select("median").scalar())
        .withColumn("_iqr", enc.scaler.select("iqr").scalar())
    )
    xs = F.array(
        age.cast("double"),
        ((km - F.col("_med")) / F.col("_iqr")).cast("double"),
        automatic.cast("double"),
        score.cast("double"),
        F.col("brand_rank").cast("double"),
    )
    encoded = F.col("model_slot").isNotNull() & F.col("fuel_slot").isNotNull() & F.col("brand_rank").isNotNull()
    return out.withColumn("x_num", F.when(encoded, xs)).drop("_m", "_f", "_b", "_mv", "_fv", "_bv", "_med", "_iqr", "brand_rank")


def encode_listings(df: DataFrame, enc: Encoders, how: str = "inner") -> DataFrame:
    """Feature columns of modelled listings (their age was counted as of the encoders' year)."""
    return encode(
        df, enc,
        age=F.lit(enc.as_of_year + 1) - F.col("model_year"),
        km=F.col("km"),
        automatic=F.when(F.col("transmission"), 1).otherwise(0),
        score=class_score(F.col("class_new")),
        model=F.col("model"), fuel=F.col("fuel"), brand=F.col("brand"), how=how,
    )


def dense_features(enc: Encoders) -> Column:
    """The full vector: numeric features, then one indicator per model slot, then per fuel slot."""
    def one_hot(slot: str, n: int) -> Column:
        if n == 0:
            return F.array().cast("array<double>")
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.when(i == F.col(slot), 1.0).otherwise(0.0))

    return F.concat(F.col("x_num"), one_hot("model_slot", enc.n_models), one_hot("fuel_slot", enc.n_fuels))


def log_price(price: Column) -> Column:
    return F.log1p(price.cast("double"))
