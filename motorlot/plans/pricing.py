"""Price-model jobs: split, encoders, features, training, evaluation, bundle and scoring.

Encoders (brand ranks, one-hot slots, km scaler) are fitted on training rows
only, so hold-out prices never leak into features. The modelled listings and
the encoded training set are written once to reliable storage and reused by
every pass over them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.operators import features as fx
from motorlot.operators import models, reports, scoring
from motorlot.operators.stats import exact_quantiles
from motorlot.plans.frames import analysis_frames
from motorlot.session import ensure_checkpoint_dir, new_work_dir
from motorlot.sources import tables
from motorlot.sources.bundle import Bundle, load_bundle, save_bundle

# What the model learns from and the price form offers, beside model year, km and price.
MODEL_COLUMNS = ["car_id", "transmission", "fuel", "brand", "model", "class_new"]


@dataclass
class Fitted:
    modelled: DataFrame  # with split
    encoders: fx.Encoders
    encoded: DataFrame  # encodable modelled rows: car_id, split, label, x_num, model_slot, fuel_slot


def fit(spark: SparkSession, root: str, seed: int = 0) -> Fitted:
    ensure_checkpoint_dir(spark)
    fr = analysis_frames(spark, root, MODEL_COLUMNS)
    modelled = fx.train_test_split(fr.modelled, seed=seed).checkpoint(eager=True)
    enc = fx.fit_encoders(modelled.filter(F.col("split") == "train"), fr.as_of.year)
    encoded = (
        fx.encode_listings(modelled, enc)
        .withColumn("label", fx.log_price(F.col("price")))
        .select("car_id", "split", "label", "x_num", "model_slot", "fuel_slot", "brand", "model", "price", "class_new")
        .checkpoint(eager=True)
    )
    return Fitted(modelled=modelled, encoders=enc, encoded=encoded)


def _train(f: Fitted) -> DataFrame:
    return f.encoded.filter(F.col("split") == "train")


def _test(f: Fitted) -> DataFrame:
    return f.encoded.filter(F.col("split") == "test")


def fit_linear(f: Fitted) -> models.LinearModel:
    return models.train_linear(_train(f), f.encoders.n_fuels)


def predictions(f: Fitted, model: models.LinearModel | models.MLPModel) -> DataFrame:
    """Actual and predicted log price of the hold-out listings."""
    return model.score(_test(f), "predicted").select("car_id", F.col("label").alias("actual"), "predicted")


def fit_mlp(f: Fitted, batch_size: int = 4, seed: int = 0) -> models.MLPModel:
    return models.train_mlp(_train(f), f.encoders.n_models, f.encoders.n_fuels, batch_size=batch_size, seed=seed)


def price_factors(f: Fitted, share: float = 0.8, folds: int = 5) -> DataFrame:
    """Factors low and high around an estimate that hold ``share`` of asking prices between them.

    They are quantiles of price over estimate for training cars, each estimated by
    a model fitted on the other folds, since a model is too sure of its own cars.
    """
    train = _train(f).withColumn("fold", F.pmod(F.xxhash64("car_id"), F.lit(folds)))
    errors = None
    for k in range(folds):
        model = models.train_linear(train.where(F.col("fold") != k), f.encoders.n_fuels)
        part = model.score(train.where(F.col("fold") == k), "y").select((F.col("label") - F.col("y")).alias("error"))
        errors = part if errors is None else errors.unionByName(part)
    cuts = exact_quantiles(errors, "error", {"low": (1 - share) / 2, "high": (1 + share) / 2})
    return cuts.select(F.exp(F.least("low", F.lit(0.0))).alias("low"), F.exp(F.greatest("high", F.lit(0.0))).alias("high"))


def with_range(scored: DataFrame, estimate: str, factors: DataFrame) -> DataFrame:
    """Add ``low`` and ``high``, the likely price range around the column ``estimate``."""
    one = factors.select("low").scalar(), factors.select("high").scalar()
    return scored.withColumns({name: F.col(estimate) * factor for name, factor in zip(("low", "high"), one)})


def catalog(f: Fitted) -> DataFrame:
    """One serving row per training listing with its brand rank and model slot."""
    ranks = f.encoders.ranks.select("brand", "brand_rank")
    return _train(f).join(ranks, "brand").select("car_id", "brand", "model", "price", "class_new", "brand_rank", "model_slot")


def build_bundle(spark: SparkSession, root: str, f: Fitted, linear: models.LinearModel, mlp=None) -> Bundle:
    averages = reports.model_avg_price(f.modelled)
    return Bundle(
        linear=linear, encoders=f.encoders, catalog=catalog(f), fuels=scoring.fuel_lookup(f.encoders),
        averages=averages, mlp=mlp,
    )


# ---------------------------------------------------------------- jobs


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """A seeded 80/20 split of the modelled listings that depends only on car_id."""
    return fx.train_test_split(analysis_frames(spark, root, ["car_id"]).modelled).select("car_id", "split")


def brand_rank(spark: SparkSession, root: str) -> DataFrame:
    """Brands ranked from cheapest to dearest mean training price."""
    return fit(spark, root).encoders.ranks


def model_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """One-hot slots of the model names and fuels seen in training."""
    return fit(spark, root).encoders.vocabulary


def km_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Median and interquartile range of training km, the mileage scaler."""
    return fit(spark, root).encoders.scaler


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature vectors and log-price labels of every encodable modelled listing."""
    f = fit(spark, root)
    return f.encoded.select("car_id", "split", "label", fx.dense_features(f.encoders).alias("features"))


def train_linear_price(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit on log price; predictions for the hold-out listings."""
    f = fit(spark, root)
    return predictions(f, fit_linear(f))


def train_price_mlp(spark: SparkSession, root: str, batch_size: int = 4) -> DataFrame:
    """Neural network fit on log price; predictions for the hold-out listings."""
    f = fit(spark, root)
    return predictions(f, fit_mlp(f, batch_size=batch_size))


def _evaluation(spark: SparkSession, f: Fitted, scored: dict[str, DataFrame]) -> DataFrame:
    test_rows = f.modelled.filter(F.col("split") == "test").select("car_id")
    unencodable = test_rows.join(f.encoded.select("car_id"), "car_id", "left_anti").count()
    out = None
    for name, df in scored.items():
        r = models.r_squared(df).select(F.lit(name).alias("model"), "n", F.lit(unencodable).cast("bigint").alias("n_unencodable"), "r2")
        out = r if out is None else out.unionByName(r)
    return out


def evaluate_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out R-squared of the linear and neural models and the count of unencodable rows."""
    f = fit(spark, root)
    scored = {
        "linear": predictions(f, fit_linear(f)).checkpoint(eager=True),
        "mlp": predictions(f, fit_mlp(f)).checkpoint(eager=True),
    }
    return _evaluation(spark, f, scored)


def feature_lookups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The serving catalog; the fuel lookup is written beside it."""
    f = fit(spark, root)
    out = out or new_work_dir(spark, "lookups")
    scoring.fuel_lookup(f.encoders).write.mode("overwrite").parquet(f"{out}/fuels")
    catalog(f).write.mode("overwrite").parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog")


def model_bundle_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the fitted linear bundle, load it back and score the hold-out rows with it."""
    f = fit(spark, root)
    path = path or new_work_dir(spark, "bundle")
    save_bundle(spark, build_bundle(spark, root, f, fit_linear(f)), path)
    loaded = load_bundle(spark, path)
    # Encoded anew with the stored encoders, so that every part of the bundle is used.
    test = fx.encode_listings(f.modelled.filter(F.col("split") == "test"), loaded.encoders)
    test = test.withColumn("split", F.lit("test")).withColumn("label", fx.log_price(F.col("price")))
    return predictions(Fitted(f.modelled, loaded.encoders, test), loaded.linear)


def train_price_model(spark: SparkSession, root: str, path: str | None = None, batch_size: int = 4) -> DataFrame:
    """Whole training job: evaluation rows of both models plus the training row count; saves the bundle."""
    f = fit(spark, root)
    path = path or new_work_dir(spark, "bundle")
    linear, mlp = fit_linear(f), fit_mlp(f, batch_size=batch_size)
    bundle = build_bundle(spark, root, f, linear, mlp)
    save_bundle(spark, bundle, path)
    scored = {
        "linear": predictions(f, linear).checkpoint(eager=True),
        "mlp": predictions(f, mlp).checkpoint(eager=True),
    }
    n_train = _train(f).count()
    ev = _evaluation(spark, f, scored)
    return ev.select("model", F.lit(n_train).cast("bigint").alias("n_train"), "n", "n_unencodable", "r2")


# ---------------------------------------------------------------- scoring


def _scoring_bundle(spark: SparkSession, root: str) -> Bundle:
    """Fit the linear bundle on the listings, save it, and load it as a scoring job would."""
    f = fit(spark, root)
    path = new_work_dir(spark, "bundle")
    save_bundle(spark, build_bundle(spark, root, f, fit_linear(f)), path)
    return load_bundle(spark, path)


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Status and parsed km and year of each price request's form fields."""
    return scoring.validate_requests(tables.requests(spark, root)).select("request_id", "status", "km_value", "year_value")


def _encoded_requests(spark: SparkSession, root: str, b: Bundle) -> DataFrame:
    validated = scoring.validate_requests(tables.requests(spark, root))
    return scoring.encode_requests(validated, b.encoders, b.catalog, b.fuels)


def encode_requests(spark: SparkSession, root: str) -> DataFrame:
    """Price requests turned into feature vectors, with a status per request."""
    b = _scoring_bundle(spark, root)
    enc = scoring.with_dense_features(_encoded_requests(spark, root, b), b.encoders)
    return enc.select("request_id", "status", "features")


def predict_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price estimates in EGP for every request, with a status instead of failures."""
    b = _scoring_bundle(spark, root)
    return scoring.predict_prices(_encoded_requests(spark, root, b), b.linear).select("request_id", "status", "predicted_price")


def price_quote(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's quote text per request: rounded estimate beside the model's mean price."""
    b = _scoring_bundle(spark, root)
    scored = scoring.predict_prices(_encoded_requests(spark, root, b), b.linear)
    return scoring.price_quote(scored, b.averages).select("request_id", "estimate", "avg_price", "message")


def quote_requests(requests: DataFrame, bundle: Bundle, model: models.LinearModel | models.MLPModel) -> DataFrame:
    """Status, price estimate and quote text of every request, from a model of the bundle."""
    validated = scoring.validate_requests(requests)
    encoded = scoring.encode_requests(validated, bundle.encoders, bundle.catalog, bundle.fuels)
    quoted = scoring.price_quote(scoring.predict_prices(encoded, model), bundle.averages)
    return quoted.select("request_id", "status", "predicted_price", "message")


def score_requests(
    spark: SparkSession, requests: DataFrame, bundle_path: str, out: str, network: bool = False
) -> DataFrame:
    """Validate, encode, score and quote every request with a saved bundle; write the quotes table.

    The bundle's linear model gives the estimates, or with ``network`` its neural network.
    """
    b = load_bundle(spark, bundle_path)
    model = b.mlp if network else b.linear
    if model is None:
        raise ValueError(f"the bundle in {bundle_path} was saved without a network")
    quote_requests(requests, b, model).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def price_ranges(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Estimates of the hold-out cars with a range that holds four of five asking prices.

    The range is saved with the serving bundle, and one for every valid request
    is written beside it.
    """
    f, out = fit(spark, root), out or new_work_dir(spark, "price-ranges")
    bundle = build_bundle(spark, root, f, fit_linear(f))
    bundle.ranges = price_factors(f)
    save_bundle(spark, bundle, f"{out}/bundle")
    loaded = load_bundle(spark, f"{out}/bundle")
    quotes = quote_requests(tables.requests(spark, root), loaded, loaded.linear).where("status = 'ok'")
    asked = with_range(quotes, "predicted_price", loaded.ranges).select("request_id", F.col("predicted_price").alias("estimate"), "low", "high")
    asked.write.mode("overwrite").parquet(f"{out}/requests")
    scored = loaded.linear.score(_test(f), "y").withColumn("estimate", F.expm1("y"))
    return with_range(scored, "estimate", loaded.ranges).select("car_id", "price", "estimate", "low", "high")


def batch_price_quotes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train and save the bundle, then score all requests with the saved bundle."""
    out = out or new_work_dir(spark, "quotes")
    bundle_path = f"{out}/bundle"
    train_price_model(spark, root, path=bundle_path).collect()
    return score_requests(spark, tables.requests(spark, root), bundle_path, f"{out}/quotes")
