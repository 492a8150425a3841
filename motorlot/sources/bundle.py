"""Saving and loading the price-model bundle: models, encoders and serving lookups.

A bundle is a folder of small Parquet tables. Saving to the same folder
again replaces every table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from motorlot.operators.features import Encoders
from motorlot.operators.models import LAYER_ROWS, LinearModel, MLPModel
from motorlot.schemas import struct
from motorlot.sources import storage

_LINEAR = struct("intercept double, w_num array<double>, w_fuel array<double>")
_META = struct("as_of_year int, n_models int, n_fuels int")
_MLP = struct(LAYER_ROWS)


@dataclass
class Bundle:
    linear: LinearModel
    encoders: Encoders
    catalog: DataFrame
    fuels: DataFrame
    averages: DataFrame
    mlp: MLPModel | None = None
    ranges: DataFrame | None = None  # low, high: factors around an estimate of the linear model


def save_bundle(spark: SparkSession, b: Bundle, path: str) -> None:
    lin = b.linear
    spark.createDataFrame([(lin.intercept, lin.w_num, lin.w_fuel)], _LINEAR).write.mode("overwrite").parquet(f"{path}/linear")
    lin.w_model.write.mode("overwrite").parquet(f"{path}/linear_models")
    e = b.encoders
    spark.createDataFrame([(e.as_of_year, e.n_models, e.n_fuels)], _META).write.mode("overwrite").parquet(f"{path}/meta")
    e.scaler.write.mode("overwrite").parquet(f"{path}/scaler")
    e.ranks.write.mode("overwrite").parquet(f"{path}/brand_rank")
    e.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
    b.catalog.write.mode("overwrite").parquet(f"{path}/catalog")
    b.fuels.write.mode("overwrite").parquet(f"{path}/fuels")
    b.averages.write.mode("overwrite").parquet(f"{path}/averages")
    spark.createDataFrame(b.mlp.to_rows() if b.mlp is not None else [], _MLP).write.mode("overwrite").parquet(f"{path}/mlp")


    if b.ranges is not None:
        b.ranges.write.mode("overwrite").parquet(f"{path}/ranges")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    lin = spark.read.parquet(f"{path}/linear").first()
    meta = spark.read.parquet(f"{path}/meta").first()
    enc = Encoders(
        ranks=spark.read.parquet(f"{path}/brand_rank"),
        vocabulary=spark.read.parquet(f"{path}/vocabulary"),
        scaler=spark.read.parquet(f"{path}/scaler"),
        n_models=meta["n_models"],
        n_fuels=meta["n_fuels"],
        as_of_year=meta["as_of_year"],
    )
    layers = spark.read.parquet(f"{path}/mlp").collect()
    return Bundle(
        linear=LinearModel(lin["intercept"], list(lin["w_num"]), list(lin["w_fuel"]), spark.read.parquet(f"{path}/linear_models")),
        encoders=enc,
        catalog=spark.read.parquet(f"{path}/catalog"),
        fuels=spark.read.parquet(f"{path}/fuels"),
        averages=spark.read.parquet(f"{path}/averages"),
        mlp=MLPModel.from_rows(layers, meta["n_models"], meta["n_fuels"]) if layers else None,
        ranges=spark.read.parquet(f"{path}/ranges") if storage.is_complete(spark, f"{path}/ranges") else None,
    )
