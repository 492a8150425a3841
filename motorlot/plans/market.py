"""Market-monitoring jobs: trends, price index, days on sale, comparable cars, valuations and snapshot audits."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.operators import audit, cleaning, market, scoring
from motorlot.operators import comparables as near
from motorlot.operators import features as fx
from motorlot.operators import models
from motorlot.operators.indexing import checked_broadcast, contiguous_index
from motorlot.plans import warehouse as wp
from motorlot.plans.frames import analysis_frames, listing_source
from motorlot.plans.pricing import MODEL_COLUMNS
from motorlot.session import materialize, new_work_dir
from motorlot.sources import tables

FOLDS = 5


def _facts_of_states(spark: SparkSession, state_root: str, days: list[_dt.date]) -> DataFrame:
    """The fact tables of all ``days``, each row with its state's date, ``as_of``."""
    facts = spark.read.parquet(*[f"{wp.state_dir(state_root, day)}/{wp.FACT_TABLE}" for day in days])
    day = F.regexp_extract(F.col("_metadata.file_path"), rf"/(\d{{4}}-\d{{2}}-\d{{2}})/{wp.FACT_TABLE}/", 1).cast("date")
    return facts.select("*", day.alias("as_of"))


def trend_of_states(spark: SparkSession, state_root: str) -> DataFrame:
    """Brand shares and mean prices after every load, from the stored warehouse states alone."""
    days = wp.stored_days(spark, state_root)
    if not days:
        raise FileNotFoundError(f"no completed warehouse state in {state_root}")
    newest = wp.read_state(spark, wp.state_dir(state_root, days[-1]))
    return market.market_trend(_facts_of_states(spark, state_root, days), newest.classes)


def market_trend(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Each brand's share and mean price after every daily load; without ``state_root`` the loads run first."""
    if state_root is None:
        state_root = new_work_dir(spark, "replay")
        wp.daily_replay_state(spark, root, state_root)
    return trend_of_states(spark, state_root)


def price_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily index of asking prices per brand and overall, unmoved by cars that join or leave."""
    brands, _ = listing_source(spark, root, ["car_id", "brand"])
    return market.price_index(tables.listings(spark, root), brands)


def days_on_market(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, the share of cars still on sale after so many days."""
    brands, _ = listing_source(spark, root, ["car_id", "brand"])
    return market.days_on_market(tables.listings(spark, root), brands)


def comparable_listings(spark: SparkSession, root: str) -> DataFrame:
    """The five listed cars most like the one in each valid price request."""
    listed = analysis_frames(spark, root, ["car_id", "brand", "model"]).modelled
    return near.comparable_listings(scoring.validate_requests(tables.requests(spark, root)), listed)


def audit_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Listing rows per snapshot date and status; those that a load can't use are written to a quarantine table."""
    listings = tables.listings(spark, root)
    path = f"{out or new_work_dir(spark, 'audit')}/quarantine"
    audit.audit_listings(listings).where("status != 'usable'").write.mode("overwrite").parquet(path)
    unusable = spark.read.parquet(path).groupBy("snapshot_date", "status").agg(F.count(F.lit(1)).alias("count"))
    landed = listings.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("count"))
    rest = landed.unionByName(unusable.select("snapshot_date", (-F.col("count")).alias("count"))).groupBy("snapshot_date")
    usable = rest.agg(F.sum("count").alias("count")).where("count > 0")
    return unusable.unionByName(usable.select("snapshot_date", F.lit("usable").alias("status"), "count"))


def _valued(known: DataFrame, cars: DataFrame, year: int) -> DataFrame:
    """``cars`` with ``estimate``, by encoders and a linear model fitted on ``known``; NULL for names or fuels not in it."""
    encoders = fx.fit_encoders(known, year)
    train = fx.encode_listings(known, encoders).withColumn("label", fx.log_price(F.col("price")))
    scored = models.train_linear(train, encoders.n_fuels).score(fx.encode_listings(cars, encoders, how="left"), "log_price")
    return scored.withColumn("estimate", F.when(F.col("x_num").isNotNull(), F.expm1("log_price")))


def value_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every car on sale with its asking price and what a price model that never saw it expects.

    Cars of the same brand, model and fuel are dealt evenly to folds. Each fold is
    valued by encoders and a linear model fitted on the others.
    """
    frames = analysis_frames(spark, root, MODEL_COLUMNS)
    alike = {f"_{c}": F.coalesce(F.col(c), F.lit("")) for c in ("brand", "model", "fuel")}
    dealt = contiguous_index(frames.modelled.withColumns(alike), ["car_id"], "place", list(alike), data_type="long")
    dealt = materialize(dealt.withColumn("fold", F.col("place") % FOLDS).drop("place", *alike), "folds")
    folds = [(dealt.where(F.col("fold") != k), dealt.where(F.col("fold") == k)) for k in range(FOLDS)]
    valued = reduce(DataFrame.unionByName, [_valued(others, own, frames.as_of.year) for others, own in folds])
    on_sale = tables.listings(spark, root).where(F.col("snapshot_date") == F.lit(frames.as_of)).select("car_id").distinct()
    gap = 100 * F.try_divide(F.col("price") - F.col("estimate"), F.col("estimate"))
    return valued.join(on_sale, "car_id", "left_semi").select("car_id", "brand", "model", "price", "estimate", gap.alias("gap_pct"))


def backtest_price_model(spark: SparkSession, root: str, state_root: str | None = None, out: str | None = None) -> DataFrame:
    """Each day's new cars with the price that a model fitted on the day before expects.

    The days are the stored warehouse states; without ``state_root`` the loads run
    first. A report with R-squared and counts per day is written beside the result.
    """
    if state_root is None:
        state_root = new_work_dir(spark, "replay")
        wp.daily_replay_state(spark, root, state_root)
    days = wp.stored_days(spark, state_root)
    newest = wp.read_state(spark, wp.state_dir(state_root, days[-1]))
    named = _facts_of_states(spark, state_root, days).join(checked_broadcast(newest.classes), "class_id")
    columns = [*MODEL_COLUMNS, "model_year", "km", "price", "as_of"]
    clean = cleaning.clean_listings(named, tables.cities(spark, root), days[-1], columns)
    modelled = materialize(cleaning.drop_new_car_noise(cleaning.cap_price(clean)), "modelled-days", partition_by="as_of")
    first = materialize(modelled.groupBy("car_id").agg(F.min("as_of").alias("as_of")), "first-days")

    path, parts = out or new_work_dir(spark, "backtest"), []
    for before, day in zip(days, days[1:]):
        known = modelled.where(F.col("as_of") == F.lit(before))
        new = modelled.where(F.col("as_of") == F.lit(day)).join(first, ["car_id", "as_of"], "left_semi")
        parts.append(_valued(known, new, before.year).withColumn("as_of", F.lit(day)))
    columns = ["as_of", "car_id", "brand", "model", "price", "estimate"]
    empty = modelled.withColumn("estimate", F.lit(None).cast("double")).select(*columns).limit(0)
    reduce(DataFrame.unionByName, [p.select(*columns) for p in parts], empty).write.mode("overwrite").parquet(f"{path}/cars")
    cars = spark.read.parquet(f"{path}/cars")
    actual, error = F.when(F.col("estimate").isNotNull(), F.log1p("price")), F.log1p("price") - F.log1p("estimate")
    report = cars.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("new_cars"), F.count("estimate").alias("priced"), (1 - F.try_divide(F.sum(error * error), F.regr_sxx(actual, actual))).alias("r2")
    )
    report.write.mode("overwrite").parquet(f"{path}/report")
    return cars
