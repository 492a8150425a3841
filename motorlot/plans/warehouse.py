"""Warehouse jobs: staging, the first load, daily loads and their replay.

A daily state is written to its own dated folder
``<state_root>/<yyyy-MM-dd>/{cars_data,cars_classes_data,cars_body_data}``.
Writing a day again replaces its folder, so a retried run has no double
effect, and a replay that stops resumes after the last day whose three
tables committed.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.operators import warehouse as wh
from motorlot.operators.literal_load import literal_full_load, literal_incremental_load
from motorlot.session import new_work_dir
from motorlot.sources import storage, tables

FACT_TABLE = "cars_data"
CLASS_TABLE = "cars_classes_data"
BODY_TABLE = "cars_body_data"


class WarehouseCheckError(AssertionError):
    """A key law of the warehouse does not hold."""


# ---------------------------------------------------------------- state I/O


def state_dir(state_root: str, day: _dt.date) -> str:
    return f"{state_root.rstrip('/')}/{day.isoformat()}"


def read_state(spark: SparkSession, path: str) -> wh.WarehouseState:
    return wh.WarehouseState(
        fact=spark.read.parquet(f"{path}/{FACT_TABLE}"),
        classes=spark.read.parquet(f"{path}/{CLASS_TABLE}"),
        bodies=spark.read.parquet(f"{path}/{BODY_TABLE}"),
    )


def state_complete(spark: SparkSession, path: str) -> bool:
    return all(storage.is_complete(spark, f"{path}/{t}") for t in (BODY_TABLE, CLASS_TABLE, FACT_TABLE))


def stored_days(spark: SparkSession, state_root: str) -> list[_dt.date]:
    """The days below ``state_root`` whose three tables committed, in order."""
    names = [n for n in storage.list_dirs(spark, state_root) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", n)]
    return [_dt.date.fromisoformat(n) for n in names if state_complete(spark, f"{state_root.rstrip('/')}/{n}")]


def latest_state(spark: SparkSession, state_root: str) -> tuple[wh.WarehouseState, _dt.date]:
    """The newest day below ``state_root`` whose three tables committed, and its date."""
    for name in reversed(storage.list_dirs(spark, state_root)):
        path = f"{state_root.rstrip('/')}/{name}"
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", name) and state_complete(spark, path):
            return read_state(spark, path), _dt.date.fromisoformat(name)
    raise FileNotFoundError(f"no completed warehouse state in {state_root}")


def check_state(state: wh.WarehouseState) -> None:
    """car_id is unique and every non-NULL class_id exists in the class table (one job for both)."""
    dup = state.fact.groupBy("car_id").count().filter(F.col("count") > 1).select(F.lit("duplicate car_id").alias("problem"))
    orphans = (
        state.fact.filter(F.col("class_id").isNotNull())
        .join(state.classes.select("class_id"), "class_id", "left_anti")
        .select(F.lit("class_id missing from the class table").alias("problem"))
    )
    found = dup.limit(1).unionByName(orphans.limit(1)).collect()
    if found:
        raise WarehouseCheckError("; ".join(sorted({r["problem"] for r in found})))


# ---------------------------------------------------------------- loads


def _day(df: DataFrame, day: _dt.date) -> DataFrame:
    return df.filter(F.col("snapshot_date") == F.lit(day))


def run_full_load(listings: DataFrame, observations: DataFrame, day: _dt.date, out: str) -> wh.WarehouseState:
    """First load of ``day`` into ``out``; the class table is written before the fact is keyed."""
    spark = listings.sparkSession
    raw, raw_bodies = _day(listings, day), _day(observations, day)
    first = wh.full_load(raw, raw_bodies)
    first.bodies.write.mode("overwrite").parquet(f"{out}/{BODY_TABLE}")
    first.classes.write.mode("overwrite").parquet(f"{out}/{CLASS_TABLE}")
    classes = spark.read.parquet(f"{out}/{CLASS_TABLE}")
    staged = wh.stage_listings(raw, by_date=False, columns=wh.KEYED_COLUMNS)
    fact = wh.resolve_class_id(staged, classes).select(*first.fact.columns)
    fact.write.mode("overwrite").parquet(f"{out}/{FACT_TABLE}")
    state = read_state(spark, out)
    check_state(state)
    return state


def run_incremental_load(
    state: wh.WarehouseState, listings: DataFrame, observations: DataFrame, day: _dt.date, out: str
) -> wh.WarehouseState:
    """Apply ``day`` to ``state`` and write the new state to ``out``.

    Order: bodies, then classes (new trims numbered after the current
    maximum), then the fact, where updates of known cars precede inserts of
    new ones within one join.
    """
    spark = listings.sparkSession
    raw, raw_bodies = _day(listings, day), _day(observations, day)
    wh.grow_bodies(state.bodies, raw, raw_bodies).write.mode("overwrite").parquet(f"{out}/{BODY_TABLE}")
    wh.assign_class_ids(wh.trim_keys(raw), state.classes).write.mode("overwrite").parquet(f"{out}/{CLASS_TABLE}")
    classes = spark.read.parquet(f"{out}/{CLASS_TABLE}")
    staged = wh.resolve_class_id(wh.stage_listings(raw, by_date=False, columns=wh.KEYED_COLUMNS), classes)
    wh.apply_listings(state.fact, staged.select(*state.fact.columns)).write.mode("overwrite").parquet(
        f"{out}/{FACT_TABLE}"
    )
    new = read_state(spark, out)
    check_state(new)
    return new


def snapshot_dates(listings: DataFrame, first: _dt.date | None = None, last: _dt.date | None = None) -> list[_dt.date]:
    """The distinct snapshot dates in range (one row per day reaches the driver)."""
    d = listings.select("snapshot_date").distinct()
    if first is not None:
        d = d.filter(F.col("snapshot_date") >= F.lit(first))
    if last is not None:
        d = d.filter(F.col("snapshot_date") <= F.lit(last))
    return sorted(r[0] for r in d.collect())


def replay(
    listings: DataFrame,
    observations: DataFrame,
    state_root: str,
    first: _dt.date | None = None,
    last: _dt.date | None = None,
) -> tuple[wh.WarehouseState, list[_dt.date]]:
    """First load on the first date, then each later date in order; resumes where it stopped.

    Days whose state folder already committed are skipped; the next day
    starts from the newest completed state.
    """
    spark = listings.sparkSession
    days = snapshot_dates(listings, first, last)
    if not days:
        raise ValueError("no snapshot dates in range")
    state, done = None, 0
    for i, day in enumerate(days):
        if state_complete(spark, state_dir(state_root, day)):
            done = i + 1
        else:
            break
    if done:
        state = read_state(spark, state_dir(state_root, days[done - 1]))
    for day in days[done:]:
        out = state_dir(state_root, day)
        if state is None:
            state = run_full_load(listings, observations, day, out)
        else:
            state = run_incremental_load(state, listings, observations, day, out)
    return state, days


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, root: str):
    return tables.listings(spark, root), tables.bodies(spark, root)


def stage_listings(spark: SparkSession, root: str) -> DataFrame:
    """Typed fact rows, one per car and snapshot date."""
    return wh.stage_listings(tables.listings(spark, root), by_date=True)


def model_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the distinct (brand, model) pairs the listings use."""
    return wh.model_dimension(tables.listings(spark, root), by_date=True)


def modal_body(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the most observed body types of each (brand, model), ties kept."""
    return wh.modal_body(tables.bodies(spark, root), by_date=True)


def unanimous_body(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the body of each (brand, model) whose observations all agree."""
    return wh.unanimous_body(tables.bodies(spark, root), by_date=True)


def _first_date(listings: DataFrame) -> _dt.date:
    return listings.agg(F.min("snapshot_date")).first()[0]


def full_load_state(spark: SparkSession, root: str, out: str | None = None) -> wh.WarehouseState:
    listings, observations = _inputs(spark, root)
    out = out or new_work_dir(spark, "full-load")
    return run_full_load(listings, observations, _first_date(listings), out)


def full_load(spark: SparkSession, root: str) -> DataFrame:
    """Prod fact table after the first load of the first snapshot date."""
    return full_load_state(spark, root).fact


def full_load_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Body dimension of the first load: the most observed body per listed (brand, model)."""
    return full_load_state(spark, root).bodies


def full_load_classes(spark: SparkSession, root: str) -> DataFrame:
    """Trim dimension of the first load, numbered from 0."""
    return full_load_state(spark, root).classes


def incremental_load(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Fact table after the first load and the daily load of the second snapshot date."""
    listings, observations = _inputs(spark, root)
    days = snapshot_dates(listings)
    state, _ = replay(listings, observations, state_root or new_work_dir(spark, "daily"), days[0], days[1])
    return state.fact


def daily_replay_state(spark: SparkSession, root: str, state_root: str | None = None) -> wh.WarehouseState:
    listings, observations = _inputs(spark, root)
    state, _ = replay(listings, observations, state_root or new_work_dir(spark, "replay"))
    return state


def daily_replay(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Final fact table after the first load and every daily load in date order."""
    return daily_replay_state(spark, root, state_root).fact


def daily_replay_bodies(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Body dimension after the first load and every daily load."""
    return daily_replay_state(spark, root, state_root).bodies


def daily_replay_classes(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Trim dimension, with its stable ids, after the first load and every daily load."""
    return daily_replay_state(spark, root, state_root).classes


def incremental_load_literal(spark: SparkSession, root: str) -> DataFrame:
    """Fact table after the literal first load and literal daily load of the first two dates."""
    listings, observations = _inputs(spark, root)
    days = snapshot_dates(listings)
    out = new_work_dir(spark, "literal")
    state = literal_full_load(_day(listings, days[0]), _day(observations, days[0]))
    state.fact.write.mode("overwrite").parquet(f"{out}/{days[0]}/{FACT_TABLE}")
    if len(days) > 1:
        state = literal_incremental_load(state, _day(listings, days[1]), _day(observations, days[1]))
        state.fact.write.mode("overwrite").parquet(f"{out}/{days[1]}/{FACT_TABLE}")
    return spark.read.parquet(f"{out}/{days[min(1, len(days) - 1)]}/{FACT_TABLE}")


def daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date: listed, new, repriced, km-changed and delisted cars."""
    return wh.daily_changes(tables.listings(spark, root))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Per car, every distinct price with the dates it was first and last listed at it."""
    return wh.price_history(tables.listings(spark, root))
