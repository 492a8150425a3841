"""Keeping the history of the warehouse's listings, and restoring any day from it.

A history is a folder with ``<yyyy-MM-dd>/{opened,closed}`` for every folded
state. Folding a state in needs only the history and that state. Days are folded in
order; folding the newest day again replaces its folder with the same rows.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.operators.history import current_versions, next_changes, versions
from motorlot.plans import warehouse as wp
from motorlot.schemas import FACT, FACT_COLUMNS, struct
from motorlot.session import new_work_dir
from motorlot.sources import storage

_OPENED = struct("car_id string, valid_from date")
for _field in FACT.fields[1:]:
    _OPENED.add(_field)
_CLOSED = struct("car_id string, valid_from date, valid_to date")


def folded_days(spark: SparkSession, history: str) -> list[_dt.date]:
    """The days whose state is part of the history, in order."""
    names = [n for n in storage.list_dirs(spark, history) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", n)]
    complete = [n for n in names if all(storage.is_complete(spark, f"{history}/{n}/{t}") for t in ("opened", "closed"))]
    return [_dt.date.fromisoformat(n) for n in complete]


def _read(spark: SparkSession, history: str, days: list[_dt.date]) -> tuple[DataFrame, DataFrame]:
    """The versions that the days opened and closed."""

    def table(name, schema):
        paths = [f"{history}/{day}/{name}" for day in days]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    return table("opened", _OPENED), table("closed", _CLOSED)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """Every version of every car: car_id, valid_from, valid_to and its values."""
    return versions(*_read(spark, history, folded_days(spark, history)))


def fold_state(spark: SparkSession, history: str, fact: DataFrame, day: _dt.date) -> None:
    """Add the fact table of ``day`` to the history; it must not be older than the newest day there."""
    days = folded_days(spark, history)
    if days and day < days[-1]:
        raise ValueError(f"{day} is older than {days[-1]}, the newest state in {history}")
    before = [d for d in days if d < day]
    current = current_versions(*_read(spark, history, before))
    opened, closed = next_changes(current, fact, day, before[-1] if before else None)
    opened.write.mode("overwrite").parquet(f"{history}/{day}/opened")
    closed.write.mode("overwrite").parquet(f"{history}/{day}/closed")


def restore_day(spark: SparkSession, history: str, day: _dt.date) -> DataFrame:
    """The fact table of ``day`` as it was, from the history alone."""
    days = folded_days(spark, history)
    if day not in days:
        raise ValueError(f"{history} has no state of {day}")
    holds = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day)))
    return read_history(spark, history).where(holds).select(*FACT_COLUMNS)


def warehouse_history(spark: SparkSession, root: str, state_root: str | None = None, history: str | None = None) -> DataFrame:
    """Every version of every listing over all stored daily states; without ``state_root`` the loads run first."""
    if state_root is None:
        state_root = new_work_dir(spark, "replay")
        wp.daily_replay_state(spark, root, state_root)
    history = history or new_work_dir(spark, "history")
    done = folded_days(spark, history)
    for day in wp.stored_days(spark, state_root):
        if not done or day > done[-1]:
            fold_state(spark, history, spark.read.parquet(f"{wp.state_dir(state_root, day)}/{wp.FACT_TABLE}"), day)
    return read_history(spark, history)
