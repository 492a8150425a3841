"""History of the warehouse's listings: every version of a car, and from which state to which it held.

A state adds two small tables: the versions that it opened and those that it found
closed. So keeping history costs as much as what changed, not a copy of all cars.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.schemas import FACT_COLUMNS
from motorlot.session import materialize


def next_changes(current: DataFrame, fact: DataFrame, day: _dt.date, last_day: _dt.date | None) -> tuple[DataFrame, DataFrame]:
    """What ``fact``, the state of ``day``, changes against the ``current`` versions (car_id, valid_from and values).

    Returns the opened versions and the closed ones (car_id, valid_from, valid_to),
    which held up to ``last_day``, the state before. Equal NULLs are no change. The
    changed cars are stored, so that both results come from one comparison.
    """
    old = current.select("car_id", "valid_from", F.struct(*FACT_COLUMNS).alias("old"))
    both = old.join(fact.select("car_id", F.struct(*FACT_COLUMNS).alias("new")), "car_id", "full_outer")
    changed = materialize(both.where(~F.col("old").eqNullSafe(F.col("new"))), "changes")
    opened = changed.where("new is not null").select(F.lit(day).alias("valid_from"), "new.*")
    closed = changed.where("old is not null").select("car_id", "valid_from", F.lit(last_day).cast("date").alias("valid_to"))
    return opened.select("car_id", "valid_from", *FACT_COLUMNS[1:]), closed


def current_versions(opened: DataFrame, closed: DataFrame) -> DataFrame:
    """The opened versions that still hold.

    Only ``car_id`` is a key of the join, so that its rows are already in place for
    the comparison with the next state, which joins on ``car_id`` too.
    """
    ended = closed.select(F.col("car_id").alias("ended_id"), F.col("valid_from").alias("ended_from"))
    same = (F.col("car_id") == F.col("ended_id")) & (F.datediff("valid_from", "ended_from") == 0)
    return opened.join(ended, same, "left_anti")


def versions(opened: DataFrame, closed: DataFrame) -> DataFrame:
    """One row per car and version; ``valid_to`` is NULL while it still holds."""
    return opened.join(closed, ["car_id", "valid_from"], "left").select("car_id", "valid_from", "valid_to", *FACT_COLUMNS[1:])
