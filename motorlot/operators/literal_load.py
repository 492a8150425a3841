"""Literal warehouse loads: every step does exactly what its one SQL statement says.

Kept beside the default loads, which keep keys unique, ids stable and bodies
single, for comparing the two. What the literal loads do differently:

* the first load takes any of the tied most-frequent bodies, and its trim
  table keeps the raw class text ('None' and '' included);
* the daily load accepts only unanimous bodies and does not strip names;
* a body that becomes known is appended beside the old NULL row;
* the staged fact is not deduplicated, and "new" is decided on all ten
  columns, so a car whose km, colour, city or date changed is inserted again;
* prod class ids are renumbered from 0 every day;
* every car's class id is re-resolved from today's raw rows by raw class
  text, so cars missing today (or with class 'None') get NULL.

Where a statement leaves a choice open (``LIMIT 1`` without order, several
staged rows updating one car) the smallest value is taken, so results are
repeatable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.functions.text import digits_to_int
from motorlot.operators.indexing import contiguous_index
from motorlot.schemas import STAGED_COLUMNS

PAIR = ["brand", "model"]


@dataclass
class LiteralState:
    staging_bodies: DataFrame  # brand, model, body
    staging_classes: DataFrame  # class, brand, model (its class_id is never filled)
    fact: DataFrame
    classes: DataFrame
    bodies: DataFrame


def _staged(raw: DataFrame) -> DataFrame:
    return raw.select(
        "car_id",
        F.col("model_year").try_cast("smallint").alias("model_year"),
        "ad_date", "transmission",
        digits_to_int("price").alias("price"),
        "fingerprint",
        digits_to_int("km").alias("km"),
        "color", "fuel", "city",
    )


def _number_classes(triples: DataFrame) -> DataFrame:
    t = triples.select("class", "brand", "model").distinct()
    return contiguous_index(t, ["brand", "model", "class"], "class_id").select("class_id", "class", "brand", "model")


def _rekey(fact: DataFrame, classes: DataFrame, raw: DataFrame) -> DataFrame:
    """class_id from today's raw row of the car, matched on raw class text; NULL when none."""
    ids = (
        raw.select("car_id", "brand", "model", "class")
        .join(classes, ["brand", "model", "class"])
        .groupBy("car_id")
        .agg(F.min("class_id").alias("_cid"))
    )
    return fact.drop("class_id").join(ids, "car_id", "left").withColumnRenamed("_cid", "class_id").select(
        "car_id", "class_id", *STAGED_COLUMNS[1:]
    )


def literal_full_load(raw: DataFrame, raw_bodies: DataFrame) -> LiteralState:
    counts = raw_bodies.groupBy(*PAIR, "body").agg(F.count(F.lit(1)).alias("c"))
    top = counts.groupBy(*PAIR).agg(F.max("c").alias("m"))
    temp = counts.join(top, PAIR).filter(F.col("c") == F.col("m")).groupBy(*PAIR).agg(F.min("body").alias("body"))
    staging_bodies = raw.select(*PAIR).distinct().join(temp, PAIR, "left")
    staging_classes = raw.join(staging_bodies.select(*PAIR), PAIR).select("class", "brand", "model").distinct()
    classes = _number_classes(staging_classes)
    fact = _staged(raw).distinct().withColumn("class_id", F.lit(None).cast("int"))
    return LiteralState(staging_bodies, staging_classes, _rekey(fact, classes, raw), classes, staging_bodies.distinct())


def literal_incremental_load(state: LiteralState, raw: DataFrame, raw_bodies: DataFrame) -> LiteralState:
    counts = raw_bodies.groupBy(*PAIR, "body").agg(F.count(F.lit(1)).alias("c"))
    totals = raw_bodies.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("t"))
    temp = counts.join(totals, PAIR).filter(F.col("c") == F.col("t")).groupBy(*PAIR).agg(F.min("body").alias("_tb"))
    new_pairs = raw.select(*PAIR).distinct().subtract(state.staging_bodies.select(*PAIR))
    sb = state.staging_bodies.unionByName(new_pairs.withColumn("body", F.lit(None).cast("string")))
    sb = sb.join(temp, PAIR, "left").select(*PAIR, F.coalesce("body", "_tb").alias("body"))
    keyed = raw.join(sb.select(*PAIR), PAIR).select(F.replace(F.col("class"), F.lit("None"), F.lit("Basic")).alias("class"), "brand", "model")
    sc = state.staging_classes.unionByName(keyed.distinct().subtract(state.staging_classes))
    staged = _staged(raw)
    bodies = state.bodies.unionByName(sb.distinct().subtract(state.bodies))
    classes = _number_classes(sc.filter(F.col("class") != ""))
    # Update known cars from a staged row whose fingerprint differs; of several, the smallest is taken.
    known = state.fact.select("car_id", F.col("fingerprint").alias("_known"))
    upd = staged.join(known, "car_id").filter(F.col("fingerprint") != F.col("_known"))
    upd = upd.groupBy("car_id", "_known").agg(F.min(F.struct("fingerprint", "price", "ad_date")).alias("u"))
    upd = upd.withColumnRenamed("_known", "fingerprint")
    f = state.fact.join(upd, ["car_id", "fingerprint"], "left")
    changed = F.col("u").isNotNull()
    f = f.select(
        "car_id", "class_id", "model_year",
        F.when(changed, F.col("u.ad_date")).otherwise(F.col("ad_date")).alias("ad_date"),
        "transmission",
        F.when(changed, F.col("u.price")).otherwise(F.col("price")).alias("price"),
        F.when(changed, F.col("u.fingerprint")).otherwise(F.col("fingerprint")).alias("fingerprint"),
        "km", "color", "fuel", "city",
    )
    new_rows = staged.distinct().subtract(f.select(*STAGED_COLUMNS))
    f = f.unionByName(new_rows.withColumn("class_id", F.lit(None).cast("int")))
    return LiteralState(sb, sc, _rekey(f, classes, raw), classes, bodies)
