"""Warehouse transformations: staging, dimensions, first load, daily load, view.

The warehouse holds one listing fact table and two dimensions:

* ``bodies``  (brand, model, body): one body type per listed (brand, model);
* ``classes`` (class_id, class, brand, model): one integer key per trim;
* ``fact``    one row per car, keyed by ``car_id``.

``full_load`` builds them from the first day; ``incremental_load`` is a pure
function from yesterday's tables and one day's rows to today's tables (new
prices overwrite old ones, new cars, models and trims are added, nothing is
deleted, class ids never change). ``rebuild_state`` computes the state that
the first load followed by every daily load would reach, in one pass over the
whole history, with a single shuffle on ``car_id`` instead of one full rewrite
of the fact table per day.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlot.functions.text import class_key, digits_to_int, strip_ws
from motorlot.operators.indexing import checked_broadcast, contiguous_index
from motorlot.schemas import FACT_COLUMNS, STAGED_COLUMNS

PAIR = ["brand", "model"]
TRIM = ["brand", "model", "class"]
# Staged columns with the trim key that numbering needs.
KEYED_COLUMNS = STAGED_COLUMNS + TRIM
# Columns that a changed price updates.
PRICED = ["price", "fingerprint", "ad_date"]


@dataclass
class WarehouseState:
    """The three prod tables of the warehouse."""

    fact: DataFrame
    classes: DataFrame
    bodies: DataFrame


# ---------------------------------------------------------------- staging


def stage_listings(raw: DataFrame, by_date: bool = True, columns: list[str] = STAGED_COLUMNS) -> DataFrame:
    """One typed fact row per car (per ``snapshot_date`` when ``by_date``).

    The winning row of a car is the one with the latest ``ad_date`` (NULL
    lowest), then the highest ``indx``. The choice is an aggregation of
    structs, so it combines map-side and a car seen many times cannot pile
    up in one task. price and km keep only their digits (no digit gives 0,
    overflow gives NULL); model_year becomes a smallint (NULL when out of range).
    Only ``columns`` go into the structs, so a scan reads no others; the
    winner's brand, model and trim key (``class``) can be among them.
    """
    keys = (["snapshot_date"] if by_date else []) + ["car_id"]
    typed = {
        "model_year": lambda c: c.try_cast("smallint"),
        "price": digits_to_int,
        "km": digits_to_int,
        "class": class_key,
    }
    payload = [c for c in columns if c not in ("car_id", "ad_date")]
    # Rows are sorted by the grouping keys. Ids tell most of them apart at once, while
    # dates have few values, so that the car comes first.
    win = (
        raw.filter(F.col("car_id").isNotNull())
        .groupBy(*reversed(keys))
        .agg(F.max(F.struct("ad_date", "indx", *payload)).alias("w"))
    )
    values = [c for c in columns if c != "car_id"]
    return win.select(*keys, *[typed.get(c, lambda v: v)(F.col(f"w.{c}")).alias(c) for c in values])


def model_dimension(raw: DataFrame, by_date: bool = True) -> DataFrame:
    """Distinct (brand, model) pairs used by listings; NULLs are equal for distinctness."""
    keys = (["snapshot_date"] if by_date else []) + PAIR
    return raw.select(*keys).distinct()


def trim_keys(raw: DataFrame) -> DataFrame:
    """(brand, model, class) trim keys of rows with a known brand and model."""
    return raw.filter(F.col("brand").isNotNull() & F.col("model").isNotNull()).select(
        "brand", "model", class_key("class").alias("class"), *(["snapshot_date"] if "snapshot_date" in raw.columns else [])
    )


# ---------------------------------------------------------------- bodies


def _stripped_observations(obs: DataFrame) -> DataFrame:
    return (
        obs.select(strip_ws("brand").alias("brand"), strip_ws("model").alias("model"), "body", *(["snapshot_date"] if "snapshot_date" in obs.columns else []))
        .filter(F.col("brand").isNotNull() & F.col("model").isNotNull())
    )


def body_counts(obs: DataFrame, by_date: bool = True) -> DataFrame:
    """Observations per (brand, model, body), brand and model stripped."""
    keys = (["snapshot_date"] if by_date else []) + PAIR + ["body"]
    return _stripped_observations(obs).groupBy(*keys).agg(F.count(F.lit(1)).alias("observations"))


def modal_body(obs: DataFrame, by_date: bool = True) -> DataFrame:
    """Most frequently observed bodies per (brand, model), all ties kept."""
    counts = body_counts(obs, by_date)
    keys = (["snapshot_date"] if by_date else []) + PAIR
    top = counts.groupBy(*keys).agg(F.max("observations").alias("_top"))
    return (
        counts.join(top, keys)
        .filter(F.col("observations") == F.col("_top"))
        .select(*keys, "body", "observations")
    )


def winning_body(obs: DataFrame, by_date: bool = True) -> DataFrame:
    """One body per (brand, model): the modal body, ties to the smallest in code-point order."""
    keys = (["snapshot_date"] if by_date else []) + PAIR
    return modal_body(obs, by_date).groupBy(*keys).agg(F.min("body").alias("body"))


def unanimous_body(obs: DataFrame, by_date: bool = True) -> DataFrame:
    """The body of each (brand, model) whose observations all agree."""
    keys = (["snapshot_date"] if by_date else []) + PAIR
    return (
        _stripped_observations(obs)
        .groupBy(*keys)
        .agg(F.min("body").alias("_lo"), F.max("body").alias("_hi"), F.count(F.lit(1)).alias("observations"))
        .filter(F.col("_lo") == F.col("_hi"))
        .select(*keys, F.col("_lo").alias("body"), "observations")
    )


def attach_body(pairs: DataFrame, winners: DataFrame) -> DataFrame:
    """Left lookup of one body per pair; pairs with a NULL part get NULL."""
    return pairs.join(winners.select(*PAIR, "body"), PAIR, "left").select(*PAIR, "body")


# ---------------------------------------------------------------- classes


def assign_class_ids(new_keys: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Number trim keys after the current maximum id, ascending by (brand, model, class)."""
    new_keys = new_keys.select(*TRIM).distinct()
    if existing is not None:
        new_keys = new_keys.join(existing.select(*TRIM), TRIM, "left_anti")
        start = existing.agg(F.coalesce(F.max("class_id") + 1, F.lit(0))).first()[0]
    else:
        start = 0
    numbered = contiguous_index(new_keys, TRIM, "class_id", start=int(start))
    numbered = numbered.select("class_id", "class", "brand", "model")
    return numbered if existing is None else existing.select(*numbered.columns).unionByName(numbered)


def resolve_class_id(staged: DataFrame, classes: DataFrame) -> DataFrame:
    """Attach the id of each staged row's trim key (NULL if brand or model is NULL)."""
    return staged.join(classes.select(*TRIM, "class_id"), TRIM, "left")


# ---------------------------------------------------------------- loads


def full_load(raw: DataFrame, raw_bodies: DataFrame) -> WarehouseState:
    """First load from one day's raw listings and body observations."""
    classes = assign_class_ids(trim_keys(raw))
    bodies = attach_body(model_dimension(raw, by_date=False), winning_body(raw_bodies, by_date=False))
    staged = stage_listings(raw, by_date=False, columns=KEYED_COLUMNS)
    fact = resolve_class_id(staged, classes).select(*FACT_COLUMNS)
    return WarehouseState(fact=fact, classes=classes, bodies=bodies)


def grow_bodies(bodies: DataFrame, raw: DataFrame, raw_bodies: DataFrame) -> DataFrame:
    """Daily body rule: known bodies stay; NULL or new pairs take the day's unanimous body."""
    day_pairs = model_dimension(raw, by_date=False)
    new_pairs = day_pairs.subtract(bodies.select(*PAIR)).withColumn("body", F.lit(None).cast("string"))
    grown = bodies.select(*PAIR, "body").unionByName(new_pairs)
    agreed = unanimous_body(raw_bodies, by_date=False).select(*PAIR, F.col("body").alias("_agreed"))
    return grown.join(agreed, PAIR, "left").select(*PAIR, F.coalesce("body", "_agreed").alias("body"))


def apply_listings(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Update changed prices of known cars, insert new cars, re-key trims.

    Known car with a different fingerprint (NULL on either side never
    differs): price, fingerprint and ad_date take the staged values. Class id
    takes the day's resolved id when there is one. New cars are inserted as
    staged. Cars missing from the day stay as they are.
    """
    s = staged.select(*[F.col(c).alias("s_" + c) for c in FACT_COLUMNS])
    j = fact.join(s, fact["car_id"] == s["s_car_id"], "full_outer")
    known = F.col("car_id").isNotNull()
    new = F.col("s_car_id").isNotNull()
    changed = known & new & (F.col("fingerprint") != F.col("s_fingerprint"))
    changed = F.coalesce(changed, F.lit(False))
    out = []
    for c in FACT_COLUMNS:
        if c in ("price", "fingerprint", "ad_date"):
            e = F.when(~known, F.col("s_" + c)).when(changed, F.col("s_" + c)).otherwise(F.col(c))
        elif c == "class_id":
            e = F.when(~known, F.col("s_class_id")).otherwise(F.coalesce(F.col("s_class_id"), F.col("class_id")))
        else:
            e = F.when(known, F.col(c)).otherwise(F.col("s_" + c))
        out.append(e.alias(c))
    return j.select(*out)


def incremental_load(state: WarehouseState, raw: DataFrame, raw_bodies: DataFrame) -> WarehouseState:
    """Apply one day's raw listings and body observations to yesterday's state."""
    bodies = grow_bodies(state.bodies, raw, raw_bodies)
    classes = assign_class_ids(trim_keys(raw), state.classes)
    staged = resolve_class_id(stage_listings(raw, by_date=False, columns=KEYED_COLUMNS), classes).select(*FACT_COLUMNS)
    fact = apply_listings(state.fact, staged)
    return WarehouseState(fact=fact, classes=classes, bodies=bodies)


# ---------------------------------------------------------------- one-pass rebuild


def history_classes(rows: DataFrame) -> DataFrame:
    """Trim keys of all days, numbered by the day they first appeared, then (brand, model, class)."""
    keys = trim_keys(rows).groupBy(*TRIM).agg(F.min("snapshot_date").alias("_first"))
    return contiguous_index(keys, ["_first", *TRIM], "class_id").select("class_id", "class", "brand", "model")


def history_bodies(rows: DataFrame, obs: DataFrame, first_date: _dt.date) -> DataFrame:
    """One body per listed pair over all days.

    A pair first listed on the first day takes that day's modal body; otherwise
    (or if none) the unanimous body of the earliest later day on or after it
    was first listed.
    """
    pairs = model_dimension(rows, by_date=True).groupBy(*PAIR).agg(F.min("snapshot_date").alias("_fd"))
    day_one = winning_body(obs.filter(F.col("snapshot_date") == F.lit(first_date)), by_date=False)
    agreed = unanimous_body(obs.filter(F.col("snapshot_date") > F.lit(first_date)), by_date=True)
    later = (
        pairs.join(agreed, PAIR)
        .filter(F.col("snapshot_date") >= F.col("_fd"))
        .groupBy(*PAIR)
        .agg(F.min(F.struct("snapshot_date", "body")).alias("_u"))
    )
    return (
        pairs.join(day_one.withColumnRenamed("body", "_m"), PAIR, "left")
        .join(later, PAIR, "left")
        .select(
            *PAIR,
            F.when(F.col("_fd") == F.lit(first_date), F.coalesce("_m", "_u.body")).otherwise(F.col("_u.body")).alias("body"),
        )
    )


def fold_history(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per car with ``columns`` as the daily loads would leave them.

    Most columns stay as first staged. price, fingerprint and ad_date are of
    the last day the non-NULL fingerprint changed. brand, model and class are
    of the last day that brand and model were known, and NULL without one.

    Staging combines each car's rows of a day map-side before its shuffle, so
    copies of a hot car never meet in one task; the staged rows (at most one
    per car and day) are then hashed on car_id once, and the per-car window and
    the fold reuse that partitioning.
    """
    priced = [c for c in columns if c in PRICED]
    trim = [c for c in columns if c in TRIM]
    lasting = [c for c in columns if c not in ("car_id", *PRICED, *TRIM)]
    staged_columns = ["car_id", *lasting, *(PRICED if priced else []), *(PAIR if trim else []), *[c for c in trim if c == "class"]]
    staged = stage_listings(rows, by_date=True, columns=staged_columns).repartition("car_id")
    folds = [F.min(F.struct("snapshot_date", *lasting)).alias("f")]
    if priced:
        w = Window.partitionBy("car_id").orderBy("snapshot_date")
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        staged = staged.withColumns({
            "_d0": F.first("snapshot_date").over(whole),
            "_fp0": F.first("fingerprint").over(whole),
            "_prev": F.last("fingerprint", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        })
        # Only the first day and days with a non-NULL fingerprint can change the
        # price; nothing changes once the first fingerprint is NULL. A change is
        # a fingerprint different from the last non-NULL one before it.
        is_first = F.col("snapshot_date") == F.col("_d0")
        changed = F.col("_fp0").isNotNull() & F.col("fingerprint").isNotNull() & (F.col("fingerprint") != F.col("_prev"))
        folds.append(F.max(F.when(is_first | changed, F.struct("snapshot_date", *priced))).alias("p"))
    if trim:
        known = F.col("brand").isNotNull() & F.col("model").isNotNull()
        folds.append(F.max(F.when(known, F.struct("snapshot_date", *trim))).alias("k"))
    source = dict.fromkeys(lasting, "f") | dict.fromkeys(priced, "p") | dict.fromkeys(trim, "k")
    folded = staged.groupBy("car_id").agg(*folds)
    return folded.select("car_id", *[F.col(f"{source[c]}.{c}").alias(c) for c in columns if c != "car_id"])


def rebuild_state(
    listings: DataFrame,
    observations: DataFrame,
    first_date: _dt.date | None = None,
    last_date: _dt.date | None = None,
) -> WarehouseState:
    """The state after the first load on ``first_date`` and daily loads up to ``last_date``.

    Equal to running ``full_load`` then ``incremental_load`` day by day, but
    computed from the whole history at once.
    """
    rows, obs, first_date = _history(listings, observations, first_date, last_date)
    classes = history_classes(rows)
    fact = resolve_class_id(fold_history(rows, KEYED_COLUMNS), checked_broadcast(classes))
    return WarehouseState(fact=fact.select(*FACT_COLUMNS), classes=classes, bodies=history_bodies(rows, obs, first_date))


def _history(listings: DataFrame, observations: DataFrame, first_date: _dt.date | None, last_date: _dt.date | None):
    """Listings and observations between the dates (by default all), and the first date."""
    if first_date is None or last_date is None:
        lo, hi = listings.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
        first_date, last_date = first_date or lo, last_date or hi
    in_range = (F.col("snapshot_date") >= F.lit(first_date)) & (F.col("snapshot_date") <= F.lit(last_date))
    return listings.filter(in_range), observations.filter(in_range), first_date


# ---------------------------------------------------------------- view

VIEW_COLUMNS = [*FACT_COLUMNS, "model", "brand", "class", "body"]


def listing_view(fact: DataFrame, classes: DataFrame, bodies: DataFrame) -> DataFrame:
    """Each listing with its brand, model, trim and body.

    Both joins are inner: a listing without a class id drops out, a NULL
    body stays. The dimensions are broadcast after a check of their size.
    """
    return fact.join(checked_broadcast(classes), "class_id").join(checked_broadcast(bodies), PAIR).select(*VIEW_COLUMNS)


def rebuild_view(
    listings: DataFrame,
    observations: DataFrame,
    first_date: _dt.date | None = None,
    last_date: _dt.date | None = None,
    columns: list[str] = VIEW_COLUMNS,
) -> DataFrame:
    """``columns`` of the listing view over the rebuilt state, reading only what they need.

    Every car keeps its own trim through the fold, so trims are numbered only
    for ``class_id`` and body observations are read only for ``body``. Every
    listed pair has a row among the bodies, so leaving that join out keeps the
    same cars.
    """
    rows, obs, first_date = _history(listings, observations, first_date, last_date)
    needed = [c for c in columns if c not in ("class_id", "body", *PAIR)] + PAIR
    if "class_id" in columns and "class" not in needed:
        needed.append("class")
    view = fold_history(rows, needed).filter(F.col("brand").isNotNull())
    if "class_id" in columns:
        view = resolve_class_id(view, checked_broadcast(history_classes(rows)))
    if "body" in columns:
        bodies = history_bodies(rows, obs, first_date).checkpoint(eager=True)
        view = view.join(checked_broadcast(bodies), PAIR)
    return view.select(*columns)


# ---------------------------------------------------------------- monitoring


def daily_changes(listings: DataFrame) -> DataFrame:
    """Per snapshot date: cars listed, new, repriced, with changed km, and delisted since the previous date.

    New: first staged that day. Repriced / km changed: staged on this and the
    previous snapshot date with different non-NULL fingerprints / different
    km. Delisted: staged on the previous snapshot date but not on this one.
    Per-car windows over one ``car_id`` partitioning; the calendar of
    snapshot dates is one row per day.
    """
    staged = stage_listings(listings, by_date=True).repartition("car_id")
    days = listings.select("snapshot_date").distinct()
    calendar = days.withColumn("_prev_day", F.lag("snapshot_date").over(Window.orderBy("snapshot_date"))).withColumn(
        "_next_day", F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    )
    w = Window.partitionBy("car_id").orderBy("snapshot_date")
    h = (
        staged.join(checked_broadcast(calendar), "snapshot_date")
        .withColumn("_seen_before", F.lag("snapshot_date").over(w))
        .withColumn("_seen_after", F.lead("snapshot_date").over(w))
        .withColumn("_fp_before", F.lag("fingerprint").over(w))
        .withColumn("_km_before", F.lag("km").over(w))
    )
    consecutive = F.col("_seen_before").isNotNull() & (F.col("_seen_before") == F.col("_prev_day"))
    per_day = h.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("_seen_before").isNull(), 1)).alias("new"),
        F.count(F.when(consecutive & (F.col("fingerprint") != F.col("_fp_before")), 1)).alias("repriced"),
        F.count(F.when(consecutive & ~F.col("km").eqNullSafe(F.col("_km_before")), 1)).alias("km_changed"),
    )
    gone = (
        h.filter(F.col("_next_day").isNotNull() & (F.col("_seen_after").isNull() | (F.col("_seen_after") != F.col("_next_day"))))
        .groupBy(F.col("_next_day").alias("snapshot_date"))
        .agg(F.count(F.lit(1)).alias("delisted"))
    )
    return (
        calendar.select("snapshot_date")
        .join(per_day, "snapshot_date", "left")
        .join(gone, "snapshot_date", "left")
        .select(
            "snapshot_date",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("listed", "new", "repriced", "km_changed", "delisted")],
        )
    )


def price_history(listings: DataFrame) -> DataFrame:
    """Per car and distinct staged price: first and last snapshot date and days seen at that price."""
    staged = stage_listings(listings, by_date=True)
    return staged.groupBy("car_id", "price").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("days"),
    )
