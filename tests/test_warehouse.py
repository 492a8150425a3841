"""Warehouse loads: two-day cases, laws, and a brute-force replay written with plain pandas."""

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from motorlot.operators import warehouse as wh
from motorlot.plans import warehouse as wp
from motorlot.session import new_work_dir
from motorlot.sources import tables

D1, D2 = dt.date(2023, 11, 1), dt.date(2023, 11, 2)
RAW = ("snapshot_date date, indx int, car_id string, title string, model_year int, ad_date date, transmission boolean, "
       "price string, fingerprint string, fuel string, brand string, model string, color string, class string, "
       "km string, city string")
OBS = "snapshot_date date, id bigint, brand string, model string, body string"


def listing(day, indx, car, price, km="10 Km", cls="A/T", brand="Kia", model="Rio", ad=None):
    return (day, indx, car, f"{brand} {model} 2018", 2018, ad or day, True, price, f"{car}-{price}", "gas",
            brand, model, "Red", cls, km, "Maadi")


def replay(spark, listings, obs):
    state, _ = wp.replay(listings, obs, new_work_dir(spark, "test-replay"))
    return state


def facts(state):
    return {r["car_id"]: r.asDict() for r in state.fact.collect()}


@pytest.fixture
def two_days(spark):
    rows = [
        listing(D1, 0, "1", "100"), listing(D2, 0, "1", "100"),  # nothing changes
        listing(D1, 1, "2", "200"), listing(D2, 1, "2", "150"),  # price changes
        listing(D2, 2, "3", "300"),  # new car
        listing(D1, 3, "4", "400", km="10 Km"), listing(D2, 3, "4", "400", km="20 Km"),  # only km changes
        listing(D1, 4, "5", "500", km="10 Km"), listing(D2, 4, "5", "450", km="30 Km"),  # price and km change
        listing(D1, 5, "6", "600"),  # delisted on day 2
        listing(D2, 6, "7", "700", cls="None", model="Niro"),  # new model, class None
        listing(D1, 7, "8", "800", model="Ceed"), listing(D2, 7, "8", "800", model="Ceed"),  # body becomes known
    ]
    obs = [(D1, 1, "Kia", "Rio", "sedan"), (D2, 8, "Kia", "Ceed", "hatchback"), (D2, 9, " Kia", "Ceed \n", "hatchback")]
    return spark.createDataFrame(rows, RAW), spark.createDataFrame(obs, OBS)


def test_two_day_cases(spark, two_days):
    state = replay(spark, *two_days)
    f = facts(state)
    assert f["1"]["price"] == 100 and f["2"]["price"] == 150 and f["2"]["fingerprint"] == "2-150"
    assert "3" in f and len(f) == 8
    assert f["4"]["km"] == 10 and f["5"]["price"] == 450 and f["5"]["km"] == 10
    assert f["6"]["class_id"] is not None
    classes = {r["class_id"]: (r["brand"], r["model"], r["class"]) for r in state.classes.collect()}
    assert classes[f["7"]["class_id"]] == ("Kia", "Niro", "Basic")
    bodies = {(r["brand"], r["model"]): r["body"] for r in state.bodies.collect()}
    assert bodies == {("Kia", "Rio"): "sedan", ("Kia", "Ceed"): "hatchback", ("Kia", "Niro"): None}
    # Day-1 class ids are numbered first and never change.
    assert sorted(classes)[:2] == [0, 1]


def test_staging_sorts_by_car_before_date(spark):
    """Dates have few values, so a sort that begins with them compares most rows as a whole."""
    raw = spark.createDataFrame(
        [("7", dt.date(2024, 1, d), dt.date(2023, 12, 1), i, "90") for d in (1, 2) for i in (0, 1)],
        "car_id string, snapshot_date date, ad_date date, indx int, price string",
    )
    staged = wh.stage_listings(raw, columns=["car_id", "ad_date", "price"])
    assert sorted(tuple(r) for r in staged.collect()) == [(dt.date(2024, 1, d), "7", dt.date(2023, 12, 1), 90) for d in (1, 2)]
    sorts = re.findall(r"Sort \[(\w+)#", staged._jdf.queryExecution().executedPlan().toString())
    assert sorts and set(sorts) == {"car_id"}


def test_modal_and_unanimous_ties(spark):
    obs = spark.createDataFrame([(D1, 1, "A", "M", "sedan"), (D1, 2, "A", "M", "sedan"), (D1, 3, "A", "M", "SUV"),
                                 (D1, 4, "B", "N", "sedan"), (D1, 5, "B", "N", "SUV")], OBS)
    modal = sorted(tuple(r) for r in wh.modal_body(obs).select("brand", "model", "body").collect())
    assert modal == [("A", "M", "sedan"), ("B", "N", "SUV"), ("B", "N", "sedan")]
    assert wh.unanimous_body(obs).count() == 0
    win = {(r["brand"], r["model"]): r["body"] for r in wh.winning_body(obs).collect()}
    assert win[("B", "N")] == "SUV"


def test_replay_equals_rebuild_and_is_idempotent(spark, odd):
    listings, obs = tables.listings(spark, odd), tables.bodies(spark, odd)
    root = new_work_dir(spark, "test-idem")
    state, days = wp.replay(listings, obs, root)
    rebuilt = wh.rebuild_state(listings, obs)
    for name in ("fact", "classes", "bodies"):
        a, b = getattr(state, name), getattr(rebuilt, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    again = wp.run_incremental_load(state, listings, obs, days[-1], f"{root}/again")
    assert again.fact.exceptAll(state.fact).count() == 0
    assert again.classes.exceptAll(state.classes).count() == 0


def test_replay_resumes_after_stop(spark, sf001):
    listings, obs = tables.listings(spark, sf001), tables.bodies(spark, sf001)
    root = new_work_dir(spark, "test-resume")
    days = wp.snapshot_dates(listings)
    wp.replay(listings, obs, root, last=days[4])
    state, _ = wp.replay(listings, obs, root)
    full, _ = wp.replay(listings, obs, new_work_dir(spark, "test-full"))
    assert state.fact.exceptAll(full.fact).count() == 0 and full.fact.exceptAll(state.fact).count() == 0


def test_rebuild_independent_of_partitioning(spark, sf001):
    listings, obs = tables.listings(spark, sf001), tables.bodies(spark, sf001)
    a = wh.rebuild_state(listings, obs).fact
    b = wh.rebuild_state(listings.repartition(7, "brand"), obs.repartition(3)).fact
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# ---------------------------------------------------------------- brute force


def _digits(s):
    if s is None:
        return None
    d = re.sub(r"[^0-9]", "", s)
    if d == "":
        return 0
    v = int(d)
    return v if v <= 2147483647 else None


def _key(c):
    return "Basic" if c is None or c == "" else c.replace("None", "Basic")


def _na(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def brute_force_replay(listings: pd.DataFrame, obs: pd.DataFrame):
    """Day by day with dicts, following the load rules literally."""
    fact, classes, bodies = {}, {}, {}
    for i, day in enumerate(sorted(listings["snapshot_date"].unique())):
        rows = [{k: _na(v) for k, v in r.items()} for r in listings[listings["snapshot_date"] == day].to_dict("records")]
        o = obs[obs["snapshot_date"] == day]
        counts = {}
        for r in o.to_dict("records"):
            b, m = _na(r["brand"]), _na(r["model"])
            if b is None or m is None:
                continue
            counts.setdefault((b.strip(), m.strip()), {}).setdefault(r["body"], 0)
            counts[(b.strip(), m.strip())][r["body"]] += 1
        for r in rows:
            pair = (r["brand"], r["model"])
            if pair not in bodies:
                bodies[pair] = None
        for pair in list(bodies):
            if pair not in counts or bodies[pair] is not None:
                continue
            c = counts[pair]
            if i == 0:
                if any(p == pair for p in {(r["brand"], r["model"]) for r in rows}):
                    top = max(c.values())
                    bodies[pair] = min(b for b, n in c.items() if n == top)
            elif len(c) == 1:
                bodies[pair] = next(iter(c))
        new_keys = sorted({(r["brand"], r["model"], _key(r["class"])) for r in rows
                           if r["brand"] is not None and r["model"] is not None} - set(classes))
        start = max(classes.values()) + 1 if classes else 0
        for j, k in enumerate(new_keys):
            classes[k] = start + j
        win = {}
        for r in rows:
            if r["car_id"] is None:
                continue
            rank = (r["ad_date"] is not None, r["ad_date"] or dt.date.min, r["indx"])
            if r["car_id"] not in win or rank > win[r["car_id"]][0]:
                win[r["car_id"]] = (rank, r)
        for car, (_, r) in win.items():
            y = r["model_year"]
            staged = {"model_year": y if y is not None and -32768 <= y <= 32767 else None, "ad_date": r["ad_date"],
                      "transmission": r["transmission"], "price": _digits(r["price"]), "fingerprint": r["fingerprint"],
                      "km": _digits(r["km"]), "color": r["color"], "fuel": r["fuel"], "city": r["city"]}
            cid = classes.get((r["brand"], r["model"], _key(r["class"]))) if r["brand"] is not None and r["model"] is not None else None
            if car not in fact:
                fact[car] = dict(staged, class_id=cid)
            else:
                cur = fact[car]
                if cur["fingerprint"] is not None and staged["fingerprint"] is not None and cur["fingerprint"] != staged["fingerprint"]:
                    cur.update(price=staged["price"], fingerprint=staged["fingerprint"], ad_date=staged["ad_date"])
                if cid is not None:
                    cur["class_id"] = cid
    return fact, classes, bodies


def test_brute_force_replay(spark, sf001):
    ls = pd.read_parquet(f"{sf001}/listing_snapshots.parquet")
    ob = pd.read_parquet(f"{sf001}/body_observations.parquet")
    for c in ("model_year", "indx"):
        ls[c] = ls[c].astype("object").where(ls[c].notna(), None)
    ls["ad_date"] = ls["ad_date"].astype("object")
    fact, classes, bodies = brute_force_replay(ls, ob)
    state = wh.rebuild_state(tables.listings(spark, sf001), tables.bodies(spark, sf001))
    got = {r["car_id"]: r.asDict() for r in state.fact.collect()}
    assert set(got) == set(fact)
    for car, exp in fact.items():
        g = got[car]
        for k, v in exp.items():
            gv = g[k]
            if k == "model_year" and v is not None:
                v = int(v)
            assert gv == v, (car, k, gv, v)
    got_classes = {(r["brand"], r["model"], r["class"]): r["class_id"] for r in state.classes.collect()}
    assert got_classes == classes
    got_bodies = {(r["brand"], r["model"]): r["body"] for r in state.bodies.collect()}
    assert got_bodies == bodies


def test_daily_changes_counts(spark):
    d3 = dt.date(2023, 11, 3)
    rows = [
        listing(D1, 0, "1", "100"), listing(D2, 0, "1", "100"), listing(d3, 0, "1", "90"),
        listing(D1, 1, "2", "200"), listing(D2, 1, "2", "200", km="99 Km"),
        listing(D2, 2, "3", "300"),
        listing(D1, 3, "4", "400"), listing(d3, 3, "4", "350"),
    ]
    got = {r["snapshot_date"]: (r["listed"], r["new"], r["repriced"], r["km_changed"], r["delisted"])
           for r in wh.daily_changes(spark.createDataFrame(rows, RAW)).collect()}
    assert got[D1] == (3, 3, 0, 0, 0)
    assert got[D2] == (3, 1, 0, 1, 1)
    # car 4 comes back after a gap: not new, and not repriced against a day it was missing.
    assert got[d3] == (2, 0, 1, 0, 2)


def test_check_state_rejects_duplicates(spark):
    fact = spark.createDataFrame([("1", 0), ("1", 0)], "car_id string, class_id int")
    classes = spark.createDataFrame([(0,)], "class_id int")
    with pytest.raises(wp.WarehouseCheckError):
        wp.check_state(wh.WarehouseState(fact=fact, classes=classes, bodies=classes))
    orphan = spark.createDataFrame([("1", 5)], "car_id string, class_id int")
    with pytest.raises(wp.WarehouseCheckError):
        wp.check_state(wh.WarehouseState(fact=orphan, classes=classes, bodies=classes))
