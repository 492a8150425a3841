"""The literal loads keep their statement-by-statement behaviour on the two-day cases."""

from pyspark.sql import functions as F

from motorlot.operators.literal_load import literal_full_load, literal_incremental_load
from tests.test_warehouse import D1, D2, OBS, RAW, listing


def test_literal_two_days(spark):
    rows = [
        listing(D1, 0, "4", "400", km="10 Km"), listing(D2, 0, "4", "400", km="20 Km"),  # only km changes
        listing(D1, 1, "6", "600"),  # delisted on day 2
        listing(D2, 2, "7", "700", cls="None", model="Niro"),  # new model, class None
        listing(D1, 3, "8", "800", model="Ceed"), listing(D2, 3, "8", "800", model="Ceed"),  # body becomes known
    ]
    obs = [(D1, 1, "Kia", "Rio", "sedan"), (D2, 8, "Kia", "Ceed", "hatchback")]
    raw, ob = spark.createDataFrame(rows, RAW), spark.createDataFrame(obs, OBS)

    def day(df, d):
        return df.filter(F.col("snapshot_date") == F.lit(d))

    state = literal_full_load(day(raw, D1), day(ob, D1))
    state = literal_incremental_load(state, day(raw, D2), day(ob, D2))
    fact = state.fact.collect()
    kms = sorted(r["km"] for r in fact if r["car_id"] == "4")
    assert kms == [10, 20]  # a changed km inserts a second row
    assert [r["class_id"] for r in fact if r["car_id"] == "6"] == [None]  # missing today loses its key
    assert [r["class_id"] for r in fact if r["car_id"] == "7"] == [None]  # raw 'None' does not match 'Basic'
    ceed = [r["body"] for r in state.bodies.collect() if r["model"] == "Ceed"]
    assert sorted(ceed, key=str) == [None, "hatchback"]  # the known body is appended beside the NULL row
    assert sorted(r["class_id"] for r in state.classes.collect())[0] == 0  # renumbered from 0


def test_update_comes_from_a_row_that_differs(spark):
    """Of two staged rows of a car only the larger fingerprint is new; the car still gets its price."""
    rows = [listing(D1, 0, "4", "400"), listing(D2, 0, "4", "400"), listing(D2, 1, "4", "500")]
    raw, obs = spark.createDataFrame(rows, RAW), spark.createDataFrame([(D1, 1, "Kia", "Rio", "sedan")], OBS)
    one, two = (raw.filter(F.col("snapshot_date") == F.lit(d)) for d in (D1, D2))
    state = literal_incremental_load(literal_full_load(one, obs), two, obs.limit(0))
    assert "4-500" in {r["fingerprint"] for r in state.fact.collect()}
    assert state.fact.filter("fingerprint = '4-500'").first()["price"] == 500
