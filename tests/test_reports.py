"""Report boundaries and tie-breaking on small frames built here."""

from pyspark.sql import functions as F

from motorlot.operators import reports


def frame(spark, groups):
    rows = []
    for brand, n, km in groups:
        rows += [(f"{brand}-{i}", brand, "m", km, 2020, 4, 100) for i in range(n)]
    return spark.createDataFrame(rows, "car_id string, brand string, model string, km int, model_year int, age int, price int")


def test_more_than_is_strict(spark):
    df = frame(spark, [("A", 50, 10), ("B", 51, 20), ("C", 21, 30)])
    assert [r["brand"] for r in reports.brand_avg_km(df).collect()] == ["B"]
    priced = frame(spark, [("A", 20, 1), ("C", 21, 1)]).unionByName(
        frame(spark, [(None, 30, 1)]).withColumn("car_id", F.concat(F.lit("n"), "car_id"))
    )
    assert [r["brand"] for r in reports.brand_avg_price(priced).collect()] == ["C"]
    assert reports.model_avg_km(frame(spark, [("A", 40, 1)])).count() == 0


def test_brand_share_ties_and_total(spark):
    df = frame(spark, [("B", 3, 1), ("A", 3, 1), ("C", 1, 1)])
    rows = reports.brand_share(df, k=2).collect()
    assert [r["brand"] for r in rows] == ["A", "B"]
    assert abs(rows[0]["share_pct"] - 100 * 3 / 7) < 1e-9


def test_color_share_sums_to_100_with_null_group(spark):
    df = spark.createDataFrame([(c,) for c in ["r", "r", None, "b"]], "color string")
    rows = reports.color_share(df, k=10).collect()
    assert [r["color"] for r in rows] == ["r", None, "b"]
    assert abs(sum(r["share_pct"] for r in rows) - 100) < 1e-9


def test_category_counts_sum_per_dimension(spark):
    df = spark.createDataFrame([("gas", True, None), ("gas", False, "SUV"), (None, None, "SUV")],
                               "fuel string, transmission boolean, body string")
    rows = reports.category_counts(df).collect()
    per = {}
    for r in rows:
        per[r["dimension"]] = per.get(r["dimension"], 0) + r["count"]
    assert per == {"fuel": 3, "transmission": 3, "body": 3}
    assert ("transmission", None, 1) in [tuple(r) for r in rows]
