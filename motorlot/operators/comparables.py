"""The listed cars most like the one in a price request: a nearest-neighbour join.

Requests and cars of a model are not compared pair by pair. Cars of the same model
year and mileage are one stop, and the stops of a model year are ranked by mileage.
A request finds its place among them by counting, and only the few stops on either
side of it, in the few model years that can matter, are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlot.operators.indexing import checked_broadcast, running_count
from motorlot.session import materialize

PAIR = ["brand", "model"]
GROUP = [*PAIR, "model_year"]


def _smallest(df: DataFrame, k: int, by: list[str], order: list) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", place).where(F.col("place") <= k)


def comparable_listings(validated: DataFrame, listings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` closest cars of every valid request: request_id, rank, car_id, model_year, km, price.

    Only cars of the request's brand and model count. The closest differs least in
    model year, then in km, and has the smallest id among equals.
    """
    requests = validated.where("status = 'ok'").select("request_id", *PAIR, F.col("year_value").alias("year"), F.col("km_value").alias("at_km"))
    # Equal forms are answered once.
    points = materialize(requests.select(*PAIR, "year", "at_km").distinct(), "request-points")
    cars = listings.select(*GROUP, "km", "car_id", "price").join(checked_broadcast(points.select(*PAIR).distinct()), PAIR, "left_semi")
    stops = _smallest(cars, k, [*GROUP, "km"], ["car_id"]).groupBy(*GROUP, "km").agg(F.collect_list(F.struct("car_id", "price")).alias("cars"))
    stops = materialize(stops, "listing-stops")

    # Model years with fewer than k cars in years closer to the request's.
    years = stops.groupBy(*GROUP).agg(F.sum(F.size("cars")).alias("n"))
    asked = points.select(*PAIR, "year").distinct().join(years, PAIR).withColumn("distance", F.abs(F.col("model_year") - F.col("year")))
    closer = Window.partitionBy(*PAIR, "year").orderBy("distance").rangeBetween(Window.unboundedPreceding, -1)
    asked = asked.withColumn("before", F.coalesce(F.sum("n").over(closer), F.lit(0))).where(F.col("before") < k)
    wanted = points.join(asked.select(*GROUP, "year", "distance"), [*PAIR, "year"])

    # At the same km the request comes first, so that the count is the rank of the next stop.
    both = stops.select(*GROUP, "km", F.lit(1).alias("kind"), F.lit(0).alias("year"), "cars").unionByName(
        wanted.select(*GROUP, F.col("at_km").alias("km"), F.lit(0).alias("kind"), "year", "distance"), allowMissingColumns=True
    )
    ranked = running_count(both, ["km", "kind", "year"], F.col("kind") == 1, "rank", GROUP)
    beside = F.explode(F.sequence(F.col("rank") - k, F.col("rank") + (k - 1))).alias("rank")
    near = ranked.where("kind = 0").select(*GROUP, "year", "distance", F.col("km").alias("at_km"), beside)
    near = near.join(ranked.where("kind = 1").select(*GROUP, "rank", "km", "cars"), [*GROUP, "rank"])

    point = [*PAIR, "year", "at_km"]
    near = near.select(*point, "distance", "model_year", "km", F.inline("cars"))
    best = _smallest(near, k, point, ["distance", F.abs(F.col("km") - F.col("at_km")), "car_id"])
    found = best.groupBy(*point).agg(F.collect_list(F.struct(F.col("place").alias("rank"), "car_id", "model_year", "km", "price")).alias("cars"))
    # Stored, so that the join reads plain shuffles, whose large partitions Spark can split.
    return requests.join(materialize(found, "comparables"), point).select("request_id", F.inline("cars"))
