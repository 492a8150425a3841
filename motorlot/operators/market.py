"""Following the market over time: price index, days on sale, and brands in stored states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlot.operators.cleaning import PRICE_CAP, valid_listings
from motorlot.operators.indexing import checked_broadcast
from motorlot.operators.warehouse import stage_listings


def price_index(listings: DataFrame, brands: DataFrame) -> DataFrame:
    """Asking prices per snapshot date, as an index of 100 on the first: snapshot_date, brand, n_matched, price_index.

    A chained index of matched cars: each date's value is the one before times the
    geometric mean of the price changes of cars that both dates list, so cars that
    join or leave don't move it. ``brands`` (car_id, brand) has the cars that
    count. A NULL brand is the whole market.
    """
    calendar = listings.select("snapshot_date").distinct()
    calendar = calendar.withColumn("day_before", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
    priced = stage_listings(listings, columns=["car_id", "price"]).where((F.col("price") > 0) & (F.col("price") < PRICE_CAP))
    own = Window.partitionBy("car_id").orderBy("snapshot_date")
    before = {"seen": F.lag("snapshot_date").over(own), "price_before": F.lag("price").over(own)}
    changes = priced.join(brands, "car_id").withColumns(before).join(checked_broadcast(calendar), "snapshot_date")
    matched = F.col("seen") == F.col("day_before")
    per_brand = changes.groupBy("snapshot_date", "brand").agg(
        F.count_if(matched).alias("n_matched"), F.sum(F.when(matched, F.log(F.col("price") / F.col("price_before")))).alias("change")
    ).checkpoint(eager=True)

    # Every date, also those without a car of the brand. One value per date reaches the plan.
    dates = F.array(*[F.lit(r[0]) for r in calendar.select("snapshot_date").collect()]).cast("array<date>")
    named = per_brand.select("brand").distinct()
    quiet = named.unionByName(listings.limit(1).select(F.lit(None).cast("string").alias("brand"))).select("brand", F.explode(dates).alias("snapshot_date"))
    rows = per_brand.unionByName(per_brand.withColumn("brand", F.lit(None).cast("string"))).unionByName(quiet, allowMissingColumns=True)
    daily = rows.groupBy("snapshot_date", "brand").agg(F.coalesce(F.sum("n_matched"), F.lit(0)).alias("n_matched"), F.sum("change").alias("change"))
    step = F.coalesce(F.try_divide("change", "n_matched"), F.lit(0.0))
    index = 100 * F.exp(F.sum(step).over(Window.partitionBy("brand").orderBy("snapshot_date")))
    return daily.select("snapshot_date", "brand", "n_matched", index.alias("price_index"))


def days_on_market(listings: DataFrame, brands: DataFrame) -> DataFrame:
    """Share of a brand's cars still listed after so many days: brand, days, at_risk, gone, still_listed.

    The Kaplan-Meier estimate: cars still listed on the last snapshot date count
    as long as they were seen. Cars of the first date are left out, since nobody
    knows how long they had been there. ``brands`` is as in ``price_index``.
    """
    seen = listings.groupBy("car_id").agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"))
    earliest, latest = listings.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    cars = seen.where(F.col("first") > F.lit(earliest)).join(brands, "car_id")
    per_day = cars.groupBy("brand", (F.date_diff("last", "first") + 1).alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("last") < F.lit(latest)).alias("gone")
    )
    at_risk = F.sum("n").over(Window.partitionBy("brand").orderBy(F.desc("days")))
    leaving = per_day.withColumn("at_risk", at_risk).where("gone > 0")
    stays = F.product(1 - F.col("gone") / F.col("at_risk")).over(Window.partitionBy("brand").orderBy("days"))
    return leaving.select("brand", "days", "at_risk", "gone", stays.alias("still_listed"))


def market_trend(facts: DataFrame, classes: DataFrame) -> DataFrame:
    """Each brand's clean listings per state: as_of, brand, count, share_pct, avg_price.

    ``facts`` has the listings of all states with their date, ``as_of``. Trim keys
    never change, so the newest ``classes`` name the brands of every state.
    """
    clean = valid_listings(facts).join(checked_broadcast(classes.select("class_id", "brand")), "class_id")
    counted = clean.groupBy("as_of", "brand").agg(
        F.count(F.lit(1)).alias("count"), F.avg(F.when(F.col("price") < PRICE_CAP, F.col("price"))).alias("avg_price")
    )
    share = 100.0 * F.col("count") / F.sum("count").over(Window.partitionBy("as_of"))
    return counted.select("as_of", "brand", "count", share.alias("share_pct"), "avg_price")
