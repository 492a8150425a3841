"""Market reports over the analysis frames: shares, means, counts, top lists.

Ties are broken by the group keys in ascending code-point order, so every
report is deterministic. Totals are scalar subqueries (one global aggregate
computed once, with map-side combining), so no report moves its rows into a
single task and none needs a join for them; top-k
reports keep ``orderBy().limit()`` in the plan, which Spark runs as a
per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.functions.text import (
    capitalize_first,
    class_key,
    clean_class,
    fuel_alias,
    standardize_class,
    title_case_runs,
    transmission_label,
)


def _with_total(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach the sum of all group ``counts``; the subquery reuses the shuffle that counted the groups."""
    return rows.withColumn("_total", counts.agg(F.sum("count")).scalar())


def _share(count_col: str, total_col: str):
    return (F.lit(100.0) * F.col(count_col) / F.col(total_col)).alias("share_pct")


def brand_share(clean: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most listed brands and their percent of all listings."""
    counts = clean.groupBy("brand").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc("brand")).limit(k)
    return _with_total(top, counts).select("brand", "count", _share("count", "_total")).orderBy(
        F.desc("count"), F.asc("brand")
    )


def model_share(clean: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most listed (brand, model) pairs and their percent of all listings."""
    counts = clean.groupBy("brand", "model").agg(F.count(F.lit(1)).alias("count"))
    order = [F.desc("count"), F.asc("brand"), F.asc("model")]
    top = counts.orderBy(*order).limit(k)
    return _with_total(top, counts).select("brand", "model", "count", _share("count", "_total")).orderBy(*order)


def color_share(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common colours, each as a percent of those ``k`` only."""
    counts = clean.groupBy("color").agg(F.count(F.lit(1)).alias("count"))
    order = [F.desc("count"), F.asc_nulls_first("color")]
    top = counts.orderBy(*order).limit(k)
    return _with_total(top, top).select(
        "color", "count", _share("count", "_total")
    ).orderBy(*order)


def _mean_by(df: DataFrame, keys: list[str], col: str, name: str, count_col=None) -> DataFrame:
    cnt = F.count(F.lit(1)) if count_col is None else F.count(count_col)
    return df.groupBy(*keys).agg(cnt.alias("count"), F.avg(col).alias(name))


def brand_avg_km(clean: DataFrame, more_than: int = 50) -> DataFrame:
    """Mean km of brands with more than ``more_than`` listings, lowest first."""
    return (
        _mean_by(clean, ["brand"], "km", "avg_km")
        .filter(F.col("count") > more_than)
        .orderBy(F.asc("avg_km"), F.asc("brand"))
    )


def brand_avg_age(clean: DataFrame, more_than: int = 50) -> DataFrame:
    """Mean vehicle age of brands with more than ``more_than`` listings, lowest first."""
    return (
        _mean_by(clean, ["brand"], "age", "avg_age")
        .filter(F.col("count") > more_than)
        .orderBy(F.asc("avg_age"), F.asc("brand"))
    )


def brand_avg_price(capped: DataFrame, more_than: int = 20) -> DataFrame:
    """Mean price of brands with more than ``more_than`` listings, dearest first.

    The count is of non-NULL brands, so a NULL brand group counts 0 and drops out.
    """
    return (
        _mean_by(capped, ["brand"], "price", "avg_price", count_col=F.col("brand"))
        .filter(F.col("count") > more_than)
        .orderBy(F.desc("avg_price"), F.asc("brand"))
    )


def model_avg_km(clean: DataFrame, more_than: int = 40, k: int = 30) -> DataFrame:
    """The ``k`` (brand, model) pairs with the highest mean km among those with more than ``more_than`` listings."""
    order = [F.desc("avg_km"), F.asc("brand"), F.asc("model")]
    return (
        _mean_by(clean, ["brand", "model"], "km", "avg_km")
        .filter(F.col("count") > more_than)
        .orderBy(*order)
        .limit(k)
    )


def top_brand_prices(modelled: DataFrame, k: int = 20) -> DataFrame:
    """Mean price of the ``k`` most listed brands, cheapest first."""
    means = _mean_by(modelled, ["brand"], "price", "avg_price")
    top = means.orderBy(F.desc("count"), F.asc("brand")).limit(k)
    return top.orderBy(F.asc("avg_price"), F.asc("brand"))


def top_model_prices(modelled: DataFrame, k: int = 40) -> DataFrame:
    """Mean price of the ``k`` most listed (brand, model) pairs, cheapest first."""
    means = _mean_by(modelled, ["brand", "model"], "price", "avg_price")
    top = means.orderBy(F.desc("count"), F.asc("brand"), F.asc("model")).limit(k)
    return top.orderBy(F.asc("avg_price"), F.asc("brand"), F.asc("model"))


def model_avg_price(modelled: DataFrame) -> DataFrame:
    """Mean price per (brand, model)."""
    return _mean_by(modelled, ["brand", "model"], "price", "avg_price")


def category_counts(clean: DataFrame) -> DataFrame:
    """Listings per fuel, per transmission label and per body, in one scan.

    One aggregation over grouping sets; ``grouping_id`` tells the sets apart,
    so a NULL value stays a group of its own.
    """
    df = clean.select("fuel", transmission_label("transmission").alias("transmission"), "body")
    g = df.groupingSets([["fuel"], ["transmission"], ["body"]], "fuel", "transmission", "body").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid")
    )
    # grouping_id bits follow (fuel, transmission, body): 3 = fuel only, 5 = transmission only, 6 = body only.
    dim = F.when(F.col("_gid") == 3, "fuel").when(F.col("_gid") == 5, "transmission").otherwise("body")
    val = F.when(F.col("_gid") == 3, F.col("fuel")).when(F.col("_gid") == 5, F.col("transmission")).otherwise(F.col("body"))
    return g.select(dim.alias("dimension"), val.alias("value"), "count").orderBy("dimension", F.asc_nulls_first("value"))


def model_counts(view: DataFrame) -> DataFrame:
    """Listings per (brand, model), ordered by model to show names shared between brands."""
    return view.groupBy("brand", "model").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.asc_nulls_first("model"), F.asc_nulls_first("brand")
    )


def value_frequencies(view: DataFrame) -> DataFrame:
    """Uncleaned frequencies of city (ascending), class and body (descending)."""
    parts = []
    for name, ascending in (("city", True), ("class", False), ("body", False)):
        g = view.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("count"))
        parts.append(
            g.select(
                F.lit(name).alias("column_name"),
                "value",
                "count",
                F.lit({"city": 0, "class": 1, "body": 2}[name]).alias("_part"),
                (F.col("count") if ascending else -F.col("count")).alias("_key"),
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.orderBy("_part", "_key", F.asc_nulls_first("value")).select("column_name", "value", "count")


def governorate_share(clean: DataFrame) -> DataFrame:
    """Each governorate's percent of all listings; unmapped ('') counts in the total but is hidden."""
    counts = clean.groupBy("governorate").agg(F.count(F.lit(1)).alias("count"))
    return (
        _with_total(counts, counts)
        .select("governorate", "count", _share("count", "_total"))
        .filter(F.col("governorate") != "")
        .orderBy(F.desc("share_pct"), F.asc("governorate"))
    )


def brand_share_by_governorate(clean: DataFrame) -> DataFrame:
    """Each brand's percent of the listings of its (mapped) governorate."""
    mapped = clean.filter(F.col("governorate") != "")
    counts = mapped.groupBy("governorate", "brand").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("governorate").agg(F.sum("count").alias("total"))
    return (
        counts.join(totals, "governorate")
        .select("governorate", "brand", "count", _share("count", "total"), "total")
        .orderBy(F.asc("governorate"), F.desc("share_pct"), F.asc_nulls_first("brand"))
    )


def distinct_options(modelled: DataFrame) -> DataFrame:
    """Sorted brand and fuel choices of the price form; 'gas' is offered as 'benzene'."""
    brands = modelled.select(F.lit("brand").alias("dimension"), F.col("brand").alias("value"))
    fuels = modelled.select(F.lit("fuel").alias("dimension"), fuel_alias("fuel").alias("value"))
    return brands.unionByName(fuels).filter(F.col("value").isNotNull()).distinct().orderBy("dimension", "value")


def models_by_brand(modelled: DataFrame, brand: str | None = None) -> DataFrame:
    """Sorted models per brand, with display labels."""
    df = modelled if brand is None else modelled.filter(F.col("brand") == brand)
    return (
        df.select("brand", "model")
        .distinct()
        .withColumn("label", title_case_runs("model"))
        .orderBy(F.asc_nulls_first("brand"), F.asc_nulls_first("model"))
    )


def classes_by_model(modelled: DataFrame, brand: str | None = None, model: str | None = None) -> DataFrame:
    """Sorted trim choices per (brand, model), with values and display labels."""
    df = modelled
    if brand is not None:
        df = df.filter(F.col("brand") == brand)
    if model is not None:
        df = df.filter(F.col("model") == model)
    return (
        df.select("brand", "model", "class_new")
        .distinct()
        .withColumn("value", capitalize_first("class_new"))
        .withColumn("label", title_case_runs("class_new"))
        .orderBy(F.asc_nulls_first("brand"), F.asc_nulls_first("model"), F.asc_nulls_first("value"))
    )


def class_mapping(listings: DataFrame) -> DataFrame:
    """Each raw trim text (NULL included) with its count, warehouse key and cleaned trim."""
    counts = listings.groupBy("class").agg(F.count(F.lit(1)).alias("count"))
    key = class_key("class")
    return counts.select("class", "count", key.alias("class_key"), standardize_class(clean_class(key)).alias("class_new"))
