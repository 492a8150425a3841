"""Distribution statistics: summaries, quantiles, histograms, densities, box plots, correlation.

Everything exact is read from a stored table of value counts, so the listings
are passed over once. The counts are range-partitioned and turned into
cumulative counts (each partition adds the totals of the partitions before it),
and a quantile is the distinct value whose cumulative range holds the wanted
rank; no column is gathered into one task. Everything stays grouped by an
optional set of keys, so per-group statistics run in the same pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlot.functions.text import transmission_label
from motorlot.operators.indexing import checked_broadcast
from motorlot.session import ensure_checkpoint_dir

# Series of the distribution plots: name, frame, column, divisor.
SERIES = [
    ("price_k_clean", "clean", "price", 1000.0),
    ("price_k_capped", "capped", "price", 1000.0),
    ("model_year_capped", "capped", "model_year", 1.0),
    ("km_modelled", "modelled", "km", 1.0),
]


def series_frame(frames: dict[str, DataFrame]) -> DataFrame:
    """(series, v) rows of the plotted series, NULL values left out."""
    parts = [
        frames[f].select(F.lit(name).alias("series"), (F.col(c).cast("double") / F.lit(div)).alias("v"))
        for name, f, c, div in SERIES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("v").isNotNull())


def value_counts(df: DataFrame, value: str, groups: list[str]) -> DataFrame:
    """Rows per distinct non-NULL ``value`` and group, as ``_w``."""
    return df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_w"))


def ranked_values(df: DataFrame, value: str, groups: list[str], distinct: bool = False) -> DataFrame:
    """Stored value counts with ``_cum``, their inclusive running total in ``value`` order, and the group's total ``n``.

    With ``distinct`` each value of a group counts once.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = value_counts(df, value, groups)
    if distinct:
        counts = counts.withColumn("_w", F.lit(1).cast("long"))
    ranged = counts.repartitionByRange(n_parts, *groups, value).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy("_pid", *groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_run", F.sum("_w").over(local_w))
    # One row per partition and group.
    totals = ranged.groupBy("_pid", *groups).agg(F.sum("_w").alias("_tot"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *groups, F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"), F.sum("_tot").over(whole).alias("n")
    )
    ranked = local.join(checked_broadcast(offsets), ["_pid", *groups])
    return ranked.withColumn("_cum", F.col("_off") + F.col("_run")).drop("_pid", "_run", "_off")


def exact_quantiles(
    df: DataFrame, value: str, probs: dict[str, float], groups: list[str] | None = None, method: str = "linear"
) -> DataFrame:
    """Exact quantiles of ``value`` per group; one row per group with ``n`` and one column per prob.

    ``linear``: sorted x0..x(n-1), quantile p at position p(n-1), interpolated.
    ``lower``: the smallest value v with at least p*n values <= v (an observed value).
    NULL values are ignored.
    """
    groups = list(groups or [])
    return quantiles_of(ranked_values(df, value, groups), value, probs, groups, method)


def quantiles_of(rows: DataFrame, value: str, probs: dict[str, float], groups: list[str], method: str = "linear") -> DataFrame:
    """The quantiles, as ``exact_quantiles`` gives them, of values that ``ranked_values`` stored."""
    start = F.col("_cum") - F.col("_w")  # 0-based index of the value's first copy

    def holds(idx: Column) -> Column:
        return (start <= idx) & (idx < F.col("_cum"))

    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        if method == "linear":
            h = F.lit(p) * (F.col("n") - 1)
            aggs.append(F.max(F.when(holds(F.floor(h)), F.col(value))).alias(f"_{name}_lo"))
            aggs.append(F.max(F.when(holds(F.ceil(h)), F.col(value))).alias(f"_{name}_hi"))
        else:
            target = F.ceil(F.lit(p) * F.col("n"))
            aggs.append(F.max(F.when(holds(F.greatest(target - 1, F.lit(0))), F.col(value))).alias(name))
    out = rows.groupBy(*groups).agg(*aggs)
    if method == "linear":
        for name, p in probs.items():
            h = F.lit(p) * (F.col("n") - 1)
            frac = h - F.floor(h)
            lo, hi = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
            out = out.withColumn(name, lo + frac * (hi - lo)).drop(f"_{name}_lo", f"_{name}_hi")
    return out


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def numeric_summary(df: DataFrame, column: str) -> DataFrame:
    """count, mean, sample stddev, min, observed quartiles and max of one column."""
    ranked = ranked_values(df.select(F.col(column).alias("v")), "v", [])
    mean = ranked.agg((F.sum(F.col("_w") * F.col("v").cast("double")) / F.sum("_w")).alias("mean"))
    moments = ranked.withColumn("mean", mean.scalar()).agg(
        F.coalesce(F.sum("_w"), F.lit(0)).alias("count"),
        F.first("mean").alias("mean"),
        F.sum(F.col("_w") * F.pow(F.col("v") - F.col("mean"), 2)).alias("_squares"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = quantiles_of(ranked, "v", QUARTILES, [], method="lower")
    moments = moments.withColumn("_q", q.select(F.struct(*QUARTILES)).scalar()).select("*", "_q.*")
    return moments.select(
        F.lit(column).alias("column_name"),
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.sqrt(F.col("_squares") / (F.col("count") - 1))).alias("stddev"),
        F.col("min").cast("int").alias("min"),
        F.col("q1").cast("int").alias("q1"),
        F.col("median").cast("int").alias("median"),
        F.col("q3").cast("int").alias("q3"),
        F.col("max").cast("int").alias("max"),
    )


def approx_quartiles(df: DataFrame, column: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a mergeable sketch: rank error at most n / ``accuracy``; n is exact."""
    pct = F.percentile_approx(F.col(column), [0.25, 0.5, 0.75], accuracy)
    return (
        df.filter(F.col(column).isNotNull())
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"))
        .select(
            F.lit(column).alias("column_name"),
            "n",
            F.col("_q")[0].cast("int").alias("q1"),
            F.col("_q")[1].cast("int").alias("median"),
            F.col("_q")[2].cast("int").alias("q3"),
        )
    )


def histogram(values: DataFrame, max_bins: int = 50) -> DataFrame:
    """Equal-width bins per series, Freedman-Diaconis bin count capped at ``max_bins``."""
    return histogram_of(ranked_values(values, "v", ["series"]), max_bins)


def histogram_of(ranked: DataFrame, max_bins: int = 50) -> DataFrame:
    """The bins, as ``histogram`` gives them, of series that ``ranked_values`` stored."""
    edges = ranked.groupBy("series").agg(F.min("v").alias("min"), F.max("v").alias("max"))
    st = quantiles_of(ranked, "v", QUARTILES, ["series"]).join(checked_broadcast(edges), "series")
    h = F.lit(2.0) * (F.col("q3") - F.col("q1")) * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
    span = F.col("max") - F.col("min")
    bins = F.when((h == 0) | (span == 0), F.lit(1)).otherwise(
        F.least(F.lit(max_bins), F.ceil(span / h)).cast("int")
    )
    st = st.withColumn("B", bins).withColumn("w", span / F.col("B"))

    def lo_of(i):
        return F.col("min") + (i - 1) * F.col("w")

    def hi_of(i):
        return F.col("min") + i * F.col("w")

    raw_bin = F.when(F.col("w") == 0, F.lit(1)).otherwise(F.floor((F.col("v") - F.col("min")) / F.col("w")).cast("int") + 1)
    joined = ranked.join(checked_broadcast(st.select("series", "min", "w", "B")), "series")
    b = F.least(F.greatest(raw_bin, F.lit(1)), F.col("B"))
    # Correct a floating-point slip so that lo <= v < hi holds for the bin.
    b = F.when((b > 1) & (F.col("v") < lo_of(b)), b - 1).when((b < F.col("B")) & (F.col("v") >= hi_of(b)), b + 1).otherwise(b)
    counts = joined.groupBy("series", b.alias("bin")).agg(F.sum("_w").alias("count"))
    grid = st.select("series", "n", "min", "w", F.explode(F.sequence(F.lit(1), F.col("B"))).alias("bin"))
    return (
        grid.join(counts, ["series", "bin"], "left")
        .select(
            "series",
            "bin",
            lo_of(F.col("bin")).alias("lo"),
            hi_of(F.col("bin")).alias("hi"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.when(F.col("w") == 0, F.lit(None).cast("double"))
            .otherwise(F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("w")))
            .alias("density"),
        )
        .orderBy("series", "bin")
    )


def density_curve(values: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott's bandwidth s * n^(-1/5)."""
    ensure_checkpoint_dir(values.sparkSession)
    return density_of(value_counts(values, "v", ["series"]).checkpoint(eager=True), points)


def density_of(vc: DataFrame, points: int = 200) -> DataFrame:
    """The curves, as ``density_curve`` gives them, of stored value counts (series, v, _w).

    Each distinct value adds its weighted kernel to every grid point (an
    array per value, exploded and summed with map-side combining), so no
    value list is gathered in one place.
    """
    vc = vc.select("series", "v", "_w")
    w, v = F.col("_w"), F.col("v")
    means = vc.groupBy("series").agg((F.sum(w * v) / F.sum(w)).alias("mean"))
    st = vc.join(checked_broadcast(means), "series").groupBy("series").agg(
        F.sum(w).alias("n"),
        F.sqrt(F.sum(w * F.pow(v - F.col("mean"), 2)) / F.nullif(F.sum(w) - 1, F.lit(0))).alias("s"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    ).filter((F.col("n") >= 2) & (F.col("min") < F.col("max")))
    st = st.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).withColumn(
        "step", (F.col("max") - F.col("min")) / F.lit(points - 1)
    )
    j = vc.join(checked_broadcast(st), "series")
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    contrib = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda i: F.col("_w") * F.exp(-F.pow((F.col("min") + i * F.col("step") - F.col("v")) / F.col("h"), 2) / 2) / norm,
    )
    exploded = j.select("series", F.posexplode(contrib).alias("point", "d"))
    sums = exploded.groupBy("series", "point").agg(F.sum("d").alias("density"))
    return (
        sums.join(checked_broadcast(st.select("series", "min", "step")), "series")
        .select("series", "point", (F.col("min") + F.col("point") * F.col("step")).alias("x"), "density")
        .orderBy("series", "point")
    )


def box_stats(values: DataFrame, groups: list[str]) -> DataFrame:
    """Interpolated quartiles, whiskers at the last values within 1.5 IQR, and outlier counts."""
    return box_stats_of(ranked_values(values, "v", groups), groups)


def box_stats_of(ranked: DataFrame, groups: list[str]) -> DataFrame:
    """The box statistics, as ``box_stats`` gives them, of values that ``ranked_values`` stored."""
    q = quantiles_of(ranked, "v", QUARTILES, groups)
    iqr = F.col("q3") - F.col("q1")
    fences = q.drop("n").withColumns({"_flo": F.col("q1") - 1.5 * iqr, "_fhi": F.col("q3") + 1.5 * iqr})
    above, below = F.col("v") >= F.col("_flo"), F.col("v") <= F.col("_fhi")
    quartiles = ["q1", "median", "q3"]
    out = ranked.join(checked_broadcast(fences), groups).groupBy(*groups, "n", *quartiles).agg(
        F.min(F.when(above, F.col("v"))).cast("double").alias("lo"),
        F.max(F.when(below, F.col("v"))).cast("double").alias("hi"),
        F.coalesce(F.sum(F.when(~above | ~below, F.col("_w"))), F.lit(0)).alias("n_outliers"),
    )
    return out.select(*groups, "n", *quartiles, "lo", "hi", "n_outliers")


def price_spread(capped: DataFrame, distinct_prices: bool = True) -> DataFrame:
    """Box statistics of price per transmission label, per body and per fuel.

    With ``distinct_prices`` each distinct (group, price) counts once.
    """
    parts = [
        capped.select(F.lit("transmission").alias("by_column"), transmission_label("transmission").alias("group_value"), "price"),
        capped.select(F.lit("body").alias("by_column"), F.col("body").alias("group_value"), "price"),
        capped.select(F.lit("fuel").alias("by_column"), F.col("fuel").alias("group_value"), "price"),
    ]
    v = parts[0].unionByName(parts[1]).unionByName(parts[2]).select("by_column", "group_value", F.col("price").alias("v"))
    # A NULL group value is a group of its own: carry it as a flagged key.
    v = v.withColumn("_gnull", F.col("group_value").isNull()).withColumn("_g", F.coalesce("group_value", F.lit("")))
    groups = ["by_column", "_gnull", "_g"]
    out = box_stats_of(ranked_values(v, "v", groups, distinct=distinct_prices), groups)
    return out.select(
        "by_column", F.when(~F.col("_gnull"), F.col("_g")).alias("group_value"), "n", "q1", "median", "q3", "lo", "hi", "n_outliers"
    )


def price_correlation(modelled: DataFrame) -> DataFrame:
    """Pearson correlation and least-squares slope of price on model_year and on km, per brand and overall."""
    long = modelled.select(F.lit("model_year").alias("x_column"), "brand", F.col("model_year").cast("double").alias("x"), F.col("price").cast("double").alias("y")).unionByName(
        modelled.select(F.lit("km").alias("x_column"), "brand", F.col("km").cast("double").alias("x"), F.col("price").cast("double").alias("y"))
    ).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    g = long.groupingSets([["x_column", "brand"], ["x_column"]], "x_column", "brand").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("_cov"),
        F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"),
        F.grouping_id().alias("_gid"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    corr = F.when(ok & (F.col("_vy") > 0), F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    slope = F.when(ok, F.col("_cov") / F.col("_vx"))
    return g.select(
        "x_column", F.when(F.col("_gid") == 0, F.col("brand")).alias("brand"), "n", corr.alias("corr"), slope.alias("slope")
    )
