"""Whole jobs that refresh many tables in one run from one materialised set of frames.

Each writes one Parquet table per report below its output folder and
returns a manifest: (table_name, rows, path), read back from what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.operators import cleaning, reports, stats
from motorlot.plans import pricing
from motorlot.plans.frames import frames_of, listing_source
from motorlot.session import materialize, new_work_dir
from motorlot.sources import tables
from motorlot.sources.bundle import save_bundle


def _write_all(spark: SparkSession, outputs: dict[str, DataFrame], out: str) -> DataFrame:
    parts = []
    for name, df in outputs.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        parts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows", F.lit(path).alias("path")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def market_analysis(spark: SparkSession, root: str, out: str | None = None, state_root: str | None = None) -> DataFrame:
    """Read the warehouse view, clean it, and write every market report."""
    out = out or new_work_dir(spark, "market-analysis")
    view, last = listing_source(spark, root, state_root=state_root)
    view = materialize(view, "listing-view")
    clean = materialize(frames_of(view, tables.cities(spark, root), last).clean, "clean-listings")
    capped = cleaning.cap_price(clean)
    modelled = cleaning.drop_new_car_noise(capped)
    series = stats.series_frame({"clean": clean, "capped": capped, "modelled": modelled})
    ranked = materialize(stats.ranked_values(series, "v", ["series"]), "ranked-series")
    outputs = {
        "clean_listings": clean,
        "brand_share": reports.brand_share(clean),
        "model_share": reports.model_share(clean),
        "color_share": reports.color_share(clean),
        "brand_avg_km": reports.brand_avg_km(clean),
        "brand_avg_age": reports.brand_avg_age(clean),
        "model_avg_km": reports.model_avg_km(clean),
        "governorate_share": reports.governorate_share(clean),
        "brand_share_by_governorate": reports.brand_share_by_governorate(clean),
        "category_counts": reports.category_counts(clean),
        "brand_avg_price": reports.brand_avg_price(capped),
        "price_outliers": cleaning.price_outliers(clean),
        "price_pairs": cleaning.price_pairs(modelled),
        "numeric_summary": stats.numeric_summary(clean, "price").unionByName(stats.numeric_summary(modelled, "km")),
        "histogram": stats.histogram_of(ranked),
        "density_curve": stats.density_of(ranked),
        "box_stats": stats.box_stats_of(ranked, ["series"]),
        "price_spread": stats.price_spread(capped),
        "price_correlation": stats.price_correlation(modelled),
        "model_counts": reports.model_counts(view),
        "value_frequencies": reports.value_frequencies(view),
    }
    return _write_all(spark, outputs, out)


def dashboard_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild every table the price dashboard reads: options, top price charts, mean prices, quotes."""
    out = out or new_work_dir(spark, "dashboard")
    f = pricing.fit(spark, root)
    modelled = f.modelled.drop("split")
    bundle_path = f"{out}/bundle"
    save_bundle(spark, pricing.build_bundle(spark, root, f, pricing.fit_linear(f)), bundle_path)
    quotes = pricing.score_requests(spark, tables.requests(spark, root), bundle_path, f"{out}/_quotes")
    outputs = {
        "distinct_options": reports.distinct_options(modelled),
        "models_by_brand": reports.models_by_brand(modelled),
        "classes_by_model": reports.classes_by_model(modelled),
        "top_brand_prices": reports.top_brand_prices(modelled),
        "top_model_prices": reports.top_model_prices(modelled),
        "model_avg_price": reports.model_avg_price(modelled),
        "quotes": quotes,
    }
    return _write_all(spark, outputs, out)
