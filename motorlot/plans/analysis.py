"""Market analysis jobs: cleaned frames and the reports over them.

Each function takes a session and the folder holding the input tables and
returns the report as a DataFrame. With ``state_root``, the folder where the
daily loads keep their dated states, the listings come from the newest of
these; without it they are rebuilt from the snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlot.operators import cleaning, reports, stats
from motorlot.operators.cleaning import CLEAN_COLUMNS
from motorlot.operators.warehouse import VIEW_COLUMNS
from motorlot.plans.frames import analysis_frames, listing_source
from motorlot.sources import tables


def listing_view(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Each listing of the warehouse with its brand, model, trim and body."""
    return listing_source(spark, root, VIEW_COLUMNS, state_root)[0]


def clean_listings(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Valid listings of the view with governorate, cleaned trim, age and normalised body."""
    return analysis_frames(spark, root, CLEAN_COLUMNS, state_root).clean


def capped_listings(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Clean listings priced below the 12,000,000 EGP cap."""
    return analysis_frames(spark, root, CLEAN_COLUMNS, state_root).capped


def modelled_listings(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Capped listings without new-model-year cars showing real mileage; the training frame."""
    return analysis_frames(spark, root, CLEAN_COLUMNS, state_root).modelled


def price_outliers(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Clean listings priced above the 12,000,000 EGP cap, for review."""
    return cleaning.price_outliers(analysis_frames(spark, root, ["car_id", "brand", "model"], state_root).clean)


def price_pairs(spark: SparkSession, root: str, brands: list[str] | None = None, state_root: str | None = None) -> DataFrame:
    """Price against model year and km per modelled listing, for all or chosen brands."""
    return cleaning.price_pairs(analysis_frames(spark, root, ["car_id", "brand"], state_root).modelled, brands)


def category_counts(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Clean listings per fuel, per transmission label and per body type, in one pass."""
    return reports.category_counts(analysis_frames(spark, root, ["fuel", "transmission", "body"], state_root).clean)


def model_counts(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Listings per (brand, model) of the view, ordered by model to show shared names."""
    return reports.model_counts(listing_source(spark, root, ["brand", "model"], state_root)[0])


def value_frequencies(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Raw frequencies of city, trim and body values in the view, for profiling."""
    return reports.value_frequencies(listing_source(spark, root, ["city", "class", "body"], state_root)[0])


def brand_share(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """The fifteen most listed brands and their percent of all clean listings."""
    return reports.brand_share(analysis_frames(spark, root, ["brand"], state_root).clean)


def model_share(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """The fifteen most listed (brand, model) pairs and their percent of all clean listings."""
    return reports.model_share(analysis_frames(spark, root, ["brand", "model"], state_root).clean)


def color_share(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """The ten most common colours, each as a percent of those ten."""
    return reports.color_share(analysis_frames(spark, root, ["color"], state_root).clean)


def model_avg_km(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """The thirty (brand, model) pairs with the highest mean km among those with over forty listings."""
    return reports.model_avg_km(analysis_frames(spark, root, ["brand", "model"], state_root).clean)


def top_brand_prices(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Mean price of the twenty most listed brands, cheapest first."""
    return reports.top_brand_prices(analysis_frames(spark, root, ["brand"], state_root).modelled)


def top_model_prices(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Mean price of the forty most listed (brand, model) pairs, cheapest first."""
    return reports.top_model_prices(analysis_frames(spark, root, ["brand", "model"], state_root).modelled)


def brand_avg_km(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Mean mileage of brands with more than fifty clean listings, lowest first."""
    return reports.brand_avg_km(analysis_frames(spark, root, ["brand"], state_root).clean)


def brand_avg_age(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Mean vehicle age of brands with more than fifty clean listings, youngest first."""
    return reports.brand_avg_age(analysis_frames(spark, root, ["brand", "age"], state_root).clean)


def brand_avg_price(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Mean price of brands with more than twenty capped listings, dearest first."""
    return reports.brand_avg_price(analysis_frames(spark, root, ["brand"], state_root).capped)


def governorate_share(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Each mapped governorate's percent of all clean listings."""
    return reports.governorate_share(analysis_frames(spark, root, ["governorate"], state_root).clean)


def brand_share_by_governorate(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Each brand's percent of the listings of its mapped governorate."""
    return reports.brand_share_by_governorate(analysis_frames(spark, root, ["governorate", "brand"], state_root).clean)


def model_avg_price(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Mean price and listing count per (brand, model) of the modelled listings."""
    return reports.model_avg_price(analysis_frames(spark, root, ["brand", "model"], state_root).modelled)


def distinct_options(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """The sorted brand and fuel choices the price form offers."""
    return reports.distinct_options(analysis_frames(spark, root, ["brand", "fuel"], state_root).modelled)


def models_by_brand(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """The models the price form offers per brand, with display labels."""
    return reports.models_by_brand(analysis_frames(spark, root, ["brand", "model"], state_root).modelled)


def classes_by_model(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """The trim choices the price form offers per (brand, model), with value and label."""
    return reports.classes_by_model(analysis_frames(spark, root, ["brand", "model", "class_new"], state_root).modelled)


# ---------------------------------------------------------------- distributions


def _series(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    fr = analysis_frames(spark, root, [], state_root)
    return stats.series_frame({"clean": fr.clean, "capped": fr.capped, "modelled": fr.modelled})


def numeric_summary(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Summary of price over clean listings and of km over modelled listings."""
    fr = analysis_frames(spark, root, [], state_root)
    return stats.numeric_summary(fr.clean, "price").unionByName(stats.numeric_summary(fr.modelled, "km"))


def approx_quartiles(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Sketch-based quartiles of price (clean) and km (modelled), for inputs too large to sort."""
    fr = analysis_frames(spark, root, [], state_root)
    return stats.approx_quartiles(fr.clean, "price").unionByName(stats.approx_quartiles(fr.modelled, "km"))


def histogram(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Equal-width histograms of price, model year and km with Freedman-Diaconis bins."""
    return stats.histogram(_series(spark, root, state_root))


def density_curve(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Gaussian kernel density curves of price, model year and km on a 200-point grid."""
    return stats.density_curve(_series(spark, root, state_root))


def box_stats(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Box-plot numbers (interpolated quartiles, whiskers, outlier counts) of price, model year and km."""
    return stats.box_stats(_series(spark, root, state_root), ["series"])


def price_spread(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Box-plot numbers of distinct capped prices per transmission, body and fuel."""
    return stats.price_spread(analysis_frames(spark, root, ["transmission", "body", "fuel"], state_root).capped)


def price_correlation(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Correlation and slope of price on model year and on km, per brand and overall."""
    return stats.price_correlation(analysis_frames(spark, root, ["brand"], state_root).modelled)


def class_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Every raw trim text with its warehouse key, its cleaned trim and its row count."""
    return reports.class_mapping(tables.listings(spark, root))
