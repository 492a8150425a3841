"""Reading the marketplace's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listing_snapshots"
BODIES = "body_observations"
PAGES = "search_pages"
REQUESTS = "price_requests"
CITIES = "city_governorates"
FACETS = "facet_codes"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LISTINGS)


def bodies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BODIES)


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PAGES)


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REQUESTS)


def cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CITIES)


def facets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FACETS)
