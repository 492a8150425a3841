"""Whole jobs write the same tables as the single jobs they bundle."""

import re

from pyspark.sql import functions as F

from motorlot.plans import analysis, jobs, warehouse
from motorlot.session import new_work_dir
from motorlot.sources import tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_market_analysis_tables(spark, sf001):
    manifest = {r["table_name"]: r for r in jobs.market_analysis(spark, sf001).collect()}
    assert len(manifest) == 21
    for name in ("brand_share", "governorate_share", "category_counts", "numeric_summary", "model_counts", "histogram", "box_stats"):
        written = spark.read.parquet(manifest[name]["path"])
        assert same(written, getattr(analysis, name)(spark, sf001)), name
        assert manifest[name]["rows"] == written.count()


def test_dashboard_refresh_quotes_every_request(spark, sf001):
    manifest = {r["table_name"]: r for r in jobs.dashboard_refresh(spark, sf001).collect()}
    quotes = spark.read.parquet(manifest["quotes"]["path"])
    assert quotes.count() == tables.requests(spark, sf001).count()
    assert quotes.filter(F.col("status").isNull() | F.col("message").isNull()).count() == 0
    assert same(spark.read.parquet(manifest["top_brand_prices"]["path"]), analysis.top_brand_prices(spark, sf001))


def test_reports_read_only_their_columns(spark, sf001):
    """The scan of the listings leaves out what a brand's share does not depend on."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = analysis.brand_share(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scanned = {field.split(":")[0] for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan) for field in schema.split(",")}
    assert {"car_id", "brand", "km", "price"} <= scanned
    assert not scanned & {"title", "color", "fuel", "city", "class", "transmission", "body"}


def test_reports_from_stored_state_equal_the_rebuild(spark, sf001):
    state_root = new_work_dir(spark, "test-states")
    warehouse.daily_replay(spark, sf001, state_root)
    for name in ("clean_listings", "listing_view", "brand_avg_age", "category_counts", "box_stats"):
        job = getattr(analysis, name)
        assert same(job(spark, sf001), job(spark, sf001, state_root=state_root)), name
