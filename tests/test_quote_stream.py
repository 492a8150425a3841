"""The streaming quotes answer every request once, also when the job stops in between."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from motorlot.plans import pricing
from motorlot.session import new_work_dir
from motorlot.sources import tables
from motorlot.sources.bundle import load_bundle
from motorlot.streaming.quotes import QuoteBatch, read_quotes, start_quotes


@pytest.fixture(scope="module")
def bundle_path(spark, sf001):
    path = new_work_dir(spark, "test-quotes-bundle")
    pricing.train_price_model(spark, sf001, path).collect()
    return path


def _quotes(df):
    return sorted((r.request_id, r.status, r.predicted_price and round(r.predicted_price, 4), r.message) for r in df.collect())


def test_no_request_is_lost_or_repeated(spark, sf001, bundle_path, monkeypatch):
    work = new_work_dir(spark, "test-quotes")
    requests = tables.requests(spark, sf001).repartition(6)
    expected = _quotes(pricing.score_requests(spark, requests, bundle_path, f"{work}/batch", network=True))
    requests.write.parquet(f"{work}/requests")

    def run():
        start_quotes(spark, f"{work}/requests", bundle_path, f"{work}/quotes", f"{work}/checkpoint", max_files_per_trigger=2).awaitTermination()

    # The job fails after it has written its second batch, before Spark has noted that.
    answer = QuoteBatch.__call__

    def failing(self, batch, epoch_id):
        answer(self, batch, epoch_id)
        if epoch_id == 1:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(QuoteBatch, "__call__", failing)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    monkeypatch.setattr(QuoteBatch, "__call__", answer)
    run()
    assert _quotes(read_quotes(spark, f"{work}/quotes")) == expected
    # Requests that come later are added; running without any changes nothing.
    late = tables.requests(spark, sf001).limit(5).withColumn("request_id", F.col("request_id") + 1_000_000)
    late.write.mode("append").parquet(f"{work}/requests")
    run()
    run()
    assert len(_quotes(read_quotes(spark, f"{work}/quotes"))) == len(expected) + 5


def test_equal_features_get_the_networks_hold_out_price(spark, sf001, bundle_path):
    """A hold-out car asked for in a form gets the price that the network gives the listing."""
    fitted = pricing.fit(spark, sf001)
    network = load_bundle(spark, bundle_path).mlp
    cars = pricing.predictions(fitted, network).join(fitted.modelled, "car_id").where("km <= 999999 and model_year between 1920 and 2024")
    forms = cars.select(
        F.col("car_id").cast("long").alias("request_id"), F.lit("2023-11-05").cast("timestamp").alias("requested_at"), "brand", "model",
        F.col("model_year").cast("string").alias("year"), F.col("km").cast("string").alias("km"),
        F.when(F.col("transmission"), "Automatic").otherwise("Manual").alias("transmission"), "fuel", F.col("class_new").alias("class"),
    )
    quotes = pricing.quote_requests(forms.where("class != ''"), load_bundle(spark, bundle_path), network)
    both = quotes.join(cars.select(F.col("car_id").cast("long").alias("request_id"), "predicted"), "request_id").where("status = 'ok'")
    assert both.count() > 5 and both.where("not abs(predicted_price / (exp(predicted) - 1) - 1) < 1e-6").count() == 0
