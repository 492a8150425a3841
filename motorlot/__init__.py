"""Used-car marketplace analytics on Spark.

Extracts listings from stored search pages, lands daily snapshots, loads a
three-layer warehouse (first load and daily loads with price-change
detection), cleans and enriches listings, reports on the market, and trains
and serves price models. Every job is a DataFrame plan over tables whose paths
the caller passes in.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
