"""Reading a pushed-down subquery from an external SQL warehouse over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The wide listing view as the warehouse computes it: fact, trims and bodies joined.
VIEW_QUERY = (
    "(SELECT f.*, c.model, c.brand, c.class, b.body "
    "FROM prod.cars_data f JOIN prod.cars_classes_data c ON f.class_id = c.class_id "
    "JOIN prod.cars_body_data b ON c.brand = b.brand AND c.model = b.model) AS listing_view"
)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    query: str = VIEW_QUERY,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read ``query`` as a table; with a numeric partition column the read is split into ranges."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, query, properties=props)
    return spark.read.jdbc(
        url, query, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=props,
    )
