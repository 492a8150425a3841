"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (a, b: long) that isn't the smallest of its component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Both keep the
    components and turn each into a star around its smallest node after a
    number of rounds that grows with the logarithm of its size. Only minima are
    gathered per node, so a node with very many neighbours is no burden.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = materialize(edges, "edges"), None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = materialize(larger.distinct(), "edges")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select("b", "least")
        edges = materialize(smaller.union(least).toDF("a", "b").distinct(), "edges")
