"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecost.sources.workspace import computed_once


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest member of each vertex's component.

    ``edges`` has the numeric columns ``a`` and ``b``; the result has ``vertex``
    and ``component`` for every vertex on an edge between two vertices.
    Neighbours are hung below the smallest vertex near them, in turn from larger
    and from smaller ones, until each component is one star. That takes a number
    of passes that grows with the logarithm of the component's size, and no pass
    makes more edges than it was given.
    """
    stars = computed_once(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = now
        near = stars.union(stars.select("low", "high")).toDF("vertex", "near")
        least = near.groupBy("vertex").agg(F.least("vertex", F.min("near")).alias("least"))
        larger = near.join(least, "vertex").filter("near > vertex").select(F.col("near").alias("high"), F.col("least").alias("low"))
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        stars = computed_once(smaller.filter("high <> low").distinct())
    roots = stars.select(F.col("low").alias("vertex"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("vertex"), F.col("low").alias("component")).union(roots)
