"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.common import attach, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b: long, not null) to the smallest node it
    is connected with.  Returns node and component.

    Every step points nodes at the smallest neighbour, first from above, then
    from below, so that chains shrink by a factor and stars stay flat.  Only
    minima are gathered per node; no node's links meet in one task.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        # Neighbours above a node move to the smallest node around it.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = materialize(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "least")
        edges = attach(both.where("v > u"), least, "u", "inner").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # A node and its neighbours below move to the smallest of these.
        edges = materialize(edges, "links")
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct())
        edges = materialize(edges, "links")
