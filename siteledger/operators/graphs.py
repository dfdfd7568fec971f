"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.operators.relational import lookup, salted_lookup
from siteledger.sources.scratch import drop_materialized, materialize
from siteledger.sources.tables import observe_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Update ``(high, low)`` edges until each node points to the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration halves path length.
    """
    edges = materialize(edges)
    while True:
        updated, metrics = observe_metrics(
            _small_star(_large_star(edges)), moves=F.count_if("moved")
        )
        previous_edges = edges
        edges = materialize(updated.drop("moved"))
        drop_materialized(previous_edges)
        if metrics.get["moves"] == 0:
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's smallest lower neighbour, if it has one."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return salted_lookup(
        edges, min_neighbours, "low", spread_by="high", how="left"
    ).selectExpr("high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        lookup(edges, min_neighbours, "high")
        .selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
