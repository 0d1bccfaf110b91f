"""Connected components of a link table, without gathering any node's links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrisk.workspace import materialize


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("_least"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one lower neighbour at most, and none if it is one."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("_up"), F.lit(0).alias("_down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("_up"), F.lit(1).alias("_down"))
    )
    nodes = ends.groupBy("node").agg(F.sum("_up").alias("_up"), F.max("_down").alias("_down"))
    return nodes.where("_up + _down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(doc_id, component) for every end of a link (a, b) but the least of each
    component; ``component`` is the least doc_id of the component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    nodes hand their neighbours over to the least one they know, until every
    component is a star around its least node.  Each step is a minimum per node,
    which is aggregated before it is shuffled, and a join.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(_least_neighbour(both), "a").select(
            F.col("b").alias("a"), F.least("a", "_least").alias("b")
        )
        met = large.join(_least_neighbour(large), "a")
        small = met.select("a", F.col("_least").alias("b")).unionByName(
            met.where("b != _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        )
        edges = materialize(small.distinct())
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
