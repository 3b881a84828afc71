"""Connected components by alternating large-star and small-star steps.

Every step is a join with the least neighbour of each node, so a node with very many links
is one side of an ordinary skewed join and is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.session import checkpoint_dir


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For links (a, b): every a with the least of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))


def large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_least_neighbour(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = _least_neighbour(links)
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (moved.unionByName(least.select("a", F.col("m").alias("b")))
            .where("a > b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from every linked node.

    ``links`` has bigint columns a and b; self links, repeated links and either direction
    are allowed. Returns (node, component) for the nodes that have a link to another node;
    a component's least node is included. An empty input gives an empty result.
    """
    checkpoint_dir(links.sparkSession)
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                           F.least("a", "b").alias("b")).distinct()
    stars, before = ordered.checkpoint(), None
    while True:
        stars = small_star(large_star(stars)).checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
                               .distinct())
