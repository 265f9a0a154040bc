"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    return (
        both.where("near > node")
        .join(_least_neighbour(both), "node")
        .select(F.col("near").alias("node"), F.col("least").alias("near"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the least of them."""
    least = _least_neighbour(edges)
    return (
        edges.join(least, "node")
        .where("near > least")
        .select(F.col("near").alias("node"), F.col("least").alias("near"))
        .unionByName(least.withColumnRenamed("least", "near"))
        .distinct()
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its component.

    Large and small stars alternate until each component is one star around its
    least node. Distances shrink by a factor each time, so long chains need few
    repeats. Every state is checkpointed to the shared folder, which keeps plans
    short and lets a lost executor repeat one step only. Returns ``node``,
    ``component``; nodes with no edge to another node are their own component.
    """
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = (
        given.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    ).checkpoint()
    state = None
    while True:
        # An order-free digest of the links; equal digests mean that nothing moved.
        digest = links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))
        ).first()
        if digest == state:
            break
        state = digest
        links = _small_star(_large_star(links)).checkpoint()
    return nodes.join(links, "node", "left").select("node", F.coalesce("near", "node").alias("component"))
