"""Connected components of a graph, given by its edges.

Two steps alternate until nothing changes (large star and small star).  The
large star links every larger neighbour of a node to the smallest node around
it; the small star does the same with the node and its smaller neighbours.
Both keep components as they are and soon leave each node linked to the smallest
node of its component.  The number of rounds grows with the logarithm of the
number of nodes, also for long chains, so there is no limit on rounds.

Each round is a table in the shared folder, which cuts the lineage and outlives
lost executors; the round before it is then removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.sources.sinks import cut_lineage, remove_folder, shared_folder


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge of a node, with the smallest node among it and its neighbours."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node").withColumn("least", F.least("node", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        _to_smallest(both).where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    starred = _to_smallest(edges)
    moved = starred.where(F.col("other") > F.col("least")).select(
        F.col("other").alias("node"), F.col("least").alias("other")
    )
    return moved.unionByName(starred.select("node", F.col("least").alias("other"))).distinct()


def connected_components(edges: DataFrame, node: str, other: str) -> DataFrame:
    """(node, component) for every node of an edge; a component is named by its smallest node.

    Nodes are of any type that can be ordered.  Direction, repeated edges and
    self-loops make no difference; edges with a null end are left out.  A node
    whose only edge is a self-loop is not returned.
    """
    spark = edges.sparkSession
    base = f"{shared_folder(spark)}/mrrkit_cuts/components-{uuid.uuid4().hex}"
    links = edges.where(F.col(node) != F.col(other)).select(
        F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
    ).distinct()
    links, step, before = cut_lineage(links, f"{base}/round-0"), 0, None
    while True:
        state = links.select(
            F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "other")).alias("digest")
        ).first()
        if state == before or not state["n"]:
            roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            return links.select("node", F.col("other").alias("component")).unionByName(roots)
        before, step = state, step + 1
        links = cut_lineage(_small_star(_large_star(links)), f"{base}/round-{step}")
        remove_folder(spark, f"{base}/round-{step - 1}")
