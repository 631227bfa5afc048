"""Connected components of a graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) converge in O(log n) rounds; every round is a few joins and
aggregations, and each round's edge table is checkpointed to the shared checkpoint folder so the
lineage stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.session import cut_lineage


def _large_star(e: DataFrame) -> DataFrame:
    # for each node u, connect every larger neighbour v to the smallest node of N(u) + {u}
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
        .distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # for each node u, connect every smaller-or-equal neighbour to the smallest of them and u
    directed = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = directed.groupBy("u").agg(F.min("v").alias("m"))
    out = directed.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
        .unionByName(m.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) where component is the smallest node id of the node's component.

    ``edges`` has columns ``u``, ``v`` (comparable ids). Nodes listed in ``nodes`` (column ``u``)
    without edges form singleton components."""
    e = cut_lineage(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct())
    while True:  # each round shortens the longest path to a root, until none is left
        nxt = cut_lineage(_small_star(_large_star(e)))
        # converged when a round changes no edge: no edge appears in only one of the two tables
        changed = nxt.select("u", "v").unionAll(e.select("u", "v")).groupBy("u", "v").count() \
            .where("count = 1").limit(1).count()
        e = nxt
        if changed == 0:
            break
    labels = e.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("c")) \
        .groupBy("node").agg(F.min("c").alias("component"))
    roots = labels.select(F.col("component").alias("node")).distinct().withColumn("component", F.col("node"))
    out = labels.unionByName(roots.join(labels.select("node"), "node", "left_anti"))
    if nodes is not None:
        alone = nodes.select(F.col("u").alias("node")).distinct().join(out.select("node"), "node", "left_anti")
        out = out.unionByName(alone.withColumn("component", F.col("node")))
    return out
