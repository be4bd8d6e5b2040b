"""Weighted PageRank by power iteration, with one join and one sum per step for any graph size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode

from wharfline.operators.joins import lookup_join
from wharfline.operators.partitioning import fixed_partitioning, materialize_with_size
from wharfline.storage import checkpointed, materialize_with_metrics, staged

STEPS_PER_CHECKPOINT = 8


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return the total ``outgoing`` and ``incoming`` edge weight of each ``node``."""
    endpoints = edges.select(
        posexplode(array("source", "target")).alias("end", "node"), "weight"
    )
    return endpoints.groupBy("node").agg(
        F.sum(col("weight") * (1 - col("end"))).alias("outgoing"),
        F.sum(col("weight") * col("end")).alias("incoming"),
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return the `weighted_degrees` and PageRank ``score`` of each node.

    `edges` must be distinct and have ``source``, ``target`` and ``weight`` columns.

    Scores sum to 1 and are within `tolerance` of the fixed point in L1 distance. Each node
    distributes its score in proportion to its edge weights; dangling nodes distribute theirs
    uniformly. Uniform contributions only scale the result, so no iteration needs a global sum.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    edges = staged(edges)
    nodes, size = materialize_with_size(weighted_degrees(edges))
    if not size:
        return nodes.withColumn("score", lit(0.0))
    edges_by_source = edges.withColumnRenamed("source", "node")
    out_edges = lookup_join(edges_by_source, nodes, ["node"], lookup_bytes=size)
    transitions = out_edges.select(
        "node", "target", damping * col("weight") / col("outgoing")
    )
    # Self-loops with a null share keep every node in the aggregation and carry its previous mass.
    self_loops = nodes.selectExpr("node", "node AS target", "double(NULL) AS share")
    links, size = materialize_with_size(self_loops.union(transitions), staged)

    ranks = nodes.select("node", lit(1 / (1 - damping)).alias("mass"))
    error_bound = math.inf
    with fixed_partitioning(edges.sparkSession, size):
        links = checkpointed(links.repartition("node"))
        while error_bound > tolerance:
            for _ in range(STEPS_PER_CHECKPOINT):
                ranks = _run_iteration(ranks, links)
            ranks, totals = materialize_with_metrics(
                ranks, mass=F.sum("mass"), change=F.sum("change")
            )
            error_bound = (
                2 * damping / (1 - damping) * totals["change"] / totals["mass"]
            )
    scores = ranks.select("node", (col("mass") / totals["mass"]).alias("score"))
    return nodes.join(scores, "node")


def _run_iteration(ranks: DataFrame, links: DataFrame) -> DataFrame:
    """Run one iteration. Inputs are co-partitioned by node, so only per-target sums are shuffled."""
    mass = expr("1 + zeroifnull(sum(share * mass))")
    delta = F.abs(mass - expr("sum(if(share IS NULL, mass, 0))"))
    contributions = links.join(ranks.hint("shuffle_hash"), "node").select(
        "target", "share", "mass"
    )
    return (
        contributions.groupBy("target").agg(mass, delta).toDF("node", "mass", "change")
    )
