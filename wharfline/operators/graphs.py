"""Graph reachability and connected components.

Both algorithms run to convergence with no iteration limit. Intermediate state is checkpointed to
shared storage, which truncates lineage and limits recovery from executor loss to the last step.
"""

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from wharfline.operators.joins import lookup_join
from wharfline.operators.partitioning import fixed_partitioning, materialize_with_size
from wharfline.storage import checkpointed, staged

# Compact the BFS levels into one checkpoint after this many hops to keep the query plan small.
LEVELS_PER_TABLE = 16


def find_nearest_roots(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from `roots`, with its ``depth`` and nearest ``root``.

    `edges` are directed from ``source`` to ``target``. Ties are broken by the smallest root.

    Runs a multi-source breadth-first search. The edges are partitioned once, and each hop shuffles
    only the frontier's neighbours, pre-aggregated by target.
    """
    edges, size = materialize_with_size(
        edges.select(col("source").alias("node"), "target"), staged
    )
    frontier, frontier_bytes = materialize_with_size(
        roots.selectExpr("node", "0 AS depth", "node AS root").distinct()
    )
    with fixed_partitioning(edges.sparkSession, size):
        edges = checkpointed(edges.repartition("node"))
        levels = [checkpointed(frontier.repartition("node"))]
        while frontier_bytes:
            frontier_edges = edges.join(frontier.hint("shuffle_hash"), "node")
            candidates = frontier_edges.groupBy(col("target").alias("node")).agg(
                (F.min("depth") + 1).alias("depth"), F.min("root").alias("root")
            )
            visited = reduce(DataFrame.union, levels).select("node")
            frontier, frontier_bytes = materialize_with_size(
                candidates.join(visited.hint("shuffle_hash"), "node", "left_anti")
            )
            levels.append(frontier)
            if len(levels) > LEVELS_PER_TABLE:
                levels = [
                    checkpointed(reduce(DataFrame.union, levels).repartition("node"))
                ]
    return reduce(DataFrame.union, levels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with a representative member of its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): each node merges into its
    neighbour with the lowest hash, so the graph shrinks geometrically, even for long chains. The
    first iteration uses the lowest ID instead, which contracts dense subgraphs immediately. Later
    iterations also apply two steps of pointer jumping. Each step aggregates before its shuffle, so
    a high-degree node contributes only one row per partition.
    """
    edges, size = materialize_with_size(edges.select("source", "target"))
    contractions = []
    for iteration in count():
        priority = xxhash64(lit(iteration), "other") if iteration else col("other")
        endpoints = explode(array("source", "target"))
        neighbours = edges.withColumn("node", endpoints).withColumn("other", endpoints)
        labels, labels_bytes = materialize_with_size(
            neighbours.groupBy("node").agg(min_by("other", priority).alias("component"))
        )
        if iteration:
            relabel = partial(
                _relabel_nodes, column="component", components=labels, size=labels_bytes
            )
            labels, labels_bytes = materialize_with_size(relabel(relabel(labels)))
        contractions.append((labels, labels_bytes))
        for endpoint in ("source", "target"):
            edges = _relabel_nodes(edges, endpoint, labels, labels_bytes)
        edges, size = materialize_with_size(edges.filter("source != target").distinct())
        if not size:
            break
    components, size = contractions.pop()
    for previous_labels, _ in reversed(contractions):
        components, size = materialize_with_size(
            _relabel_nodes(previous_labels, "component", components, size)
        )
    return components


def _relabel_nodes(
    rows: DataFrame, column: str, components: DataFrame, size: int
) -> DataFrame:
    """Replace node IDs in `column` with their component IDs, leaving unmatched nodes unchanged."""
    joined_df = lookup_join(
        rows, components.toDF(column, "merged"), [column], lookup_bytes=size
    )
    return joined_df.withColumn(column, coalesce("merged", column)).drop("merged")
