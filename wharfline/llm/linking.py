"""Turn hash buckets into verified links and clusters without materializing candidate pairs.

Both similarity operators follow these steps:

1. Exact duplicates are collapsed, with the smallest id as their representative.
2. The operator's index assigns items to buckets. A bucket is identified by its smallest id, its
   *anchor*.
3. The same near-duplicates collide in many buckets, so buckets whose anchors share the same
   smallest anchor are merged into one *neighbourhood*. An item is then shuffled only once to each
   of its few neighbourhoods.
4. A neighbourhood is split into blocks of bounded size. Each pair of blocks is a *tile*, which a
   task verifies by matrix multiplication. This spreads a large group of near-duplicates over many
   tasks, while small tiles are batched into one multiplication. A pair is counted only in the first
   neighbourhood that both items share.
5. A tile emits one row per linked item with its link count and the smallest id it is connected to,
   its *hub*. These rows are aggregated into link counts and clustered by connected components.

Most tiles of a large group can be skipped if its members are very similar: see `_count_links` and
`_find_spanning_links`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import Protocol, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wharfline.llm.batches import map_batches, release_memory, slice_by_size
from wharfline.operators.graphs import connected_components
from wharfline.operators.joins import lookup_join
from wharfline.operators.partitioning import materialize_with_size
from wharfline.operators.ranking import first_per_group, desc_with_tiebreakers
from wharfline.storage import staged

# Target number of items per block. Blocks hold fewer if they would exceed BLOCK_BYTES.
BLOCK_ITEMS = 1024
BLOCK_BYTES = 4 << 20
# Most tiles are small, so they are verified in pools of 1 / POOLS_PER_BLOCK of the block size.
POOLS_PER_BLOCK = 16
# Approximate number of cells in each incidence matrix used to compute intersection sizes.
CELLS_PER_PRODUCT = 1 << 22
# Tolerance that exceeds the floating-point error of any similarity score.
ROUNDING = 1e-9

_TILE_KEYS = ("neighbourhood", "row_block", "column_block")

# Maps (items, row indices, column indices) to a boolean matrix of linked pairs.
Comparison = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


class SimilarityIndex(Protocol):
    """An index for finding items within a distance threshold of each other in a metric space."""

    def find_meetings(self, sketches: DataFrame, /) -> DataFrame:
        """Map (``id``, ``sketch``) rows to (``id``, ``anchor``) rows for each multi-item bucket."""

    def compare(
        self, items: pa.Array, rows: np.ndarray, columns: np.ndarray, /
    ) -> np.ndarray:
        """Run the exact `Comparison` of the items at `rows` against those at `columns`."""

    def halved(self) -> Self:
        """Return an index with just under half the distance threshold."""


def cluster_similar_items(
    items: DataFrame,
    signature: Column,
    index: SimilarityIndex,
    count_links: bool = True,
) -> DataFrame:
    """Cluster (``id``, ``item``) rows, returning ``n_links`` and ``class_id`` for each ``id``.

    ``class_id`` is the smallest id in the cluster. Duplicate ids are resolved by
    `deduplicate_by_key`. A row with a null id has no links and a null ``class_id``.

    Args:
        signature: a struct derived from ``item``, with a ``fingerprint`` shared only by exact
            duplicates (null if the item cannot be linked), its ``size`` in bytes, and the
            ``sketch`` to index.
        count_links: if false, ``n_links`` is omitted, which is far cheaper for large, loosely
            connected groups.
    """
    items = deduplicate_by_key(items, "id", "item")
    signatures = staged(
        items.select("id", signature.alias("signature")).select("id", "signature.*")
    )
    representatives = staged(
        signatures.dropna(subset=["id", "fingerprint"])
        .groupBy("fingerprint", "sketch")
        .agg(
            F.min("id").alias("id"),
            F.max("size").alias("size"),
            count("*").alias("copies"),
        )
    )
    bucket_members = index.find_meetings(representatives.select("id", "sketch"))
    members = _build_neighbourhoods(bucket_members, representatives, items)
    links = (
        _count_links(members, index)
        if count_links
        else _find_spanning_links(members, index.compare)
    )
    clustered = representatives.drop("sketch", "size").join(
        _assign_clusters(links), "id", "left"
    )
    cluster_lookup = clustered.where("copies > 1 OR links > 0").select(
        "fingerprint",
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        coalesce("class_id", "id").alias("class_id"),
    )
    fingerprints = signatures.selectExpr(
        "id", "if(id IS NOT NULL, fingerprint, NULL) AS fingerprint"
    )
    clusters = lookup_join(fingerprints, cluster_lookup, ["fingerprint"]).selectExpr(
        "id", "zeroifnull(n_links) AS n_links", "coalesce(class_id, id) AS class_id"
    )
    return clusters if count_links else clusters.drop("n_links")


def deduplicate_by_key(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Keep one row per `key`, choosing the one with the smallest hash of `value`.

    All rows with a null key are kept. If there are no duplicates, only the keys are read and
    shuffled.
    """
    keyed_rows = rows.where(isnotnull(key))
    if keyed_rows.groupBy(key).agg(count("*").alias("n")).where("n > 1").isEmpty():
        return rows
    min_hash_row = min_by(struct("*"), xxhash64(value)).alias("row")
    return (
        keyed_rows.groupBy(key)
        .agg(min_hash_row)
        .select("row.*")
        .union(rows.where(isnull(key)))
    )


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes between the `sets` at `rows` and those at `columns`."""
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    elements, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(elements) > 1
    set_indices = set_indices[is_shared[elements]]
    elements = elements[is_shared[elements]]
    chunk_width = CELLS_PER_PRODUCT // len(sets)
    chunk_ids, offsets = np.divmod((np.cumsum(is_shared) - 1)[elements], chunk_width)
    counts = np.zeros((len(rows), len(columns)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(sets), offsets[in_chunk].max() + 1), np.float32)
        incidence[set_indices[in_chunk], offsets[in_chunk]] = 1
        counts += incidence[rows] @ incidence[columns].T
    return counts


def _build_neighbourhoods(
    bucket_members: DataFrame, representatives: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per ``item`` and ``neighbourhood``, listing its ``earlier`` neighbourhoods.

    ``share`` is the fraction of a block that the item occupies.
    """
    # An item has at most one anchor per key, which bounds the size of both collected sets.
    anchors = staged(
        bucket_members.groupBy("id").agg(collect_set("anchor").alias("anchors"))
    )
    leaders = anchors.selectExpr("id AS anchor", "array_min(anchors) AS leader")
    block_share = least(
        greatest(col("size") / BLOCK_BYTES, lit(1 / BLOCK_ITEMS)), lit(1)
    )
    return staged(
        lookup_join(
            anchors.selectExpr("id", "explode(anchors) AS anchor"), leaders, ["anchor"]
        )
        .groupBy("id")
        .agg(array_sort(collect_set("leader")).alias("leaders"))
        .join(representatives.select("id", "copies", block_share.alias("share")), "id")
        .hint("shuffle_hash")
        .join(items, "id")
        .select("*", posexplode("leaders").alias("place", "neighbourhood"))
        .withColumns({"earlier": F.slice("leaders", 1, "place"), "settled": lit(False)})
        .drop("leaders", "place")
    )


def _count_links(members: DataFrame, index: SimilarityIndex) -> DataFrame:
    """Count all links exactly, skipping comparisons between members guaranteed to be linked.

    Members within half the distance threshold of a large neighbourhood's *pivot* form its *core*
    and are all linked to each other by the triangle inequality. Only members with no earlier
    neighbourhood are eligible, so each of those pairs is correctly counted in this one.
    """
    eligible = members.where(size("earlier") == 0)
    sizes = eligible.groupBy("neighbourhood").agg(
        ceil(F.sum("share")).alias("blocks"), F.min("id").alias("pivot")
    )
    large_groups, size_bytes = materialize_with_size(sizes.where("blocks > 1"))
    if not size_bytes:
        return _verify_tiles(members, index.compare)
    # The pivot gets its own block, is paired with every other block, and is the hub of each tile.
    is_pivot = col("id") == col("pivot")
    pivot_block = col("blocks")
    block = when(is_pivot, pivot_block).otherwise(pmod(xxhash64("id"), pivot_block))
    other_blocks = when(is_pivot, sequence(lit(0), pivot_block - 1)).otherwise(
        array(pivot_block)
    )
    candidates = lookup_join(
        eligible, large_groups, ["neighbourhood"], "inner", lookup_bytes=size_bytes
    )
    tile_members = candidates.withColumn("block", block).withColumn(
        "other", explode(other_blocks)
    )
    near_pivot = (
        _compare_blocks(tile_members, index.halved().compare)
        .select("id", "hub")
        .distinct()
    )

    in_core = isnotnull("hub") & (size("earlier") == 0)
    flagged = lookup_join(members, near_pivot, ["id"]).withColumn("settled", in_core)
    cores = staged(flagged.where("settled").select("id", "copies", "hub"))
    totals = cores.groupBy("hub").agg(F.sum("copies").alias("total"))
    core_links = lookup_join(cores, totals, ["hub"]).selectExpr(
        "id", "total - copies AS links", "hub"
    )
    return core_links.union(_verify_tiles(flagged, index.compare))


def _find_spanning_links(members: DataFrame, compare: Comparison) -> DataFrame:
    """Verify only enough tiles to produce the same clusters as a full comparison.

    Blocks are random samples of their neighbourhood, so comparing each with itself and the next
    already connects most of a group of near-duplicates. The largest cluster is then marked
    ``settled``, and only the remaining members are compared with all others. The cost is
    proportional to the group size times the number of remaining members.
    """
    links = _verify_tiles(members, compare, adjacent_only=True)
    sizes = members.groupBy("neighbourhood").agg(F.sum("share").alias("blocks"))
    large_groups, size_bytes = materialize_with_size(sizes.where("blocks > 1"))
    if not size_bytes:
        return links
    candidates = lookup_join(
        members, large_groups, ["neighbourhood"], "left_semi", lookup_bytes=size_bytes
    )
    candidates = staged(candidates.join(_assign_clusters(links), "id", "left"))
    cluster_sizes = (
        candidates.dropna(subset="class_id")
        .groupBy("neighbourhood", "class_id")
        .count()
    )
    largest_clusters = first_per_group(
        cluster_sizes, ["neighbourhood"], desc_with_tiebreakers("count", "class_id")
    )
    flagged = lookup_join(candidates, largest_clusters, ["neighbourhood", "class_id"])
    return links.union(
        _verify_tiles(flagged.withColumn("settled", isnotnull("count")), compare)
    )


def _verify_tiles(
    members: DataFrame, compare: Comparison, adjacent_only: bool = False
) -> DataFrame:
    """Return ``links`` and ``hub`` per tile and linked ``id``, skipping fully ``settled`` pairs."""
    block_counts = members.groupBy("neighbourhood").agg(
        expr("ceil(sum(if(settled, 0, share))) AS open_blocks"),
        expr("ceil(sum(if(settled, share, 0))) AS settled_blocks"),
    )
    non_default_counts = block_counts.where("open_blocks != 1 OR settled_blocks > 0")
    block_expr = (
        "if(settled, open_blocks + pmod(lot, settled_blocks), pmod(lot, open_blocks))"
    )
    first = "0"
    last = "open_blocks + if(settled, 0, settled_blocks) - 1"
    if adjacent_only:
        first = f"greatest({first}, block - 1)"
        last = f"least({last}, block + 1)"
    tile_members = (
        lookup_join(members, non_default_counts, ["neighbourhood"])
        .fillna({"open_blocks": 1, "settled_blocks": 0})
        .where("open_blocks > 0")
        .withColumn("lot", xxhash64("id"))
        .withColumn("block", expr(block_expr))
        .withColumn("other", expr(f"explode(sequence({first}, {last}))"))
    )
    return _compare_blocks(tile_members, compare)


def _compare_blocks(tile_members: DataFrame, compare: Comparison) -> DataFrame:
    """Group members into tiles by their (``block``, ``other``) pair and verify each tile."""
    tiles = (
        tile_members.withColumn("row_block", least("block", "other"))
        .withColumn("column_block", greatest("block", "other"))
        .select(*_TILE_KEYS, "block", "id", "copies", "share", "earlier", "item")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "id")
    )
    verify = partial(_verify_pools, compare)
    return staged(map_batches(tiles, verify, "id long, links long, hub long"))


def _verify_pools(
    compare: Comparison, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in _rebatch_by_tile(batches):
        bounds = np.append(_find_tile_starts(tiles), len(tiles))
        sizes = np.add.reduceat(tiles["share"].to_numpy(), bounds[:-1]) * BLOCK_BYTES
        for pool in slice_by_size(
            sizes.astype(np.int64), BLOCK_BYTES // POOLS_PER_BLOCK
        ):
            yield from _verify_pool(
                compare, tiles[bounds[pool.start] : bounds[pool.stop]]
            ).to_batches()
        release_memory()


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        if last_tile_start := _find_tile_starts(rows)[-1]:
            yield rows[:last_tile_start]
        pending = rows[last_tile_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_tile_starts(rows: pa.Table) -> np.ndarray:
    keys = np.column_stack([rows[name].to_numpy() for name in _TILE_KEYS])
    return np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))


def _verify_pool(compare: Comparison, pool: pa.Table) -> pa.Table:
    """Find the links within each tile of a pool of complete tiles, sorted by tile and ``id``."""
    ids, copies, block = (pool[name].to_numpy() for name in ("id", "copies", "block"))
    tile = np.searchsorted(_find_tile_starts(pool), np.arange(len(pool)), side="right")
    rows = np.flatnonzero(block == pool["row_block"].to_numpy())
    columns = np.flatnonzero(block == pool["column_block"].to_numpy())
    is_linked = compare(pool["item"].combine_chunks(), rows, columns)
    is_linked &= tile[rows, None] == tile[columns]
    is_linked &= (block[rows, None] != block[columns]) | (rows[:, None] < columns)
    is_linked &= (
        compute_intersection_sizes(pool["earlier"].to_numpy(), rows, columns) == 0
    )
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[rows] += is_linked @ copies[columns]
    link_counts[columns] += copies[rows] @ is_linked
    left, right = np.nonzero(is_linked)
    roots = _find_component_roots(len(ids), rows[left], columns[right])
    return pa.table({"id": ids, "links": link_counts, "hub": ids[roots]}).filter(
        link_counts > 0
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _assign_clusters(links: DataFrame) -> DataFrame:
    """Return the total ``links`` and the ``class_id`` of each linked ``id``."""
    nodes = connected_components(links.selectExpr("id AS source", "hub AS target"))
    cluster_ids = nodes.groupBy("component").agg(F.min("node").alias("class_id"))
    clusters = lookup_join(nodes, cluster_ids, ["component"]).selectExpr(
        "node AS id", "class_id"
    )
    return links.groupBy("id").agg(F.sum("links").alias("links")).join(clusters, "id")
