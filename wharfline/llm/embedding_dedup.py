"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH.

Each hash randomly rotates a vector and returns the nearest signed axis (Andoni, Indyk, Laarhoven,
Razenshteyn and Schmidt, 2015). The rotation is three rounds of sign flips, each followed by a fast
Hadamard transform. Several hashes are concatenated into a bucket key. A vector has one primary
bucket per table and also probes the closest neighbouring buckets. Candidate pairs are then
verified exactly, as described in `linking`.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from wharfline.llm.batches import build_struct_array
from wharfline.llm.linking import ROUNDING, cluster_similar_items
from wharfline.operators.joins import salted_join
from wharfline.storage import staged

# Number of rotated coordinates per hash, regardless of the vector's dimension.
AXES = 64
# Number of nearest axes per hash that are considered for probing.
AXES_PROBED = 4
# Minimum buckets per vector in each table, so that dissimilar vectors rarely collide.
BUCKETS_PER_VECTOR = 1000
MIN_HASHES = 3
VECTORS_PER_BATCH = 64
# Number of synthetic pairs used to estimate the recall of a single table.
SIMULATED_PAIRS = 2048

_SIGNATURE_SCHEMA = "fingerprint binary, size long, sketch binary"
# Half precision adds under 0.001 radians of angular error, far less than the threshold allows.
_SKETCH_TYPE = np.dtype("<f2")


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    probes: int = 8,
) -> DataFrame:
    """Cluster vectors by linking pairs whose float64 cosine similarity is at least `threshold`.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite element, is never
    linked. Neither are vectors of different dimensions. Rows are deduplicated by ``vec_id``,
    keeping the vector with the smallest hash. A row with a null ``vec_id`` has no links and no
    component, and is kept. Other columns are ignored, and empty input returns no rows.

    Args:
        recall: the probability of finding a pair exactly at the threshold, for any input size.
        probes: the number of buckets probed per vector and table. More probes need fewer tables.

    Returns:
        One row per vector: ``vec_id``; ``n_links``, the number of other vectors directly linked to
        it; ``component_id``, the smallest id in its connected component; and ``kept``, whether
        ``vec_id`` equals ``component_id``.
    """
    items = embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS item")
    index = CrossPolytopeIndex.tuned(items.count(), threshold, recall, probes)
    signature = arrow_udf(_compute_signatures, _SIGNATURE_SCHEMA)("item")
    return cluster_similar_items(items, signature, index).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """An LSH index with `tables` tables, `hashes` hashes per key and `probes` probes per table."""

    threshold: float
    tables: int
    hashes: int
    probes: int
    seed: int = 0

    @classmethod
    def tuned(cls, vectors: int, threshold: float, recall: float, probes: int) -> Self:
        """Build an index with keys sized for the vector count and enough tables to reach `recall`.

        Under a random rotation, collision probability depends only on the angle between two
        vectors, so recall can be estimated from synthetic pairs.
        """
        if not (
            0 < threshold <= 1
            and 0 < recall < 1
            and 1 <= probes <= AXES_PROBED**MIN_HASHES
        ):
            raise ValueError(
                "the threshold, the recall or the number of probes is out of range"
            )
        required_hashes = math.ceil(
            math.log(max(vectors, 1) * BUCKETS_PER_VECTOR, 2 * AXES)
        )
        index = cls(threshold, 1, max(required_hashes, MIN_HASHES), probes)
        base, noise = np.random.default_rng(0).normal(
            size=(2, SIMULATED_PAIRS, 4 * AXES)
        )
        base = _l2_normalise(base)
        noise = _l2_normalise(noise - base * (base * noise).sum(axis=1, keepdims=True))
        left = index.keys(base)
        right = index.keys(threshold * base + math.sqrt(1 - threshold**2) * noise)
        hits = ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1).sum()
        # Subtract two standard errors so that an optimistic estimate does not reduce recall.
        hit_rate = max(hits - math.sqrt(SIMULATED_PAIRS), hits / 2, 1) / SIMULATED_PAIRS
        return replace(
            index, tables=math.ceil(math.log(1 - recall) / math.log(1 - hit_rate))
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's probed bucket keys, table by table, primary bucket first."""
        rotated = self._turn(vectors).reshape(-1, self.hashes, AXES)
        axes = np.argsort(-np.abs(rotated), axis=2)[:, :, :AXES_PROBED]
        nearest = np.take_along_axis(rotated, axes, axis=2)
        vertices = (2 * axes + (nearest < 0)).astype(np.uint64)
        gaps = (np.abs(nearest[:, :, :1]) - np.abs(nearest)) ** 2
        # Pack the dimension, table and vertices into a key. Keys stay unhashed to compress well.
        table_prefixes = (
            np.arange(self.tables, dtype=np.uint64) + vectors.shape[1] * self.tables
        )
        keys = np.tile(table_prefixes, len(vectors))[:, None]
        costs = np.zeros(keys.shape, np.float32)
        for i in range(self.hashes):
            keys = (keys[:, :, None] * 2 * AXES + vertices[:, None, i]).reshape(
                len(keys), -1
            )
            costs = (costs[:, :, None] + gaps[:, None, i]).reshape(len(keys), -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return keys.view(np.int64).reshape(len(vectors), -1)

    def find_meetings(self, vectors: DataFrame) -> DataFrame:
        """Return candidate groups from bucket collisions as (``id``, ``anchor``) rows.

        A bucket's anchor is the smallest id among the vectors whose primary bucket it is.
        """
        keys = arrow_udf(self._keys_of_sketches, "array<long>")("sketch")
        keyed = staged(vectors.select("id", keys.alias("keys")))
        probes = keyed.select("id", posexplode("keys").alias("probe", "bucket"))
        primary_probes = probes.filter(col("probe") % self.probes == 0)
        buckets = primary_probes.groupBy("bucket").agg(F.min("id").alias("anchor"))
        hits = salted_join(probes.drop("probe"), buckets, ["bucket"], "inner").filter(
            "id != anchor"
        )
        return hits.selectExpr("explode(array(id, anchor)) AS id", "anchor")

    def compare(
        self, vectors: pa.Array, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Return a `rows` by `columns` mask of the pairs that meet the cosine threshold."""
        is_similar = np.zeros((len(rows), len(columns)), bool)
        for indices, normalised in _normalise_by_dimension(vectors):
            unit_vectors = np.zeros((len(vectors), normalised.shape[1]))
            unit_vectors[indices] = normalised
            is_similar |= unit_vectors[rows] @ unit_vectors[columns].T >= self.threshold
        return is_similar

    def halved(self) -> Self:
        """Return a copy whose threshold allows just under half the angular distance."""
        return replace(self, threshold=math.sqrt((1 + self.threshold) / 2) + ROUNDING)

    def _keys_of_sketches(self, sketches: pa.Array) -> pa.Array:
        keys = np.empty((len(sketches), self.tables * self.probes), np.int64)
        sizes = pc.binary_length(sketches).to_numpy()
        for size in np.unique(sizes):
            group = np.flatnonzero(sizes == size)
            for rows in np.split(
                group, range(VECTORS_PER_BATCH, len(group), VECTORS_PER_BATCH)
            ):
                vectors = np.frombuffer(
                    b"".join(sketches.take(rows).to_pylist()), _SKETCH_TYPE
                )
                keys[rows] = self.keys(vectors.reshape(len(rows), -1))
        return pa.array(list(keys), pa.list_(pa.int64()))

    def _turn(self, vectors: np.ndarray) -> np.ndarray:
        """Randomly rotate the vectors and return `AXES` coordinates per hash.

        For high-dimensional vectors, several hashes share one rotation.
        """
        padded_dim = max(1 << (vectors.shape[1] - 1).bit_length(), AXES)
        n_coordinates = self.tables * self.hashes * AXES
        shape = (3, padded_dim, -(-n_coordinates // padded_dim), 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        rotated = np.zeros((padded_dim, 1, len(vectors)), np.float32)
        rotated[: vectors.shape[1], 0] = vectors.T
        for sign_flips in signs:
            rotated = hadamard_transform(rotated * sign_flips)
        return rotated.T.reshape(len(vectors), -1)[:, :n_coordinates]


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthogonal Hadamard transform along axis 0, whose length must be a power of two."""
    size = len(values)
    result = np.ascontiguousarray(values / math.sqrt(size))
    for level in range(size.bit_length() - 1):
        upper, lower = result.reshape(1 << level, 2, -1).swapaxes(0, 1)
        difference = upper - lower
        upper += lower
        lower[:] = difference
    return result


def _compute_signatures(vectors: pa.Array) -> pa.Array:
    """Compute each vector's signature.

    The sketch is the normalised vector, so bucket keys are computed only once for duplicates.
    """
    fingerprints = [None] * len(vectors)
    sketches = [None] * len(vectors)
    for rows, unit_vectors in _normalise_by_dimension(vectors):
        for row, unit_vector, sketch in zip(
            rows, unit_vectors, unit_vectors.astype(_SKETCH_TYPE)
        ):
            fingerprints[row], sketches[row] = (
                xxhash.xxh3_128_digest(unit_vector),
                sketch.tobytes(),
            )
    return build_struct_array(
        fingerprint=pa.array(fingerprints, pa.binary()),
        size=pc.multiply(pc.list_value_length(vectors).cast(pa.int64()), 8),
        sketch=pa.array(sketches, pa.binary()),
    )


def _normalise_by_dimension(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group the valid vectors by dimension and return each group's indices and unit vectors."""
    dimensions = pc.list_value_length(vectors).fill_null(0).to_numpy()
    groups = []
    for dimension in np.unique(dimensions[dimensions > 0]):
        rows = np.flatnonzero(dimensions == dimension)
        values = vectors.take(rows).flatten().cast(pa.float64()).fill_null(math.nan)
        values = values.to_numpy().reshape(len(rows), dimension)
        max_abs = np.abs(values).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        groups.append(
            (rows[is_valid], _l2_normalise(values[is_valid] / max_abs[is_valid, None]))
        )
    return groups


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
