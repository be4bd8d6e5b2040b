"""Jaccard similarity self-join on word n-grams, using an LSH forest.

Each tree in the forest (Bawa, Condie and Ganesan, 2005) labels a text with a sequence of MinHash
values and stores the labels in a prefix trie. Two texts with similarity ``s`` share a prefix of
length ``k`` with probability ``s ** k``, so shorter prefixes yield more true and false positives.
Each text starts at its leaf, and its prefix is shortened until the target recall is reached. This
stops early if the parent node is oversized, as happens when texts merely share boilerplate.
Candidate pairs are then verified exactly, as described in `linking`.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, shiftrightunsigned, struct, when

from wharfline.llm.batches import (
    map_texts,
    sorted_distinct,
    split_words,
    build_struct_array,
    sanitise_utf8,
)
from wharfline.llm.linking import (
    ROUNDING,
    cluster_similar_items,
    deduplicate_by_key,
    compute_intersection_sizes,
)
from wharfline.operators.joins import lookup_join

# A label is a single 64-bit integer. Its stem (the prefix that is never truncated) is hashed into
# the high bits, and each remaining MinHash value contributes one digit.
DIGIT_BITS = 5
MAX_DIGITS = 3
MAX_DEPTH = 16
SHINGLES_PER_BATCH = 1024

_SIGNATURE_SCHEMA = "fingerprint binary, size long, sketch array<long>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LSHForest:
    """A MinHash LSH forest, configured by a similarity threshold and recall targets.

    Attributes:
        threshold: the minimum Jaccard similarity of two texts' shingle sets for a link.
        shingle_words: the number of words per shingle.
        trees: the number of prefix tries.
        target_recall: the probability of finding a pair exactly at the threshold. Recall is higher
            for more similar pairs.
        crowded_recall: the worst-case recall, for a pair that hits oversized nodes in every tree.
        crowd: the number of distinct texts above which a node is oversized.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    target_recall: float = 0.99999
    crowded_recall: float = 0.999
    crowd: int = 256
    seed: int = 0

    def depth_for(self, recall: float) -> int:
        """Return the longest prefix length that achieves `recall` for pairs at the threshold."""
        for depth in range(MAX_DEPTH, 0, -1):
            if 1 - (1 - self.threshold**depth) ** self.trees >= recall:
                return depth
        raise ValueError(f"{self.trees} trees cannot reach a recall of {recall}")

    @cached_property
    def stem_depth(self) -> int:
        """The shortest prefix length used, as determined by `target_recall`."""
        return self.depth_for(self.target_recall)

    @cached_property
    def digits(self) -> int:
        """The number of trie levels from the stem down to the leaves."""
        return min(
            max(self.depth_for(self.crowded_recall) - self.stem_depth, 0), MAX_DIGITS
        )

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute text signatures for `cluster_similar_items`. A sketch has one label per tree."""
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        shape = (self.stem_depth + self.digits, self.trees)
        multipliers = (
            np.random.default_rng(self.seed).integers(0, 1 << 32, shape, np.uint32) | 1
        )
        minhashes = np.full(
            (len(shingle_sets), *shape), np.iinfo(np.uint32).max, np.uint32
        )
        for minhash, shingles in zip(minhashes, shingle_sets):
            for start in range(0, len(shingles), SHINGLES_PER_BATCH):
                batch = shingles[start : start + SHINGLES_PER_BATCH].astype(np.uint32)
                np.minimum(
                    minhash,
                    np.multiply.outer(multipliers, batch).min(axis=-1),
                    out=minhash,
                )
        labels = np.arange(self.trees, dtype=np.uint64) << 32
        for level, values in enumerate(minhashes.transpose(1, 0, 2).astype(np.uint64)):
            if level < self.stem_depth:
                labels = _mix_hashes(labels + values)
            else:
                labels = labels << DIGIT_BITS | _mix_hashes(values) >> (64 - DIGIT_BITS)
        fingerprints = (
            xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets
        )
        return build_struct_array(
            fingerprint=pa.array(fingerprints, pa.binary()),
            size=pc.binary_length(texts).cast(pa.int64()),
            sketch=pa.array(list(labels.view(np.int64)), pa.list_(pa.int64())),
        )

    def find_meetings(self, texts: DataFrame) -> DataFrame:
        """Return (``id``, ``anchor``) candidate rows for texts that share their final trie node.

        Texts are pre-aggregated by leaf, so the sorted trie under each stem stays small regardless
        of its text count and is traversed bottom-up within a single task.
        """
        entries = texts.select("id", explode("sketch").alias("label"))
        leaves = entries.groupBy("label").agg(
            count("*").alias("n"), F.min("id").alias("first")
        )
        assignments = leaves.repartition(_prefix(self.digits)).withColumn(
            "node", struct(col("n").alias("texts"), col("first").alias("anchor"))
        )
        for height in range(1, self.digits + 1):
            subtree_window = Window.partitionBy(
                *map(_prefix, range(self.digits, height - 1, -1))
            )
            size = F.sum("n").over(subtree_window)
            anchor = F.min("first").over(subtree_window)
            parent = struct(size.alias("texts"), anchor.alias("anchor"))
            node = when(size <= self.crowd, parent).otherwise(col("node"))
            assignments = assignments.withColumn("node", node)
        shared_nodes = assignments.filter("node.texts > 1").select(
            "label", "node.anchor"
        )
        return lookup_join(entries, shared_nodes, ["label"], "inner").select(
            "id", "anchor"
        )

    def compare(
        self, texts: pa.Array, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Return a `rows` by `columns` mask of the pairs that meet the Jaccard threshold."""
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        sizes = np.array(list(map(len, shingle_sets)))
        overlap = compute_intersection_sizes(shingle_sets, rows, columns)
        return (
            overlap / (sizes[rows, None] + sizes[columns] - overlap) >= self.threshold
        )

    def halved(self) -> Self:
        """Return a copy that allows just under half the Jaccard distance (1 - similarity)."""
        return replace(self, threshold=(1 + self.threshold) / 2 + ROUNDING)


def cluster_by_jaccard(
    documents: DataFrame, forest: LSHForest = LSHForest(), count_links: bool = True
) -> DataFrame:
    """Link documents by the Jaccard similarity of their full texts and cluster the linked ones.

    Texts are lowercased and split on ASCII whitespace. A text shorter than one shingle is treated
    as a single shingle; a null or empty text is never linked. The threshold is inclusive. Rows are
    deduplicated by ``doc_id``, keeping the text with the smallest hash. A row with a null
    ``doc_id`` has no links and no cluster, and is kept. Other columns are ignored, and empty input
    returns no rows.

    Args:
        count_links: whether to compute ``n_links``. Unlike clustering alone, this takes time
            quadratic in the number of loosely matching near-duplicates in a group.

    Returns:
        One row per document: ``doc_id``; ``n_links``, the number of other documents similar to it,
        including exact duplicates; ``class_id``, the smallest id in its connected component; and
        ``kept``, whether ``doc_id`` equals ``class_id``.
    """
    items = documents.select(
        col("doc_id").cast("long").alias("id"), sanitise_utf8("text").alias("item")
    )
    signature = map_texts(forest.sign, _SIGNATURE_SCHEMA, "item")
    clusters = cluster_similar_items(items, signature, forest, count_links)
    return clusters.selectExpr("*", "id <=> class_id AS kept").withColumnRenamed(
        "id", "doc_id"
    )


def drop_near_duplicates(
    documents: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return one row, with all its columns, for each document that `cluster_by_jaccard` keeps."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    clusters = cluster_by_jaccard(documents, forest, count_links=False)
    duplicate_ids = clusters.filter("NOT kept").select("doc_id")
    # The duplicate ids grow with the corpus. A shuffle hash join avoids sorting the texts.
    join_condition = documents["doc_id"] == duplicate_ids["doc_id"]
    return documents.join(
        duplicate_ids.hint("shuffle_hash"), join_condition, "left_anti"
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct word n-grams of each text as sorted 64-bit hashes."""
    vocabulary, token_ids, text_indices = split_words(pc.utf8_lower(texts))
    hashes = map(
        xxhash.xxh3_64_intdigest, vocabulary.cast(pa.large_binary()).to_pylist()
    )
    text_ends = np.searchsorted(text_indices, np.arange(1, len(texts)))
    shingle_sets = []
    for word_hashes in np.split(np.fromiter(hashes, np.uint64)[token_ids], text_ends):
        width = max(min(shingle_words, len(word_hashes)), 1)
        shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            shingles = _mix_hashes(
                shingles + word_hashes[offset : offset + len(shingles)]
            )
        shingle_sets.append(sorted_distinct(shingles))
    return shingle_sets


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ values >> 32


def _prefix(shortened: int) -> Column:
    return shiftrightunsigned("label", DIGIT_BITS * shortened)
