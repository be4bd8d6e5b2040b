"""Pack documents into fixed-length sequences using the minimum bin slack heuristic.

Each sequence takes the longest remaining piece, plus the combination of other pieces that minimises
unused capacity (Gupta and Ho, 1999; Fleszar and Hindi, 2002). Pieces of equal length are
interchangeable, so the plan is built from a corpus-wide histogram of piece lengths, which has at
most `capacity` entries regardless of corpus size. Spark then numbers the pieces of each length, and
that number determines a piece's slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from wharfline.llm.batches import (
    WorkerCachedObject,
    map_batches,
    build_struct_array,
    sanitise_utf8,
)
from wharfline.llm.tokenizing import DocumentEncoder
from wharfline.operators.partitioning import get_shuffle_partitions
from wharfline.storage import staged

# Pieces are numbered within salt buckets, sized so that each task handles about this many.
SALT_BUCKETS_PER_TASK = 8
_SALT_RANGE = 1 << 31
# Filling early bins exactly can use up short pieces that later bins need more. One plan is built per
# allowance, stopping the search at that much slack, and the first plan with the fewest bins is used.
SLACK_ALLOWANCES = (0, 1, 4, 16, 64)


def pack_documents(
    documents: DataFrame, encoder: DocumentEncoder, capacity: int = 1024
) -> DataFrame:
    """Tokenize each ``text`` and pack all tokens into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split: the first piece holds the remainder and the
    rest are full-length. A null or empty text yields only the end-of-document id. Duplicate rows
    and rows with a null or duplicate ``doc_id`` are all packed. Pieces of equal length are ordered
    by hash, so the result does not depend on the partitioning. Other columns are ignored, and empty
    input returns no rows.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (zero-based), its ``start`` in the document, its
        ``length`` and ``ids``, and its assigned ``sequence_id`` and ``offset``.
    """
    texts = documents.select(
        col("doc_id").cast("long"), sanitise_utf8("text").alias("text")
    )
    pieces = staged(
        map_batches(
            texts,
            partial(_split_into_pieces, WorkerCachedObject(encoder), capacity),
            "doc_id long, piece int, start long, length long, tokens binary",
        )
    )
    length_counts = dict(pieces.groupBy("length").count().collect())
    placement_udf = arrow_udf(
        _PackingPlan(length_counts, capacity).place, "sequence_id long, offset long"
    )
    id_type = encoder.id_type

    def unpack_token_ids(tokens: pa.Array) -> pa.Array:
        ids = np.frombuffer(b"".join(tokens.to_pylist()), id_type).astype(np.int32)
        ends = np.cumsum(pc.binary_length(tokens).to_numpy()) // id_type.itemsize
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)

    packed = _with_piece_numbers(pieces, length_counts).withColumns(
        {
            "ids": arrow_udf(unpack_token_ids, "array<int>")("tokens"),
            "place": placement_udf("length", "number"),
        }
    )
    return packed.select("doc_id", "piece", "start", "length", "ids", "place.*")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and piece start ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id", "flatten(parts.ids) AS ids", "parts.offset AS offsets"
        )
    )


def pack_minimum_slack_bins(
    length_counts: Mapping[int, int], capacity: int, allowed_slack: int = 0
) -> Iterator[tuple[Counter, int]]:
    """Pack items into bins, yielding each pattern of lengths and the number of bins that use it.

    Removing items never makes a fuller bin possible, so a pattern stays the best until its items
    run out and only needs to be computed once.
    """
    available = Counter(dict(sorted(length_counts.items(), reverse=True)))
    while available:
        longest = next(iter(available))
        available[longest] -= 1
        pattern = Counter([longest]) + _solve_subset_sum(
            available, capacity - longest, allowed_slack
        )
        available[longest] += 1
        num_bins = min(available[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            available[length] -= num_bins * count
            if not available[length]:
                del available[length]
        yield pattern, num_bins


def _solve_subset_sum(
    available: Mapping[int, int], target: int, allowed_slack: int
) -> Counter:
    """Solve subset sum with a bitset, where bit ``n`` is set if some items seen so far sum to ``n``.

    Items are tried longest first, which saves the short ones for gaps that need them.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    steps = []
    for length, count in available.items():
        if reachable >> max(target - allowed_slack, 1):
            break
        if length <= target:
            for _ in range(min(count, target // length)):
                steps.append((length, reachable))
                reachable |= (reachable << length) & target_mask
    total = reachable.bit_length() - 1
    chosen = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


class _PackingPlan:
    """Slot assignments for all pieces, stored as one run of slots per length and bin pattern."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int) -> None:
        plans = (
            list(pack_minimum_slack_bins(length_counts, capacity, slack))
            for slack in SLACK_ALLOWANCES
        )
        runs, sequence_id = [], 0
        for pattern, num_bins in min(
            plans, key=lambda plan: sum(bins for _, bins in plan)
        ):
            offset = 0
            for length, count in pattern.items():
                runs.append((length, sequence_id, offset, count, count * num_bins))
                offset += length * count
            sequence_id += num_bins
        columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        self._length, self._sequence, self._offset, self._per_bin, slot_counts = columns
        self._first_place = np.cumsum(slot_counts) - slot_counts

    def place(self, lengths: pa.Array, piece_numbers: pa.Array) -> pa.Array:
        """Look up each piece's sequence id and offset by its length and number within that length."""
        lengths = lengths.to_numpy()
        slots = (
            self._first_place[np.searchsorted(self._length, lengths)]
            + piece_numbers.to_numpy()
        )
        run = np.searchsorted(self._first_place, slots, side="right") - 1
        bin_index, slot_in_bin = np.divmod(
            slots - self._first_place[run], self._per_bin[run]
        )
        return build_struct_array(
            sequence_id=self._sequence[run] + bin_index,
            offset=self._offset[run] + slot_in_bin * lengths,
        )


def _split_into_pieces(
    encoder: WorkerCachedObject, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, doc_lengths, token_ids in encoder.get().encode(batches):
        piece_counts = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_index = (
            np.arange(len(doc_index))
            - (np.cumsum(piece_counts) - piece_counts)[doc_index]
        )
        end = (
            doc_lengths[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * capacity
        )
        length = np.minimum(end, capacity)
        offsets = (np.append(0, np.cumsum(length)) * token_ids.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "tokens": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
            }
        )


def _with_piece_numbers(
    pieces: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based ``number`` to each piece among the pieces of the same length.

    Lengths are skewed, as half of all pieces may be full-length, so each length is split into salt
    buckets (``lane``) in proportion to its frequency. Each bucket is numbered independently, then
    offset by the total count of the preceding buckets.
    """
    total_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(pieces.sparkSession)
    total_pieces = sum(length_counts.values()) or 1
    shares = (
        length_counts.get(length, 0) / total_pieces
        for length in range(max(length_counts, default=0) + 1)
    )
    buckets_by_length = expr(
        f"array({', '.join(str(int(share * total_buckets) + 1) for share in shares)})"
    )
    salt_bucket = floor(
        _piece_salt() * buckets_by_length[col("length").cast("int")] / _SALT_RANGE
    )
    pieces = pieces.withColumn("lane", salt_bucket)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = pieces.groupBy("length", "lane").count()
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (running_total - col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        _piece_salt(), "doc_id", "piece", "tokens"
    )
    return (
        pieces.withColumn("number", row_number().over(bucket_window) - 1)
        .join(bucket_offsets.hint("shuffle_hash"), ["length", "lane"])
        .withColumn("number", col("number") + col("before"))
    )


def _piece_salt() -> Column:
    return pmod(xxhash64("doc_id", "piece"), lit(_SALT_RANGE))
