"""Store a corpus as binary token files, with random access to documents and no plain offset table.

A corpus is a directory with ``shards/*.tokens`` and a Parquet ``manifest`` table. A shard contains:

1. the concatenated token ids of its documents, as little-endian 16 or 32-bit integers that can be
   memory-mapped;
2. each document's start offset and the final end offset, encoded with `EliasFano`;
3. the ascending ``doc_id`` values, relative to the first, encoded the same way;
4. the `FOOTER`.

The manifest lists each shard with its global token offset. It is written last and is the source of
truth for which files belong to the corpus, so orphan files from failed tasks are never read.
"""

import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from wharfline.llm.batches import (
    WorkerCachedObject,
    map_batches,
    slice_by_size,
    sanitise_utf8,
)
from wharfline.llm.elias_fano import EliasFano
from wharfline.llm.tokenizing import DocumentEncoder, EncodedBatch
from wharfline.operators.partitioning import get_shuffle_partitions
from wharfline.storage import arrow_uri, list_names, staged

MAGIC = b"WHARFTK1"
# Byte sizes of the three sections, the first doc_id, bytes per token id, and MAGIC.
FOOTER = "<QQQqB8s"

# Read batch sizes: documents per index lookup, and the approximate number of tokens per read.
FOOTER_FORMAT = 1 << 14
TOKENS_PER_READ = 1 << 20


def write_token_files(
    documents: DataFrame,
    corpus_dir: str,
    encoder: DocumentEncoder,
    shard_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize each row's ``text`` and write the token ids in ascending ``doc_id`` order.

    Null or empty text encodes to just the EOS token. Texts are never truncated or split across
    shards, and duplicate rows are kept. Ties on ``doc_id`` are broken by text hash, and null ids
    sort first. Other columns are ignored. Empty input produces an empty manifest.

    Args:
        corpus_dir: the output directory. It must not already contain a corpus.
        shard_tokens: the approximate maximum number of tokens per shard.

    Returns:
        The manifest: ``file``, ``start``, ``n_documents``, ``n_tokens`` and ``last_doc_id``.
    """
    spark = documents.sparkSession
    if "manifest" in list_names(spark, corpus_dir):
        raise FileExistsError(f"{corpus_dir} holds a corpus already")
    sort_keys = ["doc_id", xxhash64("text")]
    sanitised = documents.select(
        col("doc_id").cast("long"), sanitise_utf8("text").alias("text")
    )
    uri = arrow_uri(spark, f"{corpus_dir}/shards")
    write_partition = partial(
        _write_shards, uri, WorkerCachedObject(encoder), shard_tokens
    )
    sorted_docs = sanitised.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shard_schema = (
        "part int, file string, n_documents long, n_tokens long, last_doc_id long"
    )
    shards = staged(map_batches(sorted_docs, write_partition, shard_schema))
    # The only single-task step is a cumulative sum over one row per partition.
    partitions = shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    partitions = partitions.select(
        "part", _token_offset(Window.orderBy("part")).alias("part_start")
    )
    shard_offset = col("part_start") + _token_offset(
        Window.partitionBy("part").orderBy("file")
    )
    shards.join(partitions, "part").select(
        "file", shard_offset.alias("start"), "n_documents", "n_tokens", "last_doc_id"
    ).write.parquet(f"{corpus_dir}/manifest")
    return spark.read.parquet(f"{corpus_dir}/manifest")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start`` and token ``ids``."""
    manifest = spark.read.parquet(f"{corpus_dir}/manifest").select("file", "start")
    read_partition = partial(_read_shards, arrow_uri(spark, f"{corpus_dir}/shards"))
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, "doc_id long, start long, ids array<int>"
    )


class TokenShard:
    """Random-access reader for an open shard. Only the compressed index is held in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_size = struct.calcsize(FOOTER)
        footer = file.read_at(footer_size, max(file.size() - footer_size, 0))
        if not footer.endswith(MAGIC):
            raise ValueError("this is not a whole token shard")
        tokens_size, offsets_size, doc_ids_size, self._first_doc_id, width, _ = (
            struct.unpack(FOOTER, footer)
        )
        self._file = file
        self._id_type = np.dtype(f"<u{width}")
        self._bounds = EliasFano.from_bytes(file.read_at(offsets_size, tokens_size))
        self._names = EliasFano.from_bytes(
            file.read_at(doc_ids_size, tokens_size + offsets_size)
        )
        self._unnamed = len(self) - self._names.count

    def __len__(self) -> int:
        return self._bounds.count - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of documents ``[start, stop)``, plus the final end offset."""
        return self._bounds.take(np.arange(start, stop + 1)).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ``doc_id`` of each document in the index range ``[start, stop)``."""
        relative_ids = self._names.take(
            np.arange(max(start, self._unnamed), stop) - self._unnamed
        )
        values = pa.array(relative_ids.view(np.int64) + self._first_doc_id)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(relative_ids), pa.int64()), values]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids between two offsets."""
        width = self._id_type.itemsize
        data = self._file.read_at((end - start) * width, start * width)
        return np.frombuffer(data, self._id_type)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with this `doc_id`."""
        indices = range(len(self))
        index = bisect_left(
            indices,
            doc_id,
            lo=self._unnamed,
            key=lambda i: self.doc_ids(i, i + 1)[0].as_py(),
        )
        if index == len(self) or self.doc_ids(index, index + 1)[0].as_py() != doc_id:
            raise KeyError(doc_id)
        return self.ids(*self.offsets(index, index + 1))


def _token_offset(window: WindowSpec) -> Column:
    return F.sum("n_tokens").over(window) - col("n_tokens")


def _write_shards(
    uri: str,
    encoder: WorkerCachedObject,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)
    filesystem.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    sharded_batches = _assign_shards(encoder.get().encode(batches), shard_tokens)
    for shard_id, group in groupby(sharded_batches, itemgetter(0)):
        filename = f"{partition_id:07}-{shard_id:07}-{attempt_id}.tokens"
        with filesystem.open_output_stream(f"{root}/{filename}") as file:
            doc_ids, n_tokens = _write_shard(
                file, map(itemgetter(1), group), encoder.get().id_type
            )
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "file": [filename],
                "n_documents": [len(doc_ids)],
                "n_tokens": [n_tokens],
                "last_doc_id": doc_ids[-1:],
            }
        )


def _assign_shards(
    batches: Iterable[EncodedBatch], shard_tokens: int
) -> Iterator[tuple[int, EncodedBatch]]:
    """Split batches by shard id, which is a document's start offset divided by `shard_tokens`."""
    batch_offset = 0
    for doc_ids, lengths, ids in batches:
        offsets = np.append(0, np.cumsum(lengths))
        shard_ids, starts = np.unique(
            (batch_offset + offsets[:-1]) // shard_tokens, return_index=True
        )
        for shard_id, (start, stop) in zip(
            shard_ids, pairwise([*starts, len(lengths)])
        ):
            token_ids = ids[offsets[start] : offsets[stop]]
            yield shard_id, EncodedBatch(
                doc_ids[start:stop], lengths[start:stop], token_ids
            )
        batch_offset += len(ids)


def _write_shard(
    file: pa.NativeFile, batches: Iterable[EncodedBatch], id_type: np.dtype
) -> tuple[pa.Array, int]:
    doc_ids, lengths = [], [[0]]
    for batch in batches:
        file.write(batch.ids.tobytes())
        doc_ids.append(pa.concat_arrays([batch.doc_ids]))
        lengths.append(batch.lengths)
    doc_ids = pa.concat_arrays(doc_ids)
    offsets = np.cumsum(np.concatenate(lengths))
    non_null_ids = doc_ids.drop_null().to_numpy()
    first_doc_id = non_null_ids[0] if len(non_null_ids) else 0
    offset_bytes = EliasFano.encode(offsets).to_bytes()
    doc_id_bytes = EliasFano.encode(
        (non_null_ids - first_doc_id).view(np.uint64)
    ).to_bytes()
    width = id_type.itemsize
    n_tokens = int(offsets[-1])
    file.write(offset_bytes + doc_id_bytes)
    file.write(
        struct.pack(
            FOOTER,
            n_tokens * width,
            len(offset_bytes),
            len(doc_id_bytes),
            first_doc_id,
            width,
            MAGIC,
        )
    )
    return doc_ids, n_tokens


def _read_shards(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
            yield from _read_shard(TokenShard(file), entry["start"])


def _read_shard(shard: TokenShard, shard_offset: int) -> Iterator[pa.RecordBatch]:
    for start, stop in pairwise([*range(0, len(shard), FOOTER_FORMAT), len(shard)]):
        doc_ids = shard.doc_ids(start, stop)
        offsets = shard.offsets(start, stop)
        for rows in slice_by_size(np.diff(offsets), TOKENS_PER_READ):
            bounds = offsets[rows.start : rows.stop + 1]
            ids = shard.ids(bounds[0], bounds[-1]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": shard_offset + bounds[:-1],
                    "ids": pa.ListArray.from_arrays(
                        (bounds - bounds[0]).astype(np.int32), ids
                    ),
                }
            )
