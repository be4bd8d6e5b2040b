"""Apply Python functions to Arrow batches of text in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from wharfline.functions import ColumnOrName, as_column

# Approximate bytes of text that a task processes at once. A single larger text is never split.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Held = TypeVar("Held")


class WorkerCachedObject(Generic[Held]):
    """A small object deserialised once per Python worker, so its caches persist across tasks."""

    def __init__(self, value: Held) -> None:
        # A plain broadcast pickles the class by reference, and executors may not have that class.
        spark_context = SparkSession.active().sparkContext
        self._shared = spark_context.broadcast({"packed": cloudpickle.dumps(value)})

    def get(self) -> Held:
        """Return this worker's copy, deserialising it on first access."""
        cache = self._shared.value
        if "unpacked" not in cache:
            cache["unpacked"] = cloudpickle.loads(cache["packed"])
        return cache["unpacked"]


class TokenisedTexts(NamedTuple):
    """The words of a batch of texts, in order, encoded as indices into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    # Index of the source text for each word.
    owners: np.ndarray


def sanitise_utf8(column: ColumnOrName) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD so that Python can decode the column."""
    return make_valid_utf8(as_column(column).cast("string"))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices whose `sizes` sum to approximately `target_size`."""
    start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(
        np.diff(start_offsets // target_size, prepend=-1)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*boundaries, len(sizes)]))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about `SLICE_BYTES` of text, releasing unused memory after each."""
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
    ):
        yield row_slice
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory. Reused Spark workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: ColumnOrName,
    *extra_columns: ColumnOrName
) -> Column:
    """Apply `func` as an Arrow UDF to aligned slices of `text` and `extra_columns`.

    Each task has its own copy of `func`, so it can keep state between slices.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_text_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_batches, return_type)(sanitise_utf8(text), *extra_columns)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` over batches of about `SLICE_BYTES`."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Tokenise texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    encoded = words.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return TokenisedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        text_indices.to_numpy(),
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``numpy.unique`` for integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def build_struct_array(**fields: object) -> pa.StructArray:
    """Build the result of a struct-returning UDF from one array per field."""
    return pa.record_batch(fields).to_struct_array()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES`, unless the session already configures a limit.

    Each batch is held twice off-heap in the executor and once more in the Python worker. Spark
    reads the setting at execution time, so it must remain set.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
