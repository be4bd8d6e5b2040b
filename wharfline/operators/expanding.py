"""Expand a DataFrame of files into rows with a Python generator, for formats Spark cannot read."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Flush buffered rows to Spark once they reach approximately this size.
BATCH_BYTES = 4 << 20


def expand_rows(
    df: DataFrame,
    generate_rows: Callable[..., Iterable[tuple]],
    input_columns: Sequence[str],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Call `generate_rows` with each row's `input_columns` and emit one row per yielded tuple.

    Results are streamed in Arrow batches, so a file that decompresses to gigabytes is never fully
    held in memory.

    Args:
        output_ddl: schema of the yielded tuples, as a DDL string.
        keep: input columns to prepend to each output row.
    """
    generated_schema = StructType.fromDDL(output_ddl)
    schema = StructType([df.schema[name] for name in keep] + generated_schema.fields)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_types = to_arrow_schema(
        generated_schema, prefers_large_types=use_large_types
    ).types
    names = schema.names

    def to_batch(
        source: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_columns = source.select(keep).take(source_indices).columns
        return pa.record_batch(
            passthrough_columns + list(map(pa.array, zip(*rows), arrow_types)),
            names=names,
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, buffered_bytes = [], [], 0
            for source_index, values in enumerate(
                zip(*(batch[name] for name in input_columns))
            ):
                for row in generate_rows(*(value.as_py() for value in values)):
                    source_indices.append(source_index)
                    rows.append(row)
                    buffered_bytes += _weight(row)
                    if buffered_bytes >= BATCH_BYTES:
                        yield to_batch(batch, source_indices, rows)
                        source_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield to_batch(batch, source_indices, rows)

    return df.select(*dict.fromkeys([*keep, *input_columns])).mapInArrow(
        expand_batches, schema
    )


def _weight(row: tuple) -> int:
    estimated_bytes = 64
    for value in row:
        if isinstance(value, str):
            estimated_bytes += len(value)
        elif isinstance(value, list):
            estimated_bytes += sum(map(len, value))
    return estimated_bytes
