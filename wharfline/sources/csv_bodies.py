"""Parse CSV files stored one per row (``url``, ``body``), splitting them into blocks on read."""

import io
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode, transform

from wharfline.functions.delimited import field_index, split_fields, split_header
from wharfline.operators.expanding import expand_rows
from wharfline.operators.partitioning import repartition_blocks, repartition_if_needed
from wharfline.sources.csv_lines import typed_field_exprs
from wharfline.sources.zip_members import RECORD_BLOCK_COLUMNS, record_blocks


def parse_body_records(files: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return one row per CSV record with ``url``, ``record_no`` and the columns in `types`.

    Columns are matched by header name and blank lines are skipped. Missing columns, empty fields
    and unparseable values become null.
    """
    records = _build_blocks(files, types).select(
        "*", posexplode("records").alias("place", "record")
    )
    return records.withColumn("fields", split_fields("record")).selectExpr(
        "url", "first_record_no + place AS record_no", *typed_field_exprs(types)
    )


def parse_body_record_blocks(files: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse like `parse_body_records`, into small ``records`` arrays, at least one per ``url``."""
    split_records = transform("records", lambda record: split_fields(record)).alias(
        "records"
    )
    cast_expr = f"transform(records, fields -> struct({', '.join(typed_field_exprs(types))})) AS records"
    return (
        _build_blocks(files, types)
        .select("url", "indexes", split_records)
        .selectExpr("url", cast_expr)
    )


def _build_blocks(files: DataFrame, types: Mapping[str, str]) -> DataFrame:
    blocks = expand_rows(
        repartition_if_needed(files, "url"),
        _split_body,
        ["body"],
        RECORD_BLOCK_COLUMNS,
        ["url"],
    )
    indexes = transform(lit(list(types)), lambda name: field_index("header", name))
    return (
        repartition_blocks(blocks, "url", "first_record_no")
        .withColumn("header", split_header("header"))
        .withColumn("indexes", indexes)
    )


def _split_body(body: bytes | None) -> Iterator[tuple]:
    text_stream = io.TextIOWrapper(
        io.BytesIO(body or b""), "utf-8", "replace", newline=""
    )
    return record_blocks(text_stream, keep_header_copies=True)
