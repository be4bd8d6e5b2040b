"""Parse CSV files stored one line per row: ``file_path``, 1-based ``line_no`` and ``line_text``.

Each line is one record and line 1 is the file's header. Headers are joined to the lines instead of
grouping lines by file, so even a single large file is parsed in parallel across all tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    size,
    startswith,
    transform,
    when,
)

from wharfline.functions import quoted
from wharfline.functions.delimited import field_index, split_fields, split_header
from wharfline.functions.parsing import parse_as_sql
from wharfline.functions.text import is_blank, strip
from wharfline.functions.verdicts import first_failed_rule
from wharfline.operators.joins import lookup_join
from wharfline.operators.partitioning import repartition_if_needed
from wharfline.operators.shaping import filter_without_pushdown
from wharfline.sources.tables import read_table

LINEAGE_COLUMNS = ("file_path", "line_no")
# Composite key that identifies a file when lines come from multiple source tables.
FILE_KEY = ["source", "file_path"]
# Number of consecutive lines kept in the same partition, where they are aggregated together.
LINES_PER_CHUNK = 1000


def read_lines(
    spark: SparkSession, data_dir: str, folder: str = "", suffix: str = ""
) -> DataFrame:
    """Read the ``csv_lines`` rows whose path starts with `folder` and ends with `suffix`."""
    path = col("file_path")
    lines = read_table(spark, data_dir, "csv_lines")
    return lines.filter(path.startswith(folder) & path.endswith(suffix))


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition lines in small chunks, if needed, so that a large file spans multiple tasks."""
    return repartition_if_needed(
        lines, "file_path", floor(col("line_no") / LINES_PER_CHUNK)
    )


def read_headers(lines: DataFrame) -> DataFrame:
    """Return each file's raw ``header_text`` and its parsed column names in ``header``."""
    return lines.filter(col("line_no") == 1).select(
        "file_path",
        col("line_text").alias("header_text"),
        split_header("line_text").alias("header"),
    )


def read_records(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Split the lines after the header into ``fields``, joining `headers` by file if provided."""
    records = lines.filter(col("line_no") > 1)
    if headers is not None:
        records = lookup_join(records, headers, ["file_path"], "inner")
    return records.withColumn("fields", split_fields("line_text"))


def read_valid_records(
    lines: DataFrame, headers: DataFrame, ragged: bool = False
) -> DataFrame:
    """Read records, dropping repeated headers and lines with the wrong field count.

    If `ragged` is true, any field count is accepted but blank lines are dropped.
    """
    fields, header = col("fields"), col("header")
    is_repeated_header = (fields == header) | (col("line_text") == col("header_text"))
    is_valid = ~is_blank("line_text") if ragged else size(fields) == size(header)
    return filter_without_pushdown(
        read_records(repartition_lines(lines), headers), is_valid & ~is_repeated_header
    )


def scan_by_position(
    lines: DataFrame, types: Mapping[str, str], strict_columns: Sequence[str] = ()
) -> DataFrame:
    """Read records by mapping fields to `types` by position, dropping malformed lines.

    A line is malformed if it has the wrong field count, or if a non-empty field in `strict_columns`
    fails to parse. Other unparseable fields become null. Unlike the CSV reader's
    ``DROPMALFORMED`` mode, this drops the same lines regardless of column pruning.
    """
    records = _parse_and_validate(lines, types, strict_columns)
    return filter_without_pushdown(records, isnull("fault")).select(
        *LINEAGE_COLUMNS, *types
    )


def find_malformed_lines(
    lines: DataFrame, types: Mapping[str, str], strict_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the lines that `scan_by_position` drops, with the rejection reason in ``fault``."""
    records = _parse_and_validate(lines, types, strict_columns)
    return filter_without_pushdown(records, isnotnull("fault")).select(
        *LINEAGE_COLUMNS, "fault", "line_text"
    )


def scan_by_name(
    lines: DataFrame,
    types: Mapping[str, str],
    column_names: Column,
    ragged: bool = False,
) -> DataFrame:
    """Parse `read_valid_records` output by header name, allowing reordered or missing columns.

    Args:
        column_names: an expression that maps ``header`` to the names used in `types`.
        ragged: whether to keep records with the wrong field count. Missing fields become null and
            extra fields are dropped.
    """
    indexes = transform(lit(list(types)), lambda name: field_index("names", name))
    mapped_headers = read_headers(lines).withColumn("names", column_names)
    headers = mapped_headers.withColumn("indexes", indexes).drop("names")
    return read_valid_records(lines, headers, ragged).selectExpr(
        *LINEAGE_COLUMNS, *typed_field_exprs(types)
    )


def typed_field_exprs(types: Mapping[str, str]) -> list[str]:
    """Build SQL expressions that parse the `types` columns from ``fields``, using ``indexes``."""
    return [
        f"{parse_as_sql(f'get(fields, indexes[{index}])', data_type)} AS {quoted(name)}"
        for index, (name, data_type) in enumerate(types.items())
    ]


def repair_ragged_rows(lines: DataFrame) -> DataFrame:
    """Pad short records with empty strings and truncate long ones to the header's field count.

    Blank lines and lines that start with the header are skipped.
    """
    headers = read_headers(lines).withColumn("header", transform("header", strip))
    is_record = ~is_blank("line_text") & ~startswith("line_text", "header_text")
    field_count = size("fields")
    expected_count = size("header")
    padded = concat("fields", array_repeat(lit(""), expected_count - field_count))
    repair = (
        when(field_count < expected_count, "padded")
        .when(field_count > expected_count, "cut")
        .otherwise("none")
    )
    return (
        read_records(repartition_lines(lines), headers)
        .filter(is_record)
        .select(
            *LINEAGE_COLUMNS,
            field_count.alias("fields_found"),
            repair.alias("repair"),
            col("header").alias("column_names"),
            F.slice(padded, 1, expected_count).alias("fields"),
        )
    )


def _parse_and_validate(
    lines: DataFrame, types: Mapping[str, str], strict_columns: Sequence[str]
) -> DataFrame:
    """Parse typed records and set ``fault`` to ``wrong_field_count``, ``bad_<column>`` or null."""
    raw_exprs = {name: f"get(fields, {index})" for index, name in enumerate(types)}
    cast_exprs = (
        f"{parse_as_sql(raw_exprs[name], types[name])} AS {quoted(name)}"
        for name in types
    )
    rules = {"wrong_field_count": size("fields") != len(types)}
    for name in strict_columns:
        rules[f"bad_{name}"] = expr(
            f"{quoted(name)} IS NULL AND {raw_exprs[name]} != ''"
        )
    records = read_records(repartition_lines(lines)).selectExpr("*", *cast_exprs)
    return records.withColumn("fault", first_failed_rule(rules))
