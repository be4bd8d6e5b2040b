"""Load delimited files of unknown dialect and schema into typed catalog tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wharfline.concurrency import run_concurrently
from wharfline.operators.shaping import union_labelled
from wharfline.sinks.tables import replace_table
from wharfline.sinks.typed_records import store_typed_records, stored_cells
from wharfline.sources import dialects
from wharfline.sources.tables import read_table
from wharfline.storage import checkpointed, get_job_folder, staged


def csv_autoload_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = ("csv_lines", "delimited_lines"),
    skip_preamble: bool = False,
) -> DataFrame:
    """Load every file in `sources` with an inferred schema, and return the stored values.

    Overwrites three catalog tables. ``autoload_records`` holds the typed records of all files.
    ``autoload_columns`` records each file's dialect, column mapping and unresolved ambiguities.
    ``autoload_rejected`` holds the lines whose field count differs from their file's first line.

    Args:
        skip_preamble: expect the most common field count instead, which rejects a title line
            above the header.
    """
    folder = get_job_folder(spark, "csv_autoload_job", data_dir, output_dir)
    _load(spark, data_dir, sources, skip_preamble, "autoload", folder)
    return stored_cells(spark, "autoload")


def csv_dialect_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = ("csv_lines",),
    skip_preamble: bool = False,
) -> DataFrame:
    """Load files into ``detected_*`` tables like `csv_autoload_job`, and return column metadata.

    Check ``header_in_doubt`` and ``doubt`` in the result before trusting a new supplier's files.
    """
    folder = get_job_folder(spark, "csv_dialect_detection", data_dir, output_dir)
    _load(spark, data_dir, sources, skip_preamble, "detected", folder)
    return spark.table("detected_columns")


def _load(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str],
    skip_preamble: bool,
    table_prefix: str,
    folder: str,
) -> None:
    tables = {
        table: dialects.drop_blank_lines(read_table(spark, data_dir, table))
        for table in sources
    }
    lines = union_labelled("source", tables)
    file_dialects = checkpointed(dialects.detect_dialects(lines, skip_preamble))
    parsed_lines = staged(dialects.split_lines(lines, file_dialects))
    columns = checkpointed(dialects.detect_columns(parsed_lines, file_dialects))
    records = dialects.normalize_records(parsed_lines, columns)
    rejected = dialects.get_rejected_lines(parsed_lines)
    run_concurrently(
        spark,
        lambda: store_typed_records(records, columns, table_prefix, folder),
        lambda: replace_table(
            rejected, f"{table_prefix}_rejected", f"{folder}/rejected"
        ),
    )
