"""Report the sizes, schemas and sample rows of the loaded tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wharfline.concurrency import run_concurrently
from wharfline.operators.profiling import count_nulls, count_rows_and_columns, preview
from wharfline.operators.shaping import union_all
from wharfline.sources.tables import LEDGER_TABLES, RECORD_TABLES, read_with_file_schema


def table_inventory(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = RECORD_TABLES
) -> DataFrame:
    """List the tables with their exact row and column counts."""
    return _describe_tables(spark, data_dir, tables, count_rows_and_columns)


def column_report(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = RECORD_TABLES
) -> DataFrame:
    """Report the position, name, data type and null count of every column in the tables.

    Empty strings and NaN are not counted as nulls.
    """
    has_nulls = (col("null_count") > 0).alias("has_nulls")
    return _describe_tables(spark, data_dir, tables, count_nulls).select(
        "table_name", "position", "column_name", "data_type", "null_count", has_nulls
    )


def table_samples(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = LEDGER_TABLES,
    rows: int = 5,
) -> DataFrame:
    """Return a small, deterministic preview of each table.

    Takes the first rows ordered by all columns, so the result does not depend on the file layout.
    """
    return _describe_tables(spark, data_dir, tables, partial(preview, rows=rows))


def _describe_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    describe: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def describe_table(table: str) -> DataFrame:
        profile = describe(read_with_file_schema(spark, data_dir, table))
        return profile.select(lit(table).alias("table_name"), "*")

    return union_all(
        run_concurrently(spark, *(partial(describe_table, table) for table in tables))
    )
