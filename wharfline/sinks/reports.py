"""CSV, JSON and Parquet writers. Each overwrites any existing output in the target folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wharfline.functions import quoted
from wharfline.storage import checkpointed

# Use RFC 4180 quoting and disable the Spark CSV writer's default whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame of any size as CSV with a header, one file per task."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def write_json(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as JSON Lines."""
    df.write.mode("overwrite").json(folder)


def write_single_csv(
    rows: DataFrame, folder: str, order_by: Sequence[str] = ()
) -> None:
    """Write a small DataFrame as one CSV file, sorted by `order_by` or else the first column."""
    write_csv(
        rows.coalesce(1).sortWithinPartitions(*(order_by or rows.columns[:1])), folder
    )


def write_report(
    report: DataFrame, folder: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write an aggregated report as one CSV file and return its rows.

    The report is checkpointed first, so it is computed once and in parallel. Only the final rows
    pass through the single write task, and reusing the result does not rescan the input.
    """
    checkpointed_df = checkpointed(report)
    write_single_csv(checkpointed_df, folder, order_by)
    return checkpointed_df


def write_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. All existing partitions are dropped."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(folder)
    written_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return written_df.select(*map(quoted, df.columns)) if partition_by else written_df
