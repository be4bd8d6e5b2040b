"""Flatten a directory tree of JSON documents to CSV and profile the resulting columns."""

from pyspark.sql import DataFrame, SparkSession

from wharfline.sinks.landing import landing_run
from wharfline.sinks.named_files import convert_to_csv
from wharfline.sinks.reports import write_csv
from wharfline.sources.json_documents import (
    extract_document_cells,
    profile_fields,
    read_documents,
)
from wharfline.storage import get_job_folder


def json_tree_to_csv_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten every JSON document into its own CSV file under ``csv``, and return the cells.

    Nested objects become dot-separated columns and arrays are not exploded. ``receipts`` records
    each document's output path or rejection reason. A rerun replaces all files (see `landing_run`).
    """
    folder = get_job_folder(spark, "json_tree_to_csv_job", data_dir, output_dir)
    documents = read_documents(spark, data_dir)
    with landing_run(spark, f"{folder}/csv") as landing:
        write_csv(convert_to_csv(documents, landing), f"{folder}/receipts")
    return extract_document_cells(documents)


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and documents that contain each flattened column, by value type.

    Run this before converting a directory tree to find sparse columns and inconsistent types.
    """
    return profile_fields(read_documents(spark, data_dir))
