"""Dialect detection, schema inference and row repair for delimited files."""

from wharfline.plans.csv_files.autoload import csv_autoload_job, csv_dialect_detection
from wharfline.plans.csv_files.structure import (
    csv_inferred_scan,
    csv_ragged_row_repair,
    csv_schema_inference,
)

__all__ = [
    "csv_autoload_job",
    "csv_dialect_detection",
    "csv_inferred_scan",
    "csv_ragged_row_repair",
    "csv_schema_inference",
]
