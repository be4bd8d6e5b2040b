"""Flatten JSON documents (``file_path``, ``body``) with heterogeneous schemas into records.

Spark's JSON reader needs one schema for all documents, and its variant type does not preserve key
order, which is needed to resolve name collisions. Records are therefore flattened in Python on the
executors. For documents that share a schema, use Spark's reader and
`wharfline.operators.shaping.flatten_structs` instead.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from wharfline.operators.expanding import expand_rows
from wharfline.operators.partitioning import repartition_blocks, repartition_if_needed
from wharfline.sources.json_records import flatten_document, split_json_array
from wharfline.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``.json`` files from the ``json_files`` table, at any folder depth."""
    return read_table(spark, data_dir, "json_files").filter(
        col("file_path").endswith(".json")
    )


def extract_document_cells(documents: DataFrame) -> DataFrame:
    """Return one row per cell of each record, with the value in the column matching its ``kind``."""

    def iter_cells(first_record_no: int, body: str) -> Iterator[tuple]:
        for record_no, record in enumerate(flatten_document(body)[0], first_record_no):
            for column_name, (kind, text) in record.items():
                yield record_no, column_name, kind, text

    schema = "record_no bigint, column_name string, kind string, text string"
    kind, text = col("kind"), col("text")
    value_columns = {
        "text_value": when(kind.isin("string", "boolean"), text),
        "number_value": when(kind == "number", text.try_cast("double")),
        "list_json": when(kind == "list", text),
    }
    input_columns = ["first_record_no", "body"]
    cells = expand_rows(
        _split_documents(documents), iter_cells, input_columns, schema, ["file_path"]
    )
    return cells.withColumns(value_columns).drop("text")


def profile_fields(documents: DataFrame) -> DataFrame:
    """Count the records and documents for each flattened column name and value type."""

    def count_field_types(body: str) -> Iterator[tuple]:
        records = flatten_document(body)[0]
        counts = Counter(
            (name, cell[0]) for record in records for name, cell in record.items()
        )
        return ((name, kind, count) for (name, kind), count in counts.items())

    # Only documents split into blocks need grouping by file path to avoid double counting.
    blocks = _split_documents(documents).withColumn(
        "cut_from", when(col("is_cut"), col("file_path"))
    )
    schema = "column_name string, kind string, records bigint"
    record_count = F.sum("records").alias("records")
    return (
        expand_rows(blocks, count_field_types, ["body"], schema, ["cut_from"])
        .groupBy("column_name", "kind", "cut_from")
        .agg(
            record_count,
            when(isnull("cut_from"), F.count("*")).otherwise(1).alias("documents"),
        )
        .groupBy("column_name", "kind")
        .agg(record_count, F.sum("documents").alias("documents"))
    )


def _split_documents(documents: DataFrame) -> DataFrame:
    """Split large record arrays into blocks and repartition them. Other documents stay whole."""
    schema = "first_record_no bigint, body string, is_cut boolean"

    def split_body(body: str) -> Iterator[tuple]:
        return (
            (first_record_no, block, block is not body)
            for first_record_no, block in split_json_array(body)
        )

    blocks = expand_rows(
        repartition_if_needed(documents, "file_path"),
        split_body,
        ["body"],
        schema,
        ["file_path"],
    )
    return repartition_blocks(blocks, "file_path", "first_record_no")
