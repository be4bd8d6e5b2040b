"""Read CSV files that share a schema directly with Spark's CSV reader."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from wharfline.functions import quoted

# Expect a header row, with quotes inside a field escaped by doubling them.
READ_OPTIONS = {"header": True, "escape": '"'}

_MALFORMED_COLUMN = "_malformed_record"


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    malformed: Literal["drop", "fail"] = "fail",
    **options: str | bool,
) -> DataFrame:
    """Read CSV files, mapping fields by position to the columns of the DDL `schema`.

    A record is malformed if it has the wrong field count or a value of the wrong type. Because of
    column pruning, Spark's parse modes validate only the columns that a query uses. This function
    validates whole records, so every query sees the same rows.

    Args:
        options: additional CSV reader options, such as ``sep`` or ``multiLine``.
    """
    if malformed not in ("drop", "fail"):
        raise ValueError(f"malformed must be 'drop' or 'fail', not {malformed!r}")
    columns = StructType.fromDDL(schema).names
    reader = spark.read.options(
        **READ_OPTIONS | options, columnNameOfCorruptRecord=_MALFORMED_COLUMN
    )
    records = reader.schema(f"{schema}, {_MALFORMED_COLUMN} string").csv(path)
    valid_record_array = when(
        isnull(_MALFORMED_COLUMN), array(struct(*map(quoted, columns)))
    )
    if malformed == "fail":
        message = concat(lit("malformed record: "), _MALFORMED_COLUMN)
        valid_record_array = valid_record_array.otherwise(raise_error(message))
    return records.select(inline(valid_record_array))


def scan_csv_inferred(
    spark: SparkSession,
    path: str,
    overrides: Mapping[str, str] | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with schema inference, which takes an extra pass over the data.

    `overrides` maps column names to explicit types, e.g. to preserve leading zeros in a code.
    """
    reader = spark.read.options(**READ_OPTIONS | options)
    types = {
        field.name: field.dataType
        for field in reader.csv(path, inferSchema=True).schema
    }
    for name, data_type in (overrides or {}).items():
        if name not in types:
            raise KeyError(f"{path} has no column {name!r}")
        types[name] = DataType.fromDDL(data_type)
    return reader.schema(
        StructType([StructField(*column) for column in types.items()])
    ).csv(path)
