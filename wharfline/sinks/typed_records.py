"""Store records from any number of files with different schemas in one typed table.

Writing one table per file would need one Spark job per file. Instead, columns map to typed slots:
a file's first integer column is stored in ``bigint_1``, its second in ``bigint_2``, and so on for
every type. A metadata table records this mapping for each file. Files with more than
`SLOTS_PER_TYPE` columns of one type use several rows per record, numbered by ``part``, which bounds
the table's width.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from wharfline.functions.text import ascii_lower
from wharfline.operators.joins import lookup_join
from wharfline.sinks.tables import replace_table
from wharfline.sources.csv_lines import FILE_KEY

SLOTS_PER_TYPE = 64

# Maps column type names to Spark SQL types.
COLUMN_TYPES = {
    "boolean": "boolean",
    "bigint": "bigint",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "string": "string",
}


def store_typed_records(
    records: DataFrame, columns: DataFrame, table_prefix: str, folder: str
) -> None:
    """Overwrite the catalog tables ``<table_prefix>_records`` and ``<table_prefix>_columns``.

    Args:
        records: rows with `FILE_KEY`, ``line_no`` and ``values``, an array of castable strings.
        columns: column metadata with `FILE_KEY`, a 1-based ``position``, ``column_name``,
            ``column_type`` and any other fields to store. Each column is also assigned a
            ``plain_name`` that is unique within its file.
    """
    columns = replace_table(
        _assign_column_slots(columns, table_prefix),
        f"{table_prefix}_columns",
        f"{folder}/columns",
    )
    slot_counts = dict(columns.groupBy("column_type").max("slot").collect())
    positions = [
        sort_array(collect_list(when(col("column_type") == type_name, col("position"))))
        for type_name in COLUMN_TYPES
    ]
    parts = columns.groupBy(*FILE_KEY, "part").agg(array(*positions).alias("positions"))
    cast_exprs = (
        f"try_cast(nullif(get(values, get(positions[{type_index}], {slot}) - 1), '') AS {data_type})"
        f" AS {type_name}_{slot + 1}"
        for type_index, (type_name, data_type) in enumerate(COLUMN_TYPES.items())
        for slot in range(slot_counts.get(type_name, 1))
    )
    typed_df = lookup_join(records, parts, FILE_KEY, "inner").selectExpr(
        *FILE_KEY, "line_no", "part", *cast_exprs
    )
    replace_table(typed_df, f"{table_prefix}_records", f"{folder}/records")


def stored_cells(spark: SparkSession, table_prefix: str) -> DataFrame:
    """Unpivot to one row per stored record and column, with the value in ``<column_type>_value``."""
    records = spark.table(f"{table_prefix}_records")
    cell = struct("position", "column_type", "slot")
    parts = spark.table(f"{table_prefix}_columns").groupBy(*FILE_KEY, "part")
    cells = lookup_join(
        records, parts.agg(collect_list(cell).alias("cells")), [*FILE_KEY, "part"]
    )

    def build_value_expr(type_name: str) -> str:
        slot_columns = enumerate(
            (name for name in records.columns if name.startswith(f"{type_name}_")),
            start=1,
        )
        when_clauses = " ".join(
            f"WHEN {slot} THEN {column}" for slot, column in slot_columns
        )
        return f"if(column_type = '{type_name}', CASE slot {when_clauses} END, NULL) AS {type_name}_value"

    return cells.select("*", inline("cells")).selectExpr(
        *FILE_KEY,
        "line_no",
        "position",
        "column_type",
        *map(build_value_expr, COLUMN_TYPES),
    )


def read_stored_cells(
    spark: SparkSession, table_prefix: str, file_path: str, source: str = "csv_lines"
) -> DataFrame:
    """Read one file's stored records, with each typed column aliased to its ``plain_name``."""
    file_filter = (col("source") == source) & (col("file_path") == file_path)
    columns = (
        spark.table(f"{table_prefix}_columns")
        .filter(file_filter)
        .orderBy("position")
        .collect()
    )
    if not columns:
        raise KeyError(f"{file_path} is not in {table_prefix}_records")
    records = spark.table(f"{table_prefix}_records").filter(file_filter)
    value_exprs = [
        when(col("part") == column.part, col(column.stored_column))
        for column in columns
    ]
    if any(column.part for column in columns):
        records = (
            records.groupBy("line_no").agg(*map(F.max, value_exprs)).drop("line_no")
        )
    else:
        records = records.select(*(column.stored_column for column in columns))
    return records.toDF(*(column.plain_name for column in columns))


def _assign_column_slots(columns: DataFrame, table_prefix: str) -> DataFrame:
    """Assign each column a storage slot and a unique, normalised ``plain_name``.

    Each window partition holds at most the columns of a single line.
    """
    position = col("position")
    slug = btrim(
        regexp_replace(ascii_lower("column_name"), "[^a-z0-9]+", "_"), lit("_")
    )
    base_name = when(slug.rlike("^[a-z]"), slug).otherwise(
        concat(
            lit("column_"), when(slug != "", slug).otherwise(position.cast("string"))
        )
    )
    # Base names never contain a double underscore, so suffixed duplicates cannot collide with them.
    is_first = (
        row_number().over(Window.partitionBy(*FILE_KEY, base_name).orderBy(position))
        == 1
    )
    unique_name = when(is_first, base_name).otherwise(
        concat_ws("__", base_name, position)
    )
    index_in_type = (
        row_number().over(
            Window.partitionBy(*FILE_KEY, "column_type").orderBy(position)
        )
        - 1
    )
    columns_with_slots = columns.repartition(*FILE_KEY).withColumns(
        {
            "plain_name": unique_name,
            "table_name": lit(f"{table_prefix}_records"),
            "part": (index_in_type / SLOTS_PER_TYPE).cast("int"),
            "slot": index_in_type % SLOTS_PER_TYPE + 1,
        }
    )
    return columns_with_slots.withColumn(
        "stored_column", concat_ws("_", "column_type", "slot")
    )
