"""Schema inference and ragged row repair for comma-separated files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    bit_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    expr,
    format_string,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    replace,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from wharfline.functions.parsing import parse_as_sql
from wharfline.functions.paths import file_stem
from wharfline.functions.text import ascii_lower, strip
from wharfline.functions.type_inference import (
    INFERABLE_TYPES,
    first_matching_label,
    type_bitmask,
)
from wharfline.plans.rides.records import RIDE_TYPES
from wharfline.sinks.reports import write_json
from wharfline.sinks.typed_records import COLUMN_TYPES, store_typed_records
from wharfline.sources.csv_lines import (
    read_valid_records,
    read_headers,
    read_lines,
    repair_ragged_rows,
)
from wharfline.storage import checkpointed, get_job_folder

# Station IDs look numeric in some files but are alphanumeric in others.
TYPE_OVERRIDES = {"end_station_id": "string"}
# Enforce the same types across all ride files, even if some contain malformed values.
RIDE_OVERRIDES = {
    name: data_type.removesuffix("_ntz") for name, data_type in RIDE_TYPES.items()
}


def infer_columns(lines: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Return the first type matching all values per file and column, before and after overrides."""
    headers = read_headers(lines)
    cells = read_valid_records(lines, headers).select(
        "file_path", posexplode_outer("fields")
    )
    column_stats = (
        cells.filter(col("col") != "")
        .withColumn("fits", type_bitmask("col"))
        .groupBy("file_path", "pos")
        .agg(count("*").alias("filled"), bit_and("fits").alias("fits"))
    )
    columns = headers.select("file_path", posexplode(transform("header", strip)))
    sql_types = [data_type.removesuffix("_ntz") for data_type in INFERABLE_TYPES]
    inferred_type = first_matching_label("fits", sql_types, "string")
    override_exprs = (
        when(col("col") == name, data_type) for name, data_type in overrides.items()
    )
    # Force a sort-merge join: Spark estimates both sides from the compressed input size, but they
    # can be far larger.
    return columns.join(
        column_stats.hint("merge"), ["file_path", "pos"], "left"
    ).select(
        "file_path",
        (col("pos") + 1).alias("position"),
        file_stem("file_path").alias("table_name"),
        col("col").alias("column_name"),
        zeroifnull("filled").alias("filled"),
        inferred_type.alias("inferred_type"),
        coalesce(*override_exprs, inferred_type).alias("final_type"),
    )


def build_table_ddl(columns: DataFrame) -> DataFrame:
    """Build one ``CREATE TABLE`` ``statement`` per file from the output of `infer_columns`.

    Empty or duplicate column names are suffixed with the column's position.
    """

    def build_column_ddl(column: Column) -> Column:
        name = column["column_name"]
        position = column["position"]
        is_valid_name = (name != "") & (
            array_position("names", ascii_lower(name)) == position
        )
        resolved_name = when(is_valid_name, name).otherwise(
            format_string("%s_%d", name, position)
        )
        return concat_ws(" ", _quote_identifier(resolved_name), column["final_type"])

    # Each group holds only the columns of one header line.
    sorted_columns = sort_array(
        collect_list(struct("position", "column_name", "final_type"))
    )
    schemas = columns.groupBy("file_path", "table_name").agg(
        sorted_columns.alias("columns")
    )
    with_names = schemas.withColumn(
        "names", transform("columns.column_name", ascii_lower)
    )
    columns_ddl = array_join(transform("columns", build_column_ddl), ", ")
    statement = format_string(
        "CREATE TABLE %s (%s)", _quote_identifier(col("table_name")), columns_ddl
    )
    return with_names.select("file_path", "table_name", statement.alias("statement"))


def csv_schema_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overrides: Mapping[str, str] = TYPE_OVERRIDES,
) -> DataFrame:
    """Infer the column types of every CSV file and write a table definition for each as JSON.

    Inference scans every value, so an inferred type never fails on a later line. `overrides` sets
    column types by name. Records with the wrong field count and repeated headers are ignored.
    """
    folder = get_job_folder(spark, "csv_schema_inference", data_dir, output_dir)
    columns = checkpointed(
        infer_columns(read_lines(spark, data_dir, suffix=".csv"), overrides)
    )
    write_json(build_table_ddl(columns), folder)
    return columns


def csv_inferred_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overrides: Mapping[str, str] = RIDE_OVERRIDES,
) -> DataFrame:
    """Read every CSV file with the types from `infer_columns`, and return one row per cell.

    Each value is in the column named after its type. A value that fails to parse as its override
    type is null there and reported in ``bad_text``. The records are also stored in the catalog
    tables ``inferred_*``, from which `read_stored_cells` reads any file with named, typed columns.
    """
    supported_types = {
        name: data_type for name, data_type in COLUMN_TYPES.items() if name != "boolean"
    }
    if unsupported := set(overrides.values()) - supported_types.keys():
        raise ValueError(f"a column cannot be read as {', '.join(sorted(unsupported))}")
    lines = read_lines(spark, data_dir, suffix=".csv").withColumn(
        "source", lit("csv_lines")
    )
    columns = checkpointed(infer_columns(lines, overrides)).selectExpr(
        "'csv_lines' AS source",
        "file_path",
        "position",
        "column_name",
        "final_type AS column_type",
    )
    sorted_columns = sort_array(
        collect_list(struct("position", "column_name", "column_type"))
    )
    schemas = columns.groupBy("file_path").agg(sorted_columns.alias("columns"))
    records = read_valid_records(
        lines, read_headers(lines).join(schemas.hint("merge"), "file_path")
    )

    def build_type_check(value_sql: str, type_sql: str) -> str:
        cases = (
            f"WHEN '{name}' THEN {parse_as_sql(value_sql, supported_types[name])} IS NOT NULL"
            for name in supported_types
        )
        return f"CASE {type_sql} {' '.join(cases)} END"

    null_if_invalid = (
        f"(text, own) -> if({build_type_check('text', 'own.column_type')}, text, NULL)"
    )
    cleaned_records = records.withColumn(
        "values", expr(f"zip_with(fields, columns, {null_if_invalid})")
    )
    folder = get_job_folder(spark, "csv_inferred_scan", data_dir, output_dir)
    store_typed_records(cleaned_records, columns, "inferred", folder)

    cells = records.select("file_path", "line_no", "fields", inline("columns"))
    return cells.withColumn("text", element_at("fields", col("position"))).selectExpr(
        *cells.drop("fields").columns,
        *(
            f"if(column_type = '{name}', {parse_as_sql('text', data_type)}, NULL) AS {name}_value"
            for name, data_type in supported_types.items()
        ),
        f"if(text = '' OR {build_type_check('text', 'column_type')}, NULL, text) AS bad_text",
    )


def csv_ragged_row_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate every CSV record to match the field count of its file's header.

    Intended for feeds where keeping a malformed record is better than dropping it. ``repair`` and
    ``fields_found`` show the repair applied and the original field count.
    """
    return repair_ragged_rows(read_lines(spark, data_dir, suffix=".csv"))


def _quote_identifier(name: Column) -> Column:
    return format_string("`%s`", replace(name, lit("`"), lit("``")))
