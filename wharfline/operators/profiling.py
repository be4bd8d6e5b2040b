"""Column profiling. Each profile scans the DataFrame once, regardless of its column count."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import NumericType, StructField, StructType

from wharfline.functions import quoted, sql_string_literal
from wharfline.functions.formats import (
    FORMATS,
    infer_format,
    format_bitmask,
    infer_decimal_separator,
)
from wharfline.operators.ranking import (
    asc_nulls_last,
    desc_with_tiebreakers,
    number_rows,
    top_n,
)


def aggregate_per_column(
    frame: DataFrame,
    build_aggregates: Callable[[StructField], Mapping[str, str]],
    schema: StructType | None = None,
) -> DataFrame:
    """Return one row per column with ``column_name`` and the SQL aggregates of `build_aggregates`.

    Columns come from `schema`, which defaults to the DataFrame's schema. An empty DataFrame still
    produces a row for every column.
    """

    def build_struct_sql(field: StructField) -> str:
        exprs = {
            "column_name": sql_string_literal(field.name),
            **build_aggregates(field),
        }
        return f"struct({', '.join(f'{sql} AS {name}' for name, sql in exprs.items())})"

    structs_sql = ", ".join(map(build_struct_sql, schema or frame.schema))
    return frame.agg(expr(f"array({structs_sql}) AS columns")).select(inline("columns"))


def count_rows_and_columns(frame: DataFrame) -> DataFrame:
    """Return a single row with the DataFrame's ``row_count`` and ``column_count``."""
    column_count = lit(len(frame.columns))
    return frame.agg(count("*").alias("row_count"), column_count.alias("column_count"))


def count_nulls(frame: DataFrame) -> DataFrame:
    """Return the position, data type and null count of every column.

    Only plain counts are used, so a session with Parquet aggregate pushdown reads only footers.
    """
    positions = {name: position for position, name in enumerate(frame.columns, start=1)}

    def build_aggregates(field: StructField) -> dict[str, str]:
        return {
            "position": str(positions[field.name]),
            "data_type": sql_string_literal(
                field.dataType.simpleString().removesuffix("_ntz")
            ),
            "null_count": f"count(*) - count({quoted(field.name)})",
        }

    return aggregate_per_column(frame, build_aggregates)


def describe_columns(frame: DataFrame) -> DataFrame:
    """Return count, min and max per column, plus mean and sample standard deviation if numeric."""

    def build_aggregates(field: StructField) -> dict[str, str]:
        name = quoted(field.name)
        numeric_stats = {
            "mean": f"double(avg({name}))",
            "stddev": f"stddev_samp({name})",
            "min_number": f"double(min({name}))",
            "max_number": f"double(max({name}))",
        }
        string_stats = {
            "min_text": f"string(min({name}))",
            "max_text": f"string(max({name}))",
        }
        if isinstance(field.dataType, NumericType):
            string_stats = dict.fromkeys(string_stats, "string(NULL)")
        else:
            numeric_stats = dict.fromkeys(numeric_stats, "double(NULL)")
        return {"count": f"count({name})", **numeric_stats, **string_stats}

    return aggregate_per_column(frame, build_aggregates)


def count_distinct_values(frame: DataFrame) -> DataFrame:
    """Return the exact count of distinct non-null values in every column."""

    def build_aggregates(field: StructField) -> dict[str, str]:
        return {
            "distinct_values": f"count_if(place = {frame.columns.index(field.name)})"
        }

    return aggregate_per_column(
        _unpivot_values(frame).distinct(), build_aggregates, frame.schema
    )


def value_frequencies(frame: DataFrame) -> DataFrame:
    """Return each column's distinct non-null values as strings, with count and frequency rank."""
    counts = _unpivot_values(frame).groupBy("place", "value").count()
    ranked = number_rows(
        counts, ["place"], desc_with_tiebreakers("count", "value"), "rank"
    )
    column_name = get(lit(frame.columns), "place").alias("column_name")
    return ranked.select(column_name, "value", "count", col("rank").cast("int"))


def with_inferred_types(
    frame: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Parse string `columns` from comma-separated files using `FORMATS` matching all their values.

    Also returns the ambiguities reported by `infer_format`, keyed by column name.
    """
    if not columns:
        return frame, {}
    value_masks = _unpivot_values(frame.selectExpr(*map(quoted, columns))).withColumn(
        "bits", format_bitmask("value")
    )
    column_masks = value_masks.groupBy("place").agg(
        bit_and("bits").alias("all"), bit_or("bits").alias("some")
    )
    decimal_separator = infer_decimal_separator(
        col("all"), col("some"), lit(",")
    ).alias("decimals")
    summary = column_masks.agg(
        decimal_separator, collect_list(struct("place", "all")).alias("columns")
    )
    inferred_df = summary.select("decimals", inline("columns")).select(
        "place", infer_format(col("all"), col("decimals"))
    )
    inferred = {columns[index]: result for index, result in inferred_df.collect()}
    formats = {fmt.name: fmt for fmt in FORMATS}
    parsed_cols = {
        name: expr(formats[result.format].parsed(quoted(name)))
        for name, result in inferred.items()
        if result.format
    }
    return frame.withColumns(parsed_cols), {
        name: result.doubt for name, result in inferred.items() if result.doubt
    }


def preview(frame: DataFrame, rows: int) -> DataFrame:
    """Return the first rows as JSON, ordered by all columns so the preview is deterministic."""
    columns = [quoted(name) for name in frame.columns]
    row_structs = frame.select(struct(*columns).alias("row"))
    first_rows = top_n(
        row_structs, asc_nulls_last(*(f"row.{name}" for name in columns)), rows
    )
    return first_rows.select(
        col("rank").alias("sample_no"),
        col(f"row.{columns[0]}").cast("string").alias("key_value"),
        to_json("row", {"ignoreNullFields": "false"}).alias("row_json"),
    )


def _unpivot_values(frame: DataFrame) -> DataFrame:
    """Unpivot non-null cells into a string ``value`` and a zero-based column index, ``place``."""
    string_casts = ", ".join(f"string({quoted(name)})" for name in frame.columns)
    cells = frame.selectExpr(f"posexplode(array({string_casts})) AS (place, value)")
    return cells.filter("value IS NOT NULL")
