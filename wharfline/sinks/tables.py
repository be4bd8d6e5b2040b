"""Catalog table writers, including loads that enforce declared constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wharfline.functions import sql_string_literal
from wharfline.operators.constraints import Table, find_rejected_keys
from wharfline.operators.joins import prefilter
from wharfline.storage import qualified_path

# Maximum number of offending keys to include in an error message.
MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when any row violates a table constraint. No rows are written."""


def replace_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Drop and recreate an external Parquet table located in `folder`, and return it."""
    # The catalog would resolve a relative path against the warehouse directory.
    location = qualified_path(df.sparkSession, folder)
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(
        name
    )
    return df.sparkSession.table(name)


def set_table_location(
    spark: SparkSession, name: str, schema: str, folder: str
) -> None:
    """Atomically point a catalog table at the Parquet files in `folder`. No files are modified."""
    location = sql_string_literal(qualified_path(spark, folder))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet LOCATION {location}"
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")


def load_table(raw_df: DataFrame, table: Table, folder: str) -> DataFrame:
    """Overwrite the table with rows cast to its schema, only if all rows pass validation.

    Tables referenced by its foreign keys must already exist in the catalog.
    """
    _raise_if_rejected(_rejected(raw_df, table), table)
    return replace_table(_cast_to_schema(raw_df, table), table.name, folder)


def insert_rows(raw_df: DataFrame, table: Table) -> None:
    """Append rows to a table created by `load_table`, only if all are valid and have new keys."""
    typed_df = _cast_to_schema(raw_df, table)
    key = table.key.name
    existing_keys = prefilter(
        raw_df.sparkSession.table(table.name).select(key), typed_df, [key]
    )
    duplicate_keys = existing_keys.join(typed_df.select(key).distinct(), key).select(
        key, lit("repeated_key")
    )
    _raise_if_rejected(_rejected(raw_df, table).union(duplicate_keys), table)
    typed_df.write.insertInto(table.name)


def _cast_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    return raw_df.select(
        *(f.typed(raw_df).cast(f.data_type).alias(f.name) for f in table.fields)
    )


def _rejected(raw_df: DataFrame, table: Table) -> DataFrame:
    parent_tables = {
        field.parent: raw_df.sparkSession.table(field.parent)
        for field in table.foreign_keys
    }
    parent_keys = {name: df.select(df.columns[0]) for name, df in parent_tables.items()}
    return find_rejected_keys(raw_df, table, parent_keys)


def _raise_if_rejected(rejected_df: DataFrame, table: Table) -> None:
    if examples := rejected_df.orderBy("key").take(MAX_ERROR_EXAMPLES):
        violations = ", ".join(f"{reason} at {key!r}" for key, reason in examples)
        raise ConstraintError(f"nothing was written to {table.name}: {violations}")
