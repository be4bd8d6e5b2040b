"""Select the source rows to upsert into a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct


def filter_newer_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    key_columns: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return source rows that have a new key or a later version than the matching target row.

    Versions are compared column by column, nulls first. Ties keep the target row, so replaying a
    batch is idempotent. The ``replaced`` column holds the target row's version, if any.

    Both DataFrames must have at most one row per key, so the join cannot be skewed. Only the key
    and version columns of the target are read.
    """
    versions_df = target_df.select(
        *key_columns, struct(*version_columns).alias("replaced")
    )
    is_newer = isnull("replaced") | (struct(*version_columns) > col("replaced"))
    return source_df.join(versions_df, list(key_columns), "left").filter(is_newer)
