"""Validate type, length, primary key and foreign key constraints using aggregations.

Keys are counted before joining, and only invalid keys are joined back to the rows. This avoids
skew: a hot key shared by a third of the rows costs no more than any other.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from wharfline.functions import quoted
from wharfline.functions.parsing import parse_as_sql
from wharfline.functions.verdicts import first_failed_rule
from wharfline.operators.joins import lookup_join
from wharfline.operators.partitioning import broadcast_limit, materialize_with_size
from wharfline.operators.profiling import aggregate_per_column
from wharfline.operators.shaping import union_all


@dataclass(frozen=True)
class Field:
    """A column definition. Empty strings count as null; only the primary key is non-nullable."""

    name: str
    data_type: str = "string"
    max_length: int | None = None
    parent: str | None = None

    def typed(self, raw_df: DataFrame) -> Column:
        """Cast this column of `raw_df` to its declared type, returning null if the cast fails."""
        name = quoted(self.name)
        return expr(
            parse_as_sql(name, self.data_type) if self._is_text(raw_df) else name
        )

    def can_be_violated(self, raw_df: DataFrame) -> bool:
        """Return whether this column of `raw_df` could violate its type or length constraint."""
        return self._is_text(raw_df) and (
            self.data_type != "string" or self.max_length is not None
        )

    @property
    def violation(self) -> str:
        """SQL predicate for strings that are too long or cannot be parsed as the declared type."""
        name = quoted(self.name)
        if self.max_length is not None:
            return f"length({name}) > {self.max_length}"
        return f"{name} != '' AND {parse_as_sql(name, self.data_type)} IS NULL"

    def _is_text(self, raw_df: DataFrame) -> bool:
        return isinstance(raw_df.schema[self.name].dataType, StringType)


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> Field:
        """The primary key."""
        return self.fields[0]

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference a ``parent`` table."""
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Cast all declared columns to their types, leaving other columns unchanged."""
        return raw_df.withColumns(
            {field.name: field.typed(raw_df) for field in self.fields}
        )

    def violations(self, raw_df: DataFrame) -> dict[str, Column]:
        """Return a violation predicate for each column that needs validation."""
        checked_fields = (
            field for field in self.fields if field.can_be_violated(raw_df)
        )
        return {field.name: expr(field.violation) for field in checked_fields}


def find_key_violations(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return each duplicate or null primary ``key`` with its ``row_count``."""
    counts_df = raw_df.groupBy(table.key.typed(raw_df).alias("key")).agg(
        count("*").alias("row_count")
    )
    return counts_df.filter(isnull("key") | (col("row_count") > 1))


def check_conformance(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return ``missing``, ``checked`` and ``violations`` counts for each validated column."""
    fields = {
        field.name: field for field in table.fields if field.can_be_violated(raw_df)
    }

    def build_metrics(column: StructField) -> dict[str, str]:
        checked_count = f"count_if({quoted(column.name)} != '')"
        return {
            "missing": f"count(*) - {checked_count}",
            "checked": checked_count,
            "violations": f"count_if({fields[column.name].violation})",
        }

    return aggregate_per_column(
        raw_df, build_metrics, StructType([raw_df.schema[name] for name in fields])
    )


def find_orphans(
    rows: DataFrame, foreign_key: str, parent_keys: DataFrame
) -> DataFrame:
    """Return rows whose non-null foreign key is missing from the single-column `parent_keys`.

    If the parent is too large to broadcast, it is joined only to the distinct foreign key values.
    The few missing keys are then joined back, so the full rows rarely need a shuffle.
    """
    child_df = rows.filter(isnotnull(foreign_key))
    parent_df, parent_bytes = materialize_with_size(parent_keys.toDF(foreign_key))
    if parent_bytes <= broadcast_limit(rows.sparkSession):
        return lookup_join(
            child_df, parent_df, [foreign_key], "left_anti", lookup_bytes=parent_bytes
        )
    child_keys_df = child_df.select(foreign_key).distinct()
    missing_keys_df = child_keys_df.join(
        parent_df.distinct().hint("merge"), foreign_key, "left_anti"
    )
    return lookup_join(child_df, missing_keys_df, [foreign_key], "left_semi")


def find_rejected_keys(
    raw_df: DataFrame, table: Table, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each ``key`` whose rows violate a constraint, with the reason in ``verdict``.

    The reason is the first match among ``null_key``, ``repeated_key``, ``bad_value`` and
    ``orphan``. Only keys and flags are shuffled, never full rows.

    Args:
        parent_keys: valid keys of each parent table, as a single-column DataFrame of unique values.
    """
    keys_df = raw_df.select(
        table.key.typed(raw_df).alias("key"),
        first_failed_rule(table.violations(raw_df)).isNotNull().alias("bad_value"),
        *(field.typed(raw_df).alias(field.name) for field in table.foreign_keys),
    )
    is_orphan = lit(False)
    for field in table.foreign_keys:
        match_column = f"_found_{field.name}"
        parent_df = (
            parent_keys[field.parent]
            .toDF(field.name)
            .withColumn(match_column, lit(True))
        )
        keys_df = lookup_join(keys_df, parent_df, [field.name])
        is_orphan |= isnotnull(field.name) & isnull(match_column)
    rules = {
        "null_key": isnull("key"),
        "repeated_key": count("*") > 1,
        "bad_value": bool_or("bad_value"),
        "orphan": bool_or(is_orphan),
    }
    return (
        keys_df.groupBy("key")
        .agg(first_failed_rule(rules).alias("verdict"))
        .dropna(subset="verdict")
    )


def split_valid(
    raw_df: DataFrame, table: Table, parent_keys: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows cast to their declared types, and raw invalid rows with a ``verdict``."""
    rejected_df, size = materialize_with_size(
        find_rejected_keys(raw_df, table, parent_keys).toDF("_key", "verdict")
    )
    keyed_df = raw_df.withColumn("_key", table.key.typed(raw_df))
    valid_df, invalid_df = (
        lookup_join(
            keyed_df, rejected_df, ["_key"], how, null_safe=True, lookup_bytes=size
        ).drop("_key")
        for how in ("left_anti", "inner")
    )
    return table.typed(valid_df), invalid_df


def count_violations_per_scope(
    raw_dfs: Mapping[Table, DataFrame], scope: str
) -> DataFrame:
    """Count constraint violations across tables, validating each value of `scope` independently.

    Returns one row per scope, ``table_name`` and ``fault``, with the number of affected ``rows``
    and an ``example_key``. A ``missing_key`` is reported against the parent table. Each input
    DataFrame must also have a ``fault`` column holding any error found while reading the row.

    Each row emits records for the key it defines and the keys it references. A single aggregation
    of these records finds duplicate and missing keys, without joining or rescanning any table.
    """

    def build_key_record(
        table_name: str, key: Column, defined: int, error: Column
    ) -> Column:
        return struct(
            lit(table_name).alias("table_name"),
            key.cast("string").alias("key"),
            lit(defined).alias("defined"),
            error.cast("string").alias("fault"),
        )

    def extract_key_records(table: Table, raw_df: DataFrame) -> DataFrame:
        key = table.key.typed(raw_df)
        no_error = lit(None)
        rules = {
            f"bad_{name}": is_invalid
            for name, is_invalid in table.violations(raw_df).items()
        }
        error = coalesce("fault", first_failed_rule(rules | {"null_key": key.isNull()}))
        records = [
            build_key_record(table.name, key, 1, no_error),
            build_key_record(table.name, key, 0, error),
        ]
        records += [
            build_key_record(fk.parent, fk.typed(raw_df), 0, no_error)
            for fk in table.foreign_keys
        ]
        return raw_df.select(scope, inline(array(*records)))

    records_df = union_all(
        extract_key_records(table, raw_df) for table, raw_df in raw_dfs.items()
    )
    key_counts_df = (
        records_df.filter(isnotnull("key") | isnotnull("fault"))
        .groupBy(scope, "table_name", "key", "fault")
        .agg(F.sum("defined").alias("defined"), count("*").alias("mentions"))
    )
    pk_count = col("defined")
    key_error = first_failed_rule(
        {"repeated_key": pk_count > 1, "missing_key": pk_count == 0}
    )
    affected_rows = when(pk_count > 1, pk_count).otherwise(col("mentions"))
    return (
        key_counts_df.withColumn("fault", coalesce("fault", key_error))
        .filter(isnotnull("fault"))
        .groupBy(scope, "table_name", "fault")
        .agg(F.sum(affected_rows).alias("rows"), F.min("key").alias("example_key"))
    )
