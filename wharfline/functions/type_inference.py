"""Infer a column's data type from all of its values.

Each value gets a bitmask of the candidate types it matches. ``bit_and`` over the column yields the
types that match every value and, like a sum, is partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, coalesce, expr, get, lit, when

from wharfline.functions import ColumnOrName, as_column
from wharfline.functions.parsing import FORMAT_CHECKS, parse_as_sql

# The types that `parse_as` can distinguish, narrowest first.
INFERABLE_TYPES = ("bigint", "double", "date", "timestamp_ntz")


def has_non_numeric_prefix(text: str) -> Column:
    """Check if the first character rules out a number or datetime, to skip further checks."""
    return expr(f"{text} < '-' OR {text} >= ':'")


def type_bitmask(text: str) -> Column:
    """Return a bitmask of the `INFERABLE_TYPES` that each value of a string column matches.

    Compute it in a separate column, because ``bit_and`` evaluates its argument more than once.
    """
    bigint_bit, double_bit, date_bit, timestamp_bit = (
        1 << index for index in range(len(INFERABLE_TYPES))
    )
    # Integers of up to 18 digits always fit in 64 bits.
    bitmask_sql = f"""CASE
        WHEN {parse_as_sql(text, "timestamp_ntz")} IS NOT NULL THEN {timestamp_bit}
        WHEN {parse_as_sql(text, "date")} IS NOT NULL THEN {date_bit}
        WHEN NOT {FORMAT_CHECKS["double"].format(text)} THEN 0
        WHEN contains({text}, '.') THEN {double_bit}
        WHEN octet_length({text}) > 18 AND try_cast({text} AS bigint) IS NULL THEN {double_bit}
        ELSE {bigint_bit | double_bit}
    END"""
    return when(has_non_numeric_prefix(text), 0).otherwise(expr(bitmask_sql))


def first_matching_label(
    bitmask: ColumnOrName, labels: Sequence[str], otherwise: str | None
) -> Column:
    """Return the label for the lowest set bit in `bitmask`, or `otherwise` if there is none."""
    bitmask = as_column(bitmask)
    lowest_bit_index = when(bitmask != 0, bit_count(bitmask.bitwiseAND(-bitmask) - 1))
    return coalesce(get(lit(list(labels)), lowest_bit_index), lit(otherwise))
