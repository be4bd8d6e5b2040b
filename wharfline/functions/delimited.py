"""Parse RFC 4180 records into arrays of fields.

``from_csv`` needs the field count in advance and cannot distinguish missing fields from empty ones.
These expressions preserve every field, so each record's field count can be validated or repaired.

The separator and quote must each be a single non-alphanumeric character.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    split,
    transform,
    translate,
    when,
)

from wharfline.functions import ColumnOrName, as_column
from wharfline.functions.text import ascii_lower

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Regex templates: S is a placeholder for the separator and Q for the quote character.
_SEPARATOR = r"\S"
_QUOTED = r"\Q((?:[^\Q]++|\Q\Q)*+)\Q?"
_SEPARATOR_AND_FIELD = rf"\S((?:{_QUOTED})?+[^\S]*+)"


def split_fields(
    record: ColumnOrName, separator: str = ",", quote: str = '"'
) -> Column:
    """Split a record into unquoted, untrimmed fields. An empty string yields one empty field."""
    record = as_column(record)
    quote_char = lit(quote)

    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(
            field, _build_pattern(rf"\A{_QUOTED}", separator, quote), "$1"
        )
        unescaped = replace(unquoted, repeat(quote_char, 2), quote_char)
        return when(field.startswith(quote_char), unescaped).otherwise(field)

    field_pattern = _build_pattern(_SEPARATOR_AND_FIELD, separator, quote)
    raw_fields = regexp_extract_all(concat(lit(separator), record), field_pattern)
    simple_split = split(record, _build_pattern(_SEPARATOR, separator, quote))
    return when(record.contains(quote_char), transform(raw_fields, unquote)).otherwise(
        simple_split
    )


def count_fields(
    record: ColumnOrName, separator: str = ",", quote: str = '"'
) -> Column:
    """Count the fields that `split_fields` would return."""
    record, sep = as_column(record), lit(separator)
    quote_aware_count = regexp_count(
        concat(sep, record), _build_pattern(_SEPARATOR_AND_FIELD, separator, quote)
    )
    simple_count = length(record) - length(replace(record, sep)) + 1
    return (
        when(~record.contains(sep), 1)
        .when(record.contains(quote), quote_aware_count)
        .otherwise(simple_count)
    )


def split_header(header: ColumnOrName) -> Column:
    """Split a header into column names, stripping the byte order mark that some editors add."""
    return split_fields(ltrim(header, lit(BYTE_ORDER_MARK)))


def normalise_column_names(
    header: ColumnOrName, overrides: Mapping[str, str]
) -> Column:
    """Lowercase names, drop brackets and replace spaces with underscores, unless overridden."""

    def normalise_name(name: Column) -> Column:
        override_cases = (
            when(name == old_name, new_name) for old_name, new_name in overrides.items()
        )
        return coalesce(*override_cases, translate(ascii_lower(name), " ()[]", "_"))

    return transform(header, normalise_name)


def field_index(header: ColumnOrName, name: str | Column) -> Column:
    """Return the first zero-based index of `name`, or -1 if absent (``get`` then yields null)."""
    return (array_position(header, name) - 1).cast("int")


def _build_pattern(template: str, separator: str, quote: str) -> Column:
    return lit(template.replace("S", separator).replace("Q", quote))
