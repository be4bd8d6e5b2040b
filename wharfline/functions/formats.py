"""Detect and normalise common number, date and timestamp formats in delimited files.

Some values are ambiguous: the comma in ``52,000`` may be a decimal or thousands separator, and
``03/04/2021`` may be day-first or month-first. `infer_decimal_separator` resolves the former per
file. Unresolved values stay strings and are reported, as a wrong guess would silently corrupt them.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when, zeroifnull

from wharfline.functions.type_inference import (
    first_matching_label,
    has_non_numeric_prefix,
)


class ValueFormat(NamedTuple):
    """A string format for values of a data type.

    Attributes:
        rewrite: SQL template that converts a string ``{0}`` in this format to a castable form.
        decimal_mark: decimal separator that a file must use for this format to apply, if any.
    """

    data_type: str
    name: str
    pattern: str
    rewrite: str = "{0}"
    decimal_mark: str | None = None

    def parsed(self, text: str) -> str:
        """Return SQL that parses a string accepted by `fits`."""
        return f"try_cast({self.rewrite.format(text)} AS {self.data_type})"

    def fits(self, text: str) -> str:
        """Return a SQL predicate for this format. The cast rejects dates such as 30 February."""
        return (
            rf"{text} RLIKE r'\A{self.pattern}\z' AND {self.parsed(text)} IS NOT NULL"
        )


# Values with a leading zero are treated as identifiers, such as postal codes, and stay strings.
# So do numbers that exceed the type's precision.
_INTEGER = r"-?(?:0|[1-9]\d{0,14})"
_COMMA_GROUPED_INTEGER = rf"(?:-?[1-9]\d{{0,2}}(?:,\d{{3}}){{1,4}}|{_INTEGER})"
_DOT_GROUPED_INTEGER = rf"(?:-?[1-9]\d{{0,2}}(?:\.\d{{3}}){{1,4}}|{_INTEGER})"
_DROP_COMMAS = "replace({0}, ',')"
_NORMALISE_DECIMAL_COMMA = "translate({0}, ',.', '.')"
_DAY_FIRST = r"regexp_replace({0}, r'\A(\d+).(\d+).(\d+)', '$3-$2-$1')"
_MONTH_FIRST = r"regexp_replace({0}, r'\A(\d+).(\d+).(\d+)', '$3-$1-$2')"
_TIME_OF_DAY = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"

_NUMBER_FORMATS = (
    ValueFormat("bigint", "1234", r"-?(?:0|[1-9]\d{0,18})"),
    ValueFormat("bigint", "1,234", _COMMA_GROUPED_INTEGER, _DROP_COMMAS, "."),
    ValueFormat("bigint", "1.234", _DOT_GROUPED_INTEGER, _NORMALISE_DECIMAL_COMMA, ","),
    ValueFormat(
        "double", "1234.5", _INTEGER + r"(?:\.\d+)?(?:[eE][-+]?\d\d?)?", "{0}", "."
    ),
    ValueFormat(
        "double", "1234,5", _INTEGER + r"(?:,\d+)?", _NORMALISE_DECIMAL_COMMA, ","
    ),
    ValueFormat(
        "double", "1,234.5", _COMMA_GROUPED_INTEGER + r"(?:\.\d+)?", _DROP_COMMAS, "."
    ),
    ValueFormat(
        "double",
        "1.234,5",
        _DOT_GROUPED_INTEGER + r"(?:,\d+)?",
        _NORMALISE_DECIMAL_COMMA,
        ",",
    ),
)
_DATE_FORMATS = (
    ValueFormat("date", "yyyy-MM-dd", r"\d{4}-\d\d-\d\d"),
    ValueFormat("date", "yyyy/MM/dd", r"\d{4}/\d\d?/\d\d?", "replace({0}, '/', '-')"),
    ValueFormat("date", "dd.MM.yyyy", r"\d\d?\.\d\d?\.\d{4}", _DAY_FIRST),
    ValueFormat("date", "dd-MM-yyyy", r"\d\d?-\d\d?-\d{4}", _DAY_FIRST),
    ValueFormat("date", "MM/dd/yyyy", r"\d\d?/\d\d?/\d{4}", _MONTH_FIRST),
    ValueFormat("date", "dd/MM/yyyy", r"\d\d?/\d\d?/\d{4}", _DAY_FIRST),
)
_TIMESTAMP_FORMATS = tuple(
    ValueFormat(
        "timestamp_ntz",
        f"{fmt.name} HH:mm[:ss]",
        fmt.pattern + _TIME_OF_DAY,
        fmt.rewrite,
    )
    for fmt in _DATE_FORMATS
)
_BOOLEAN_FORMAT = ValueFormat("boolean", "true/false", "(?i:true|false)")

# In priority order: the first format that matches every value in a column is used.
FORMATS = (_BOOLEAN_FORMAT, *_NUMBER_FORMATS, *_DATE_FORMATS, *_TIMESTAMP_FORMATS)


def format_bitmask(text: str) -> Column:
    """Return a bitmask of the `FORMATS` that each value of a string column matches.

    Compute it in a separate column, because ``bit_and`` evaluates its argument more than once.
    """

    def match_formats(*formats: ValueFormat) -> Column:
        terms = (
            f"if({fmt.fits(text)}, {1 << FORMATS.index(fmt)}, 0)" for fmt in formats
        )
        return expr(" + ".join(terms))

    # Cheap checks narrow down the candidate formats. Only dates have a 1-2 digit middle group.
    return (
        when(has_non_numeric_prefix(text), match_formats(_BOOLEAN_FORMAT))
        .when(col(text).contains(":"), match_formats(*_TIMESTAMP_FORMATS))
        .when(
            col(text).rlike(rf"\A{_INTEGER}\z"),
            _build_bitmask(lambda fmt: fmt in _NUMBER_FORMATS),
        )
        .when(col(text).rlike(r"\A\d++[-./]\d\d?[-./]"), match_formats(*_DATE_FORMATS))
        .otherwise(match_formats(*_NUMBER_FORMATS))
    )


def infer_decimal_separator(
    all_match_mask: Column, any_match_mask: Column, separator: Column
) -> Column:
    """Aggregate a file's columns to infer its decimal ``mark`` and whether it is ``proven``.

    Each column that parses with only one decimal separator votes for it. Without a majority,
    comma-delimited files default to a decimal point. In other files, a column with values like
    ``250`` and ``7.100`` is assumed to use thousands separators. ``mark`` is null if inconclusive.

    Args:
        all_match_mask: the `format_bitmask` bits set for every value in a column.
        any_match_mask: the bits set for at least one value in the column.
    """

    def vote(predicate: Callable[[ValueFormat], bool]) -> Column:
        point_vote, comma_vote = (
            _has_format(
                all_match_mask, lambda fmt: predicate(fmt) and fmt.decimal_mark == mark
            ).cast("int")
            for mark in ".,"
        )
        return point_vote - comma_vote

    net_votes = zeroifnull(F.sum(vote(lambda fmt: True)))
    has_plain_integer = _has_format(
        any_match_mask, lambda fmt: fmt is _NUMBER_FORMATS[0]
    )
    fallback_votes = F.sum(
        when(has_plain_integer, vote(lambda fmt: fmt.data_type == "bigint"))
    )
    score = (
        when(net_votes != 0, net_votes)
        .when(separator == ",", 1)
        .otherwise(fallback_votes)
    )
    mark = when(score > 0, ".").when(score < 0, ",")
    return struct(mark.alias("mark"), (net_votes != 0).alias("proven"))


def infer_format(all_match_mask: Column, decimal_info: Column) -> Column:
    """Infer a column's ``data_type``, ``format`` and ``doubt``, given `infer_decimal_separator`."""
    masks_by_mark = {
        mark: _build_bitmask(lambda fmt: fmt.decimal_mark in (None, mark))
        for mark in (".", ",", None)
    }
    mark = decimal_info["mark"]
    allowed_mask = when(mark == ".", masks_by_mark["."]).when(
        mark == ",", masks_by_mark[","]
    )
    ambiguous_date_order = _has_format(
        all_match_mask, lambda fmt: fmt.name.startswith("MM/dd")
    ) & _has_format(all_match_mask, lambda fmt: fmt.name.startswith("dd/MM"))
    candidate_mask = when(
        ~ambiguous_date_order,
        all_match_mask.bitwiseAND(allowed_mask.otherwise(masks_by_mark[None])),
    )
    needs_mark = (all_match_mask != 0) & (
        all_match_mask.bitwiseAND(masks_by_mark[None]) == 0
    )
    ambiguous_mark = needs_mark & (~decimal_info["proven"] | (candidate_mask == 0))
    return struct(
        first_matching_label(
            candidate_mask, [fmt.data_type for fmt in FORMATS], "string"
        ).alias("data_type"),
        first_matching_label(candidate_mask, [fmt.name for fmt in FORMATS], None).alias(
            "format"
        ),
        when(ambiguous_date_order, "day_or_month_first")
        .when(ambiguous_mark, "decimal_mark")
        .alias("doubt"),
    )


def normalise_value_sql(text: str, format_name: str) -> str:
    """Return SQL that makes a string in the named format castable. A null format is a no-op."""
    cases = (
        f"WHEN '{fmt.name}' THEN {fmt.rewrite.format(f'trim({text})')}"
        for fmt in FORMATS
    )
    return (
        f"if({format_name} IS NULL, {text}, CASE {format_name} {' '.join(cases)} END)"
    )


def _build_bitmask(predicate: Callable[[ValueFormat], bool]) -> int:
    return sum(1 << index for index, fmt in enumerate(FORMATS) if predicate(fmt))


def _has_format(bitmask: Column, predicate: Callable[[ValueFormat], bool]) -> Column:
    return bitmask.bitwiseAND(_build_bitmask(predicate)) != 0
