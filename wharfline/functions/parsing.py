"""Strict string parsers. Values that do not match the expected format become null.

Spark's casts are too lenient for data validation (``' 7'``, ``'1e3'``, ``'2024-1'``), so each
parser validates the format first and relies on the cast only for range checks.

Each `text` argument is a column name or SQL expression. The parsers are also built as SQL, because
jobs apply them to dozens of columns and every ``Column`` operator would add a call into the JVM.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _datetime_format_check(length: int, separators: dict[int, str]) -> str:
    """Build a SQL check on the length, leading year, separator positions and trailing digit.

    This rules out every other format that a cast accepts and is much faster than a regex.
    """
    conditions = [f"octet_length({{0}}) = {length}", "{0} >= '0001'"]
    conditions += [
        f"substr(binary({{0}}), {pos}, 1) = binary('{sep}')"
        for pos, sep in separators.items()
    ]
    conditions += [f"contains('0123456789', string(substr(binary({{0}}), {length})))"]
    return " AND ".join(conditions)


_INTEGER = r"{0} RLIKE r'\A-?\d++\z'"
_DECIMAL = r"{0} RLIKE r'\A-?\d++(?:\.\d++)?\z'"

# The required format of each type, as a SQL predicate on {0}.
FORMAT_CHECKS = {
    "string": "{0} != ''",
    "int": _INTEGER,
    "bigint": _INTEGER,
    "float": _DECIMAL,
    "double": _DECIMAL,
    "date": _datetime_format_check(10, {5: "-", 8: "-"}),
    "timestamp_ntz": _datetime_format_check(19, {5: "-", 11: " ", 17: ":"}),
}

# Day and month names used in HTTP dates.
_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_HTTP_DATE = (
    rf"\A(?:{_WEEKDAYS}), \d\d (?:{_MONTHS}) (?!0000)\d{{4}} \d\d:\d\d:\d\d GMT\z"
)


def parse_as_sql(text: str, data_type: str) -> str:
    """Return `parse_as` as a SQL string for embedding in other expressions."""
    return f"if({FORMAT_CHECKS[data_type].format(text)}, try_cast({text} AS {data_type}), NULL)"


def parse_as(text: str, data_type: str) -> Column:
    """Parse a string as a type in `FORMAT_CHECKS`. Empty strings become null for every type."""
    return expr(parse_as_sql(text, data_type))


def parse_timestamp(text: str) -> Column:
    """Parse a valid ``timestamp_ntz`` in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return parse_as(text, "timestamp_ntz")


def parse_minute(text: str) -> Column:
    """Parse a valid ``timestamp_ntz`` in the exact format ``yyyy-MM-dd HH:mm``."""
    return parse_timestamp(f"concat({text}, ':00')")


def parse_date(text: str) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    return parse_as(text, "date")


def parse_grouped_decimal(text: str) -> Column:
    """Parse a number such as ``2,417.0``, ignoring commas. The minus and fraction are optional."""
    return parse_as(f"replace({text}, ',')", "double")


def parse_http_date(text: str) -> Column:
    """The GMT time of a header written like ``Fri, 19 Jan 2024 15:45:07 GMT``."""
    month_sql = f"find_in_set(substr({text}, 9, 3), '{_MONTHS.replace('|', ',')}')"
    date_sql = f"concat_ws('-', substr({text}, 13, 4), string({month_sql}), substr({text}, 6, 2))"
    timestamp_sql = f"try_cast({date_sql} || substr({text}, 17, 9) AS timestamp_ntz)"
    return expr(f"if({text} RLIKE r'{_HTTP_DATE}', {timestamp_sql}, NULL)")


def extract_first_date(text: str) -> Column:
    """Parse the first ``dddd-dd-dd`` substring as a date; null if it is absent or invalid."""
    return parse_date(rf"regexp_extract({text}, r'\d{{4}}-\d\d-\d\d', 0)")
