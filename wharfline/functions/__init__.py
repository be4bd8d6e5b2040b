"""Column expressions. Their results do not depend on the session's time zone or ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
