"""Column helpers for whitespace, empty strings and hash keys."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    lit,
    ltrim,
    sha2,
    to_json,
    translate,
    when,
)

from wharfline.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return ltrim(text, lit(WHITE_SPACE)) == ""


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only. ``lower`` takes seconds to load its tables in each JVM."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace nulls with empty strings.

    Spark adds a not-null filter for each nullable join key, which evaluates the key a second time.
    Wrapping an expensive join key in this function avoids that.
    """
    return coalesce(text, lit(""))


def hash_key(*columns: ColumnOrName) -> Column:
    """Return a 64-character SHA-256 key that matches exactly when all column values match.

    The values are hashed as a JSON array, which distinguishes null from an empty string and
    ``("ab", "c")`` from ``("a", "bc")``.
    """
    return sha2(to_json(array(*(as_column(c).cast("string") for c in columns))), 256)
