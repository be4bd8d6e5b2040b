"""Extract file names from paths, URLs and response headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    greatest,
    lit,
    regexp_extract,
    rtrim,
    size,
    split,
    substring_index,
)

from wharfline.functions import ColumnOrName
from wharfline.functions.text import empty_to_null


def file_name(path: ColumnOrName) -> Column:
    """Return everything after the last slash, including any query string. May be empty."""
    return substring_index(path, "/", -1)


def file_stem(path: ColumnOrName) -> Column:
    """Return the file name up to its first dot."""
    return substring_index(file_name(path), ".", 1)


def archive_stem(path: ColumnOrName) -> Column:
    """The file name without up to two final extensions: ``a.v2.csv.zip`` gives ``a.v2``."""
    parts = split(file_name(path), r"\.")
    return array_join(F.slice(parts, 1, greatest(size(parts) - 2, lit(1))), ".")


def download_name(url: ColumnOrName, content_disposition: ColumnOrName) -> Column:
    """Return the Content-Disposition file name, falling back to the last non-empty URL segment."""
    header_file_name = btrim(
        regexp_extract(content_disposition, r"(?s)filename=(.*)", 1), lit('"')
    )
    return coalesce(empty_to_null(header_file_name), file_name(rtrim(url, lit("/"))))
