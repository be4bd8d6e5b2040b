"""Link resolution by RFC 3986, section 5.2, in built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from wharfline.functions import ColumnOrName, as_column

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
_ORIGIN = rf"(?:{_SCHEME})?+(?://[^/?#]*+)?+"
_URL_COMPONENTS = rf"(?s)\A({_ORIGIN})([^?#]*+)(.*)"
_DOT_SEGMENT = r"\A(?:[^?#]*[/:])?\.\.?(?:[/?#]|\z)"


def extract_origin(url: ColumnOrName) -> Column:
    """The scheme and host of a URL, such as ``https://example.org``."""
    return _extract_prefix(url, _ORIGIN)


def is_site_root(url: ColumnOrName) -> Column:
    """Whether a URL is only a scheme, a host and one final slash."""
    return as_column(url).rlike(rf"\A{_SCHEME}//[^/?#]++/\z")


def strip_fragment(url: ColumnOrName) -> Column:
    """A URL up to its ``#``."""
    return substring_index(url, "#", 1)


def resolve_url(base: ColumnOrName, link: ColumnOrName) -> Column:
    """The absolute URL that `link` stands for on the page at `base`."""
    base, link = as_column(base), as_column(link)
    keeps_path = link.rlike(r"\A(?:[?#]|\z)")
    folders = regexp_extract(base, rf"\A{_ORIGIN}/([^?#]*/)", 1)
    inherited = (
        when(link.rlike(rf"\A{_SCHEME}"), "")
        .when(link.startswith("//"), _extract_prefix(base, _SCHEME))
        .when(link.startswith("/"), extract_origin(base))
        .when(link.startswith("?"), _extract_prefix(base, "[^?#]*"))
        .when(keeps_path, strip_fragment(base))
        .otherwise(concat(extract_origin(base), lit("/"), folders))
    )
    merged = concat(inherited, link)
    has_dots = (link.rlike(_DOT_SEGMENT) | base.contains("/.")) & ~keeps_path
    # Passing the merged URL through a one-element array evaluates it once for all its uses.
    return when(has_dots, transform(array(merged), _remove_dot_segments)[0]).otherwise(
        merged
    )


def _extract_prefix(url: ColumnOrName, pattern: str) -> Column:
    return regexp_extract(url, rf"\A{pattern}", 0)


def _remove_dot_segments(url: Column) -> Column:
    def step(kept: Column, segment: Column) -> Column:
        parent = F.slice(kept, 1, greatest(size(kept) - 1, lit(1)))
        return (
            when(segment == ".", kept)
            .when(segment == "..", parent)
            .otherwise(array_append(kept, segment))
        )

    site, path, rest = (
        regexp_extract(url, _URL_COMPONENTS, part) for part in (1, 2, 3)
    )
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    kept = aggregate(segments, array().cast("array<string>"), step)
    return concat(site, array_join(kept, "/"), rest)
