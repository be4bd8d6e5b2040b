"""Extract HTML elements, attributes and text with regular expressions that run in the JVM.

Every pattern consumes comments, scripts and tags whole, so markup inside them is never matched as
an element. All quantifiers are possessive, which keeps matching time linear on malformed pages.
"""

import html
import html.entities
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    arrow_udf,
    concat,
    get,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
)

from wharfline.functions import ColumnOrName, as_column

_NAME_END = r"(?=[\s/>])"
# An equals sign followed by a double-quoted, single-quoted or unquoted attribute value.
_VALUE = r"""=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
# Everything after the tag name, up to the first ">" outside an attribute value.
_TAG_REMAINDER = rf"(?:[^>=]++|{_VALUE})*+>?"
_COMMENT = r"<!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)"
# A script or style element up to its end tag. Its content is raw text, not markup.
_RAW_TEXT = "|".join(
    rf"<{tag}{_NAME_END}{_TAG_REMAINDER}(?:[^<]++|<(?!/{tag}{_NAME_END}))*+"
    for tag in ("script", "style")
)
# A single non-text token: a comment, script, style, tag or declaration.
_MARKUP = rf"(?>{_COMMENT}|{_RAW_TEXT}|</?[a-z]{_TAG_REMAINDER}|<[!?][^>]*+>?)"
# Void elements, which never have an end tag.
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"

# In an attribute, a named entity without a semicolon is decoded only if the whole name matches and
# no "=" follows. This keeps query strings such as "?a=1&copy=2&region=3" intact.
_ATTRIBUTE_ENTITY = re.compile(
    r"&(?:#\d+;?|#[xX][0-9a-fA-F]+;?|([A-Za-z0-9]++(?:;|(?!=))))"
)


def elements(markup: ColumnOrName, tags: str, stop_tags: str = "") -> Column:
    """Extract the start tag and content of each element in `tags` (e.g. ``"dt|dd"``), in order.

    An element ends at the next start or end tag listed in `tags` or `stop_tags`, which handles
    HTML's optional end tags. For tables, which can be nested, see `extract_table_elements`.
    """
    start_tag = rf"<(?:{tags}){_NAME_END}"
    boundary = rf"</?(?:{'|'.join(filter(None, (tags, stop_tags)))}){_NAME_END}"
    pattern = rf"(?i)\G{_until_tag_pattern(start_tag)}({start_tag}{_TAG_REMAINDER}{_until_tag_pattern(boundary)})"
    return regexp_extract_all(markup, lit(pattern), 1)


def anchors(markup: ColumnOrName) -> Column:
    """Extract all ``a`` `elements`. An unclosed anchor ends with its parent element."""
    start_tag = rf"<a{_NAME_END}"
    anchor_tag = rf"</?a{_NAME_END}"
    closed = rf"{_until_tag_pattern(anchor_tag)}(?=</a)"
    child_content = _until_tag_pattern(rf"</?(?:a|\2){_NAME_END}")
    child = rf"<(?!(?:a|{_VOID_TAGS}){_NAME_END})([a-z][^\s/>]*+){_TAG_REMAINDER}{child_content}</\2\s*+>"
    unclosed = rf"(?:[^<]++|{child}|(?!</[a-z]|{start_tag})(?:{_MARKUP}|<))*+"
    pattern = rf"(?i)\G{_until_tag_pattern(start_tag)}({start_tag}{_TAG_REMAINDER}(?:{closed}|{unclosed}))"
    return regexp_extract_all(markup, lit(pattern), 1)


def with_table_depths(markup: ColumnOrName) -> Column:
    """Annotate table, row and cell tags with their nesting depth; drop markup before the first."""
    table_tag = rf"</?table{_NAME_END}"
    table_element_tag = rf"</?(?:table|tr|td|th){_NAME_END}"
    segment_pattern = rf"(?i)\G{_until_tag_pattern(table_element_tag)}({table_element_tag}{_TAG_REMAINDER}{_until_tag_pattern(table_tag)})"

    def annotate_segment(acc: Column, segment: Column) -> Column:
        opens_table, closes_table = (
            segment.rlike(rf"(?i)\A<{slash}table") for slash in ("", "/")
        )
        tag_depth = acc["depth"] + opens_table.cast("int")
        next_depth = greatest(tag_depth - closes_table.cast("int"), lit(0))
        annotated = regexp_replace(
            segment,
            lit(
                rf"(?i)\G({_until_tag_pattern(table_element_tag)}{table_element_tag})({_TAG_REMAINDER})"
            ),
            _depth_replacement(next_depth, "$2"),
        )
        # An end tag keeps the depth of the table that it closes.
        annotated = regexp_replace(
            annotated,
            lit(r"(?i)\A(</table) depth\d++ "),
            _depth_replacement(tag_depth, ""),
        )
        return struct(
            array_append(acc["noted"], annotated).alias("noted"),
            next_depth.alias("depth"),
        )

    initial_state = struct(
        array().cast("array<string>").alias("noted"), lit(0).alias("depth")
    )
    segments = regexp_extract_all(markup, lit(segment_pattern), 1)
    return array_join(aggregate(segments, initial_state, annotate_segment)["noted"], "")


def extract_table_elements(markup: ColumnOrName, tags: str) -> Column:
    """Extract rows (``"tr"``) or cells (``"td|th"``) in order from `with_table_depths` output.

    Each element includes any nested tables, whose own rows or cells follow it in the result.
    """
    start_tag = rf"<(?:{tags}){_NAME_END}"
    boundary = rf"</?(?:table|tr{'' if tags == 'tr' else '|td|th'}) depth\2 "
    element_pattern = (
        rf"({start_tag} depth(\d++){_TAG_REMAINDER}{_until_tag_pattern(boundary)})"
    )
    pattern = rf"(?i)\G{_until_tag_pattern(start_tag)}(?={element_pattern}){start_tag}{_TAG_REMAINDER}"
    return regexp_extract_all(markup, lit(pattern), 1)


def has_element(markup: ColumnOrName, tag: str) -> Column:
    """Check whether the markup contains an element with the given tag name."""
    start_tag = rf"<{tag}{_NAME_END}"
    return as_column(markup).rlike(rf"(?i)\A{_until_tag_pattern(start_tag)}{start_tag}")


def extract_first_table(markup: ColumnOrName, css_class: str | None = None) -> Column:
    """Extract the first table (of `css_class`, if set) with nested tables, or an empty string."""
    # Split the page at every table tag, then concatenate segments until the table closes.
    table_tag = rf"</?table{_NAME_END}"
    pattern = rf"(?i)\G{_until_tag_pattern(table_tag)}({table_tag}{_TAG_REMAINDER}{_until_tag_pattern(table_tag)})"

    def append_segment(acc: Column, segment: Column) -> Column:
        closes_table = segment.startswith("</")
        is_target_start = (acc["table"] == "") & ~closes_table
        if css_class is not None:
            is_target_start &= array_contains(
                split(extract_attribute(segment, "class"), r"\s+"), css_class
            )
        next_state = struct(
            concat(acc["table"], segment).alias("table"),
            (acc["depth"] + when(closes_table, -1).otherwise(1)).alias("depth"),
        )
        return when((acc["depth"] > 0) | is_target_start, next_state).otherwise(acc)

    initial_state = struct(lit("").alias("table"), lit(0).alias("depth"))
    return aggregate(
        regexp_extract_all(markup, lit(pattern), 1), initial_state, append_segment
    )["table"]


def extract_attribute(element: ColumnOrName, name: str) -> Column:
    """Extract an attribute from an element's start tag, entities undecoded; null if absent."""
    target_name = rf"{name}(?![^\s/=>])"
    other_attribute = rf"(?!{target_name})[^\s/>][^\s/=>]*+(?:\s*+{_VALUE})?+"
    value = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""
    pattern = rf"(?i)\A<[^\s/>]++(?:[\s/]++|{other_attribute})*+{target_name}{value}"
    return get(regexp_extract_all(element, lit(pattern), 1), 0)


def text_pieces(markup: ColumnOrName) -> Column:
    """Extract the text nodes between tags without decoding entities."""
    return array_remove(split(markup, f"(?i){_MARKUP}"), "")


def inner_text(markup: ColumnOrName) -> Column:
    """Strip all tags and return the text without decoding entities."""
    return regexp_replace(markup, f"(?i){_MARKUP}", "")


def decode_entities(
    texts: ColumnOrName, depth: int = 0, in_attribute: bool = False
) -> Column:
    """Decode HTML entities in a string, or in string arrays nested `depth` levels deep.

    Uses an Arrow UDF because Spark has no HTML entity table. Only the distinct strings in each
    batch that contain an ampersand are decoded in Python.
    """
    unescape = _unescape_attribute if in_attribute else _unescape

    def decode(values: pa.Array) -> pa.Array:
        if pa.types.is_list(values.type):
            null_mask = values.is_null()
            return pa.ListArray.from_arrays(
                values.offsets, decode(values.values), mask=null_mask
            )
        has_ampersand = pc.match_substring(values, "&").fill_null(False)
        dict_array = values.filter(has_ampersand).dictionary_encode()
        decoded = pa.array(
            map(unescape, dict_array.dictionary.to_pylist()), values.type
        )
        return pc.replace_with_mask(
            values, has_ampersand, decoded.take(dict_array.indices)
        )

    return arrow_udf(decode, "array<" * depth + "string" + ">" * depth)(texts)


def _unescape(text: str) -> str:
    # Python rejects integers with thousands of digits. Truncated to eight, they stay out of range.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _unescape_attribute(value: str) -> str:
    def decode(match: re.Match) -> str:
        raw_entity, name = match.group(0, 1)
        return (
            html.entities.html5.get(name, raw_entity) if name else _unescape(raw_entity)
        )

    return _ATTRIBUTE_ENTITY.sub(decode, value)


def _depth_replacement(depth: Column, suffix: str) -> Column:
    return concat(lit("$1 depth"), depth, lit(f" {suffix}"))


def _until_tag_pattern(stop_pattern: str) -> str:
    """Build a regex that consumes text and markup up to the next tag matching `stop_pattern`."""
    return rf"(?:[^<]++|(?!{stop_pattern})(?:{_MARKUP}|<))*+"
