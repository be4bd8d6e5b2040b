"""Extract links and tables from HTML pages (``url``, ``html``).

Positions are assigned within each page's row before exploding, so links and cells are never
shuffled here.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    equal_null,
    get,
    inline_outer,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from wharfline.functions.markup import (
    anchors,
    extract_attribute,
    decode_entities,
    elements,
    extract_first_table,
    has_element,
    inner_text,
    extract_table_elements,
    text_pieces,
    with_table_depths,
)
from wharfline.functions.parsing import parse_minute
from wharfline.functions.text import null_to_empty, strip
from wharfline.functions.urls import resolve_url
from wharfline.operators.partitioning import repartition_if_needed
from wharfline.operators.shaping import filter_without_pushdown
from wharfline.sources.tables import read_table

# The label that web servers use for the parent directory link.
PARENT_LABEL = "Parent Directory"


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the directory listings from the ``index_pages`` table."""
    return repartition_if_needed(read_table(spark, data_dir, "index_pages"), "url")


def extract_page_links(pages: DataFrame, suffix: str = "") -> DataFrame:
    """Extract the links whose href ends in `suffix`, numbered per page, with their absolute URLs."""
    hrefs = transform(
        elements("html", "a"), lambda anchor: extract_attribute(anchor, "href")
    )
    decoded = pages.select(
        "url", decode_entities(hrefs, 1, in_attribute=True).alias("hrefs")
    )
    matching_hrefs = F.filter("hrefs", lambda href: href.endswith(suffix))
    return decoded.select(
        "url", posexplode(matching_hrefs).alias("offset", "href")
    ).select(
        col("url").alias("page_url"),
        (col("offset") + 1).alias("link_no"),
        "href",
        null_to_empty(resolve_url("url", "href")).alias("file_url"),
    )


def extract_listing_rows(
    pages: DataFrame, target_timestamp: str, suffix: str
) -> DataFrame:
    """Extract table rows with a link in the first cell and a timestamp (``shown``) in the second.

    ``selected`` flags each page's first row whose link ends in `suffix` and whose timestamp text
    equals `target_timestamp`.
    """

    def get_first_href(cells: Column) -> Column:
        links = elements(get(cells, 0), "a")
        return get(
            array_compact(
                transform(links, lambda anchor: extract_attribute(anchor, "href"))
            ),
            0,
        )

    def build_entry(href: Column, offset: Column) -> Column:
        timestamp_text = strip(get("shown", offset))
        return struct(
            (offset + 1).alias("row_no"),
            href.alias("href"),
            timestamp_text.alias("shown"),
        )

    def is_listing_entry(row: Column) -> Column:
        return (row["row_no"] > 1) & row["href"].isNotNull() & row["shown"].isNotNull()

    def is_match(row: Column) -> Column:
        return row["href"].endswith(suffix) & (row["shown"] == target_timestamp)

    rows = extract_table_elements(with_table_depths("html"), "tr")
    cells = transform(rows, lambda row: extract_table_elements(row, "td"))
    timestamps = transform("cells", lambda row: inner_text(get(row, 1)))
    decoded = pages.withColumn("cells", cells).select(
        col("url").alias("page_url"),
        decode_entities(transform("cells", get_first_href), 1, in_attribute=True).alias(
            "hrefs"
        ),
        decode_entities(timestamps, 1).alias("shown"),
    )
    return (
        decoded.withColumn(
            "rows", F.filter(transform("hrefs", build_entry), is_listing_entry)
        )
        .withColumn("first_match", get(F.filter("rows", is_match), 0)["row_no"])
        .select("page_url", "first_match", inline_outer("rows"))
        .filter(isnotnull("row_no"))
        .withColumn("listed_at", parse_minute("shown"))
        .withColumn("selected", equal_null("row_no", "first_match"))
        .drop("first_match")
    )


def extract_page_tables(pages: DataFrame, css_class: str | None = None) -> DataFrame:
    """Extract the ``headers`` and ``rows`` of each page's first table, skipping its first row.

    Pages without a table are dropped. A cell's text is its text nodes, stripped and concatenated
    without a separator.

    Args:
        css_class: use the first table with this CSS class instead.
    """

    def extract_text_nodes(cells: Column) -> Column:
        return transform(cells, text_pieces)

    def join_text_nodes(cells: Column) -> Column:
        return transform(cells, lambda cell: array_join(transform(cell, strip), ""))

    tables = pages.withColumn(
        "table", with_table_depths(extract_first_table("html", css_class))
    )
    headers = extract_text_nodes(extract_table_elements("table", "th"))
    rows = transform(
        extract_table_elements("table", "tr"),
        lambda row: extract_text_nodes(extract_table_elements(row, "td|th")),
    )
    decoded = filter_without_pushdown(tables, col("table") != "").select(
        "url",
        decode_entities(headers, 2).alias("headers"),
        decode_entities(rows, 3).alias("rows"),
    )
    return decoded.select(
        col("url").alias("page_url"),
        join_text_nodes(col("headers")).alias("headers"),
        transform(F.slice("rows", 2, size("rows")), join_text_nodes).alias("rows"),
    )


def explode_table_cells(tables: DataFrame) -> DataFrame:
    """Explode `extract_page_tables` output into one row per cell, matching headers by position."""
    rows = tables.select(
        "page_url", "headers", posexplode("rows").alias("row", "cells")
    )
    return rows.select("*", posexplode("cells").alias("cell", "cell_text")).select(
        "page_url",
        (col("row") + 2).alias("row_no"),
        (col("cell") + 1).alias("cell_no"),
        get("headers", "cell").alias("header"),
        "cell_text",
    )


def extract_labelled_links(pages: DataFrame) -> DataFrame:
    """Extract each anchor's label (``filename``) and unresolved ``href`` from pages without a table.

    Unlabelled anchors and the parent directory link are dropped but still count towards
    ``link_no``. Input columns other than ``html`` are passed through.
    """
    passthrough_columns = [name for name in pages.columns if name != "html"]
    anchor_rows = pages.filter(~has_element("html", "table")).select(
        *passthrough_columns, posexplode(anchors("html")).alias("offset", "anchor")
    )
    href = decode_entities(extract_attribute("anchor", "href"), in_attribute=True)
    links = anchor_rows.select(
        *passthrough_columns,
        (col("offset") + 1).alias("link_no"),
        decode_entities(inner_text("anchor")).alias("filename"),
        coalesce(href, lit("")).alias("href"),
    )
    is_file = (strip("filename") != "") & (col("filename") != PARENT_LABEL)
    return filter_without_pushdown(links, is_file).withColumn(
        "filename", strip("filename")
    )
