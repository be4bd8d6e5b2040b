"""Links and tables scraped from HTML directory listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wharfline.functions.paths import file_name
from wharfline.functions.text import null_to_empty
from wharfline.functions.urls import is_site_root, strip_fragment
from wharfline.operators.graphs import find_nearest_roots
from wharfline.operators.joins import lookup_join
from wharfline.operators.partitioning import repartition_if_needed
from wharfline.operators.shaping import union_all
from wharfline.sinks.landing import landing_run
from wharfline.sinks.named_files import save_tables
from wharfline.sinks.reports import write_csv, write_parquet
from wharfline.sources import html_pages
from wharfline.sources.html_pages import extract_page_links, read_listings
from wharfline.sources.tables import read_table
from wharfline.storage import get_job_folder, staged


def index_csv_links(
    spark: SparkSession, data_dir: str, suffix: str = ".csv"
) -> DataFrame:
    """Extract links ending in `suffix` from every directory listing, as absolute URLs.

    The suffix is case-sensitive. Duplicate and broken links are kept, in page order.
    """
    links = extract_page_links(read_listings(spark, data_dir), suffix)
    return links.withColumn("file_name", file_name("file_url"))


def index_listing_rows(
    spark: SparkSession,
    data_dir: str,
    target_time: str = "2024-01-19 10:27",
    suffix: str = ".csv",
) -> DataFrame:
    """Parse links and timestamps from listing rows, and pick the first CSV at `target_time`.

    This relies on the timestamp displayed on the page, so unlike `index_minute_matches` it does
    not need the files' HTTP responses.
    """
    return html_pages.extract_listing_rows(
        read_listings(spark, data_dir), target_time, suffix
    )


def html_table_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    css_class: str | None = None,
) -> DataFrame:
    """Scrape each page's first table, or first table with `css_class`, and return its cells.

    Each table is saved as a CSV file under ``tables``; ``receipts`` maps pages to output files.
    """
    folder = get_job_folder(spark, "html_table_rows", data_dir, output_dir)
    tables = html_pages.extract_page_tables(read_listings(spark, data_dir), css_class)
    with landing_run(spark, f"{folder}/tables") as landing:
        saved_tables = write_parquet(save_tables(tables, landing), f"{folder}/receipts")
    return html_pages.explode_table_cells(saved_tables)


def page_link_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract links from the listings and web pages that have no table, and write them as CSV.

    This is the fallback for the pages in which `html_table_rows` finds nothing.
    """
    pages = union_all(
        read_table(spark, data_dir, table).withColumn("source", lit(table))
        for table in ("index_pages", "pages")
    ).select("source", "page_id", col("url").alias("page_url"), "html")
    links = staged(
        html_pages.extract_labelled_links(repartition_if_needed(pages, "page_url"))
    )
    write_csv(links, get_job_folder(spark, "page_link_list", data_dir, output_dir))
    return links


def index_tree_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's crawl depth: the number of links from the nearest site root.

    A null ``depth`` marks a directory that is unreachable from any root. Links to parent
    directories and to other hosts are also followed.
    """
    nodes = read_table(spark, data_dir, "index_pages").select(col("url").alias("node"))
    target_url = null_to_empty(strip_fragment("file_url"))
    links = extract_page_links(read_listings(spark, data_dir)).select(
        "page_url", target_url
    )
    edges = lookup_join(
        links.toDF("source", "target"),
        nodes.toDF("target"),
        ["target"],
        "inner",
        costly_rows=True,
    )
    reachable = find_nearest_roots(nodes.filter(is_site_root("node")), edges)
    return nodes.join(reachable, "node", "left").toDF("url", "depth", "root_url")
