"""Select and download files from directory listings by their Last-Modified header."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from wharfline.functions.dates import seconds_between, timestamp_literal
from wharfline.functions.parsing import parse_http_date
from wharfline.functions.paths import file_name
from wharfline.functions.verdicts import first_failed_rule
from wharfline.operators.joins import lookup_join
from wharfline.operators.ranking import first_per_group, asc_nulls_last
from wharfline.plans.climate.temperatures import parse_temperature_records
from wharfline.sinks.landing import Landing
from wharfline.sinks.named_files import save_downloads
from wharfline.sinks.reports import write_csv
from wharfline.sources.html_pages import extract_page_links, read_listings
from wharfline.sources.tables import HTTP_OK, read_table
from wharfline.storage import checkpointed, get_job_folder

TARGET_MINUTE = "2024-01-19 15:45"


def filter_modified_in_minute(files: DataFrame, minute: str) -> DataFrame:
    """Return successfully fetched files whose Last-Modified header falls in `minute` (GMT).

    The parsed header is added as ``modified_at``.
    """
    start = datetime.fromisoformat(minute).replace(second=0)
    # This simple predicate is pushed down to the scan, which can then skip other files' bodies.
    contains_minute = col("last_modified").contains(f"{start:%Y %H:%M}:")
    candidates = files.filter((col("http_status") == HTTP_OK) & contains_minute)
    parsed = candidates.withColumn("modified_at", parse_http_date("last_modified"))
    return parsed.filter(
        floor(seconds_between(timestamp_literal(str(start)), "modified_at") / 60) == 0
    )


def find_links_to_files(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the pages' CSV links that point to files from `filter_modified_in_minute`."""
    modified_times = files.select(col("url").alias("file_url"), "modified_at")
    return _join_csv_links(pages, modified_times, "inner")


def filter_linked_files(files: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``url`` and ``body`` of the files referenced by `links`, once per file."""
    linked_urls = links.select(col("file_url").alias("url")).distinct()
    return files.select("url", "body").join(linked_urls, "url", "left_semi")


def index_minute_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    minute: str = TARGET_MINUTE,
    download_dir: str | None = None,
) -> DataFrame:
    """Find all listed CSV files last modified in `minute` and save each once.

    Files are saved to `download_dir`, which defaults to ``downloads`` next to the job's
    ``receipts``.
    """
    folder = get_job_folder(spark, "index_minute_matches", data_dir, output_dir)
    files = filter_modified_in_minute(read_table(spark, data_dir, "web_files"), minute)
    matches = checkpointed(find_links_to_files(read_listings(spark, data_dir), files))
    _download(filter_linked_files(files, matches), folder, download_dir)
    return matches


def index_match_max_temperature_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    minute: str = TARGET_MINUTE,
    download_dir: str | None = None,
) -> DataFrame:
    """Save each listing's first CSV file modified in `minute` and report its maximum temperature.

    Files are saved to `download_dir`, which defaults to ``downloads`` next to the job's
    ``receipts``. Broken links, failed requests and malformed dates are skipped;
    `index_broken_links` lists them. Pages without a match are returned with nulls.
    """
    folder = get_job_folder(
        spark, "index_match_max_temperature_job", data_dir, output_dir
    )
    files = filter_modified_in_minute(read_table(spark, data_dir, "web_files"), minute)
    matches = find_links_to_files(read_listings(spark, data_dir), files)
    first_matches = checkpointed(
        first_per_group(matches, ["page_url"], asc_nulls_last("link_no"))
    )
    matched_files = checkpointed(filter_linked_files(files, first_matches))
    _download(matched_files, folder, download_dir)
    max_temperatures = (
        parse_temperature_records(matched_files)
        .groupBy(col("url").alias("file_url"))
        .agg(F.max("temperature").alias("max_temperature"))
    )
    pages = read_table(spark, data_dir, "index_pages").select(
        col("url").alias("page_url")
    )
    return pages.join(
        lookup_join(first_matches, max_temperatures, ["file_url"]), "page_url", "left"
    ).select(
        "page_url",
        "file_url",
        file_name("file_url").alias("file_name"),
        "max_temperature",
    )


def index_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV links that cannot be matched by modification time, with their ``problem``.

    The problem is ``missing`` (never requested), ``http_error`` or ``no_date``.
    """
    responses = read_table(spark, data_dir, "web_files")
    failure_conditions = {
        "http_error": ~col("http_status").eqNullSafe(HTTP_OK),
        "no_date": parse_http_date("last_modified").isNull(),
    }
    file_statuses = responses.select(
        "url", first_failed_rule(failure_conditions, "ok")
    ).toDF("file_url", "problem")
    link_statuses = _join_csv_links(
        read_listings(spark, data_dir), file_statuses, "left"
    )
    return link_statuses.fillna("missing", "problem").filter(col("problem") != "ok")


def _join_csv_links(pages: DataFrame, file_metadata: DataFrame, how: str) -> DataFrame:
    links = extract_page_links(pages, ".csv").drop("href")
    return lookup_join(links, file_metadata, ["file_url"], how, costly_rows=True)


def _download(files: DataFrame, folder: str, download_dir: str | None) -> None:
    landing = Landing(files.sparkSession, download_dir or f"{folder}/downloads")
    write_csv(save_downloads(files, landing), f"{folder}/receipts")
