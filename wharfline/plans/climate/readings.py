"""Load the climate files linked from directory listings into one table of hourly readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from wharfline.concurrency import run_concurrently
from wharfline.functions.parsing import parse_timestamp
from wharfline.functions.verdicts import first_failed_rule
from wharfline.operators.joins import lookup_join
from wharfline.operators.partitioning import materialize_with_size
from wharfline.plans.climate.temperatures import TEMPERATURE_HEADER, TIME_HEADER
from wharfline.sinks.reports import write_csv
from wharfline.sinks.tables import replace_table
from wharfline.sources.csv_bodies import parse_body_records
from wharfline.sources.html_pages import extract_page_links, read_listings
from wharfline.sources.tables import HTTP_OK, read_table
from wharfline.storage import get_job_folder

# Maps each source header to its target column name and the type it is read as.
READING_COLUMNS = {
    "STATION": ("station", "string"),
    "NAME": ("station_name", "string"),
    TIME_HEADER: ("observed_at", "string"),
    TEMPERATURE_HEADER: ("temperature", "double"),
    "HourlyRelativeHumidity": ("humidity", "double"),
    "HourlyWindSpeed": ("wind_speed", "double"),
}


def climate_readings(files: DataFrame) -> DataFrame:
    """Parse files into typed records. Invalid values like ``91s`` become null; the row is kept."""
    column_types = {
        header: data_type for header, (_, data_type) in READING_COLUMNS.items()
    }
    column_names = (name for name, _ in READING_COLUMNS.values())
    records = parse_body_records(files, column_types).toDF(
        "file_url", "record_no", *column_names
    )
    # Swap "T" and space so that T-separated timestamps parse and space-separated ones do not.
    return records.withColumn(
        "observed_at", parse_timestamp("translate(observed_at, 'T ', ' T')")
    )


def climate_readings_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the catalog table ``climate_readings`` with all linked CSV files, and return it.

    Links are deduplicated, so each file is loaded once. Skipped files are listed in
    ``skipped_files`` with the reason: ``missing``, ``http_error`` or ``no_body``.
    """
    folder = get_job_folder(spark, "climate_readings_load_job", data_dir, output_dir)
    links = extract_page_links(read_listings(spark, data_dir), ".csv")
    linked_urls, size_bytes = materialize_with_size(
        links.select(col("file_url").alias("url")).distinct()
    )
    files = read_table(spark, data_dir, "web_files")
    rejection_rules = {
        "http_error": ~col("http_status").eqNullSafe(HTTP_OK),
        "no_body": isnull("body"),
    }
    checked_files = files.withColumn(
        "problem", first_failed_rule(rejection_rules, "none")
    )
    linked_files = lookup_join(
        checked_files, linked_urls, ["url"], "left_semi", lookup_bytes=size_bytes
    )
    readings = climate_readings(linked_files.filter("problem = 'none'"))
    outcomes = linked_urls.join(linked_files.select("url", "problem"), "url", "left")
    skipped = outcomes.fillna("missing", "problem").filter("problem != 'none'")
    table, _ = run_concurrently(
        spark,
        lambda: replace_table(readings, "climate_readings", f"{folder}/readings"),
        lambda: write_csv(skipped, f"{folder}/skipped_files"),
    )
    return table
