"""Read folders of source files as the raw tables that the jobs consume.

Each reader searches its folder recursively and returns the schema of one table in
`wharfline.sources.tables`. Like all Spark readers, they skip empty files and names that start with
a dot or an underscore.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    date_format,
    isnull,
    left,
    length,
    lit,
    localtimestamp,
    make_dt_interval,
    monotonically_increasing_id,
    raise_error,
    replace,
    substr,
    substring,
    to_date,
    transform,
    unix_seconds,
    url_decode,
    when,
)

from wharfline.functions.delimited import normalise_column_names
from wharfline.functions.text import strip
from wharfline.operators.joins import lookup_join
from wharfline.operators.shaping import union_all
from wharfline.sources.archives import csv_blocks, csv_records, only_records
from wharfline.sources.csv_lines import scan_by_name
from wharfline.sources.tables import HTTP_OK, HEADER_OVERRIDES, column_types
from wharfline.storage import qualified_path

# The file name that a site mirror uses for directory listings.
LISTING_FILE = "index.html"


def text_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read plain or compressed text files as the ``csv_lines`` table.

    A large file is read by multiple tasks. Each task numbers its own lines, and per-split line
    counts give the offsets that convert those to file line numbers, so the lines are never sorted.
    """
    # The metadata path is a URI, so escape literal plus signs to stop them decoding as spaces.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    lines = _create_reader(spark, pattern).text(folder)
    lines = lines.select(
        _relative_path(spark, folder, path).alias("file_path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("id"),
        col("value").alias("line_text"),
    )
    split_stats = lines.groupBy("file_path", "split").agg(
        count("*").alias("lines"), F.max("id").alias("last_id")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets = split_stats.select(
        "file_path", "split", (cumulative_lines - col("last_id")).alias("shift")
    )
    return lookup_join(lines, offsets, ["file_path", "split"]).select(
        "file_path", (col("id") + col("shift")).alias("line_no"), "line_text"
    )


def zip_files(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read zip files as the ``zip_archives`` table for one feed."""
    return _read_whole_files(spark, folder, "*.zip").select(
        col("path").alias("url"),
        lit(feed).alias("feed"),
        lit(HTTP_OK).alias("http_status"),
        lit(None).cast("string").alias("content_disposition"),
        col("content").alias("body"),
    )


def record_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read plain or zipped CSV files as a record table such as ``rides`` or ``vehicles``.

    Columns are matched by header name, and ragged records are kept. If the table has these columns,
    ``source_path`` is the record's source file and ``received_at`` is the ingestion time. A corrupt
    archive fails the read, since the table has no error column.
    """
    columns = column_types(table)
    csv_types = {
        name: columns[name]
        for name in columns
        if name not in ("source_path", "received_at")
    }
    header_names = normalise_column_names(transform("header", strip), HEADER_OVERRIDES)
    plain_records = scan_by_name(
        text_lines(spark, folder, "*.{csv,csv.gz}"),
        csv_types,
        header_names,
        ragged=True,
    )
    blocks = csv_blocks(zip_files(spark, folder, table)).withColumn(
        "header", header_names
    )
    archive_error = raise_error(concat_ws(" is unreadable: ", "url", "error"))
    zipped_records = csv_records(
        blocks.filter(when(isnull("error"), True).otherwise(archive_error)), csv_types
    )
    records = union_all(
        [
            plain_records.withColumnRenamed("file_path", "source_path"),
            only_records(zipped_records).withColumn(
                "source_path", _relative_path(spark, folder, col("url"))
            ),
        ]
    )
    return records.withColumn("received_at", localtimestamp()).select(*columns)


def json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON documents as the ``json_files`` table."""
    files = _read_whole_files(spark, folder, "*.json")
    return files.select("file_path", col("content").cast("string").alias("body"))


def mirrored_files(spark: SparkSession, folder: str, site: str) -> DataFrame:
    """Read a local mirror of the URL `site` as the ``web_files`` table."""
    return _read_whole_files(spark, folder, "*").select(
        concat(lit(site.rstrip("/") + "/"), "file_path").alias("url"),
        lit(HTTP_OK).alias("http_status"),
        _format_http_date("modificationTime").alias("last_modified"),
        col("content").alias("body"),
    )


def mirrored_listings(spark: SparkSession, folder: str, site: str) -> DataFrame:
    """Read the directory listings in a local mirror of the URL `site` as ``index_pages``."""
    parent_path = left("file_path", length("file_path") - len(LISTING_FILE))
    return _read_whole_files(spark, folder, LISTING_FILE).select(
        concat(lit(site.rstrip("/") + "/"), parent_path).alias("url"),
        col("content").cast("string").alias("html"),
    )


def _create_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)


def _read_whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files = _create_reader(spark, pattern).format("binaryFile").load(folder)
    return files.withColumn("file_path", _relative_path(spark, folder, col("path")))


def _relative_path(spark: SparkSession, folder: str, path: Column) -> Column:
    """Convert the fully qualified `path` of a file under `folder` to a relative path."""
    return substr(path, lit(len(qualified_path(spark, folder).rstrip("/")) + 2))


def _format_http_date(timestamp_col: str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    gmt = epoch + make_dt_interval(secs=unix_seconds(timestamp_col))
    date_text = date_format(to_date(gmt), "EEE, dd MMM yyyy")
    return concat_ws(" ", date_text, substring(gmt.cast("string"), 12, 8), lit("GMT"))
