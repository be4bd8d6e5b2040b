"""Temperature reports from hourly climate CSV files, which may contain non-numeric values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    isnotnull,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from wharfline.functions.text import null_to_empty
from wharfline.operators.shaping import filter_without_pushdown
from wharfline.plans.rides.counts import daily_counts
from wharfline.plans.rides.records import read_rides
from wharfline.sources.csv_bodies import parse_body_record_blocks, parse_body_records
from wharfline.sources.tables import HTTP_OK, read_table

# Source headers for a reading's timestamp and its temperature in Fahrenheit.
TIME_HEADER = "DATE"
TEMPERATURE_HEADER = "HourlyDryBulbTemperature"
_COLUMN_TYPES = {TIME_HEADER: "string", TEMPERATURE_HEADER: "double"}


def read_climate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``.csv`` files in ``web_files`` that have an HTTP OK status and a non-null body."""
    is_downloaded = (col("http_status") == HTTP_OK) & isnotnull("body")
    return read_table(spark, data_dir, "web_files").filter(
        is_downloaded & col("url").endswith(".csv")
    )


def parse_temperature_records(files: DataFrame) -> DataFrame:
    """Parse records with a string ``measured_at`` and a ``temperature`` (null if non-numeric)."""
    return parse_body_records(files, _COLUMN_TYPES).withColumnsRenamed(
        {TIME_HEADER: "measured_at", TEMPERATURE_HEADER: "temperature"}
    )


def hottest_readings_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest temperature in every climate file and when it was first measured.

    Flagged values such as ``91s`` or ``*`` count as records but not as readings. A file without
    readings still appears in the result.
    """

    def build_sort_key(record: Column) -> Column:
        measured_at = record[TIME_HEADER]
        temperature = record[TEMPERATURE_HEADER]
        sort_key = struct(
            (-temperature).alias("minus"), measured_at.isNull(), measured_at.alias("at")
        )
        return when(temperature.isNotNull(), sort_key)

    # Pre-aggregate each block within its row to avoid sorting or shuffling individual readings.
    blocks = parse_body_record_blocks(
        read_climate_files(spark, data_dir), _COLUMN_TYPES
    )
    readings = array_compact(transform("records", build_sort_key))
    block_stats = blocks.withColumn("readings", readings).selectExpr(
        "url",
        "size(records) AS records",
        "size(readings) AS readings",
        "array_min(readings) AS top",
    )
    return block_stats.groupBy("url").agg(
        F.sum("records").alias("records"),
        F.sum("readings").alias("readings"),
        (-F.min("top")["minus"]).alias("max_temperature"),
        F.min("top")["at"].alias("hottest_at"),
    )


def rides_and_temperature_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily ride counts with daily temperature statistics from all climate files.

    Returns a row for every day with rides, whether or not it has readings.
    """
    records = parse_temperature_records(read_climate_files(spark, data_dir))
    day = null_to_empty(substring("measured_at", 1, 10))
    daily_weather = records.groupBy(day.alias("day")).agg(
        count("temperature").alias("readings"),
        avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
    )
    daily_rides = daily_counts(read_rides(spark, data_dir)).toDF("date", "ride_count")
    # A string join key avoids parsing each reading's date: only a valid yyyy-MM-dd can match.
    keyed_rides = filter_without_pushdown(daily_rides, isnotnull("date")).withColumn(
        "day", col("date").cast("string")
    )
    joined = keyed_rides.join(daily_weather, "day", "left").drop("day")
    return joined.withColumn("readings", zeroifnull("readings"))
