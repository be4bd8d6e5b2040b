"""Readers for bike rides in the current schema, from the ``rides`` table or from CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when

from wharfline.functions.dates import SECONDS_PER_DAY, seconds_between
from wharfline.functions.parsing import parse_timestamp
from wharfline.sources.csv_lines import (
    find_malformed_lines,
    read_lines,
    scan_by_position,
)
from wharfline.sources.tables import read_table

# Column names and types of a ride CSV export, in file order.
RIDE_TYPES = {
    "ride_id": "string",
    "rideable_type": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "start_station_name": "string",
    "start_station_id": "string",
    "end_station_name": "string",
    "end_station_id": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "member_casual": "string",
}
COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")
TYPED_RIDE_SCHEMA = (
    ", ".join(map(" ".join, RIDE_TYPES.items())) + ", received_at timestamp_ntz"
)


def with_typed_times(raw: DataFrame) -> DataFrame:
    """Parse ``started_at`` and ``ended_at`` as timestamps; malformed values become null."""
    return raw.withColumns(
        {name: parse_timestamp(name) for name in ("started_at", "ended_at")}
    )


def with_date_and_duration(rides: DataFrame) -> DataFrame:
    """Add ``started_date`` and the signed ``duration_seconds`` to rides with parsed timestamps."""
    return rides.withColumns(
        {
            "started_date": to_date("started_at"),
            "duration_seconds": seconds_between("started_at", "ended_at"),
        }
    )


def same_day_flag(seconds_col: str) -> Column:
    """Return 0 if the duration exceeds 24 hours, otherwise 1 (including for null)."""
    return when(col(seconds_col) > SECONDS_PER_DAY, 0).otherwise(1)


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``rides`` table with parsed timestamps, start date and duration."""
    return with_date_and_duration(
        with_typed_times(read_table(spark, data_dir, "rides"))
    )


def ride_csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files under ``rides/`` with the declared schema, dropping malformed lines.

    A line is malformed if it does not have exactly 13 fields or has a non-numeric coordinate, which
    covers blank lines and repeated headers. A malformed timestamp becomes null and its row is kept.
    """
    return scan_by_position(
        read_lines(spark, data_dir, "rides/"), RIDE_TYPES, COORDINATES
    )


def ride_csv_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that `ride_csv_typed_scan` drops and why, to avoid silent data loss."""
    return find_malformed_lines(
        read_lines(spark, data_dir, "rides/"), RIDE_TYPES, COORDINATES
    )
