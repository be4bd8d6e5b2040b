"""Ride duration reports: daily totals, outliers and percentiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    isnotnull,
    lit,
    percentile_approx,
    substring,
    to_date,
)

from wharfline.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR
from wharfline.operators.shaping import filter_without_pushdown
from wharfline.plans.rides.records import (
    read_rides,
    same_day_flag,
    with_date_and_duration,
    with_typed_times,
)
from wharfline.sinks.reports import write_parquet
from wharfline.sources.tables import read_table
from wharfline.storage import get_job_folder

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def daily_totals(rides: DataFrame) -> DataFrame:
    """Aggregate ride count and total duration per start ``date``.

    ``same_day`` is 0 if the total exceeds 24 hours.
    """
    totals = rides.groupBy(col("started_date").alias("date")).agg(
        count("*").alias("ride_count"),
        F.sum("duration_seconds").alias("total_duration_seconds"),
    )
    return totals.withColumn("same_day", same_day_flag("total_duration_seconds"))


def daily_ride_duration_flag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each day's total ride duration and 24-hour flag to Parquet, and read them back.

    The flag applies to the daily total, so any busy day gets 0. Use `overlong_rides` to check
    individual rides.
    """
    folder = get_job_folder(spark, "daily_ride_duration_flag", data_dir, output_dir)
    return write_parquet(
        daily_totals(read_rides(spark, data_dir)).drop("ride_count"), folder
    )


def overlong_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides that last longer than 24 hours."""
    # These rides end on a later date, so prefiltering on the date prefix avoids parsing most rows.
    ends_on_later_date = substring("ended_at", 1, 10) > substring("started_at", 1, 10)
    candidates = read_table(spark, data_dir, "rides").filter(ends_on_later_date)
    rides = with_date_and_duration(with_typed_times(candidates))
    seconds = col("duration_seconds")
    return filter_without_pushdown(rides, seconds > SECONDS_PER_DAY).select(
        "ride_id",
        "started_at",
        "ended_at",
        seconds,
        (seconds / SECONDS_PER_HOUR).alias("duration_hours"),
        _days_spanned(),
    )


def ride_day_span_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by calendar days between start and end, to surface invalid end dates.

    A short ride across midnight spans 1 day. Rides with a malformed timestamp have a null span.
    """
    return (
        read_rides(spark, data_dir)
        .groupBy(_days_spanned())
        .agg(count("*").alias("rides"))
    )


def rides_with_day_span(
    spark: SparkSession, data_dir: str, days: int | None = None
) -> DataFrame:
    """Return the rides that span exactly `days` calendar days, defaulting to the maximum span."""
    output_cols = ["ride_id", "start_station_id", "started_at", "ended_at"]
    spans = read_rides(spark, data_dir).select(*output_cols, _days_spanned())
    target_span = (
        spans.select(F.max("days_spanned")).scalar() if days is None else lit(days)
    )
    return filter_without_pushdown(spans, col("days_spanned") == target_span)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ride duration per start station.

    Unlike the mean, these are robust to extreme outliers. Each estimate is an observed duration
    with a rank error of at most 0.1 percent of the station's rides.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "duration_seconds", [*quantiles.values()], PERCENTILE_ACCURACY
    )
    valid_rides = filter_without_pushdown(
        read_rides(spark, data_dir), isnotnull("duration_seconds")
    )
    return valid_rides.groupBy("start_station_id").agg(
        count("*").alias("rides"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def _days_spanned() -> Column:
    return date_diff(to_date("ended_at"), "started_date").alias("days_spanned")
