"""Daily and weekly ride counts, with week-over-week comparisons.

Rows are not deduplicated. Rides with an invalid start time are grouped under a null date and
excluded from weekly aggregates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, struct, weekofyear

from wharfline.concurrency import run_concurrently
from wharfline.functions.dates import iso_weekday, iso_year, week_start
from wharfline.operators.shaping import filter_without_pushdown
from wharfline.operators.time_series import lag_one_week
from wharfline.plans.rides.records import (
    read_rides,
    ride_csv_typed_scan,
    with_date_and_duration,
)
from wharfline.sinks.reports import write_report, write_single_csv
from wharfline.storage import checkpointed, get_job_folder


def daily_counts(rides: DataFrame) -> DataFrame:
    """Return the ``count`` of rides per ``started_date``."""
    return rides.groupBy("started_date").count()


def weekly_statistics(daily: DataFrame, by_year: bool = False) -> DataFrame:
    """Return one row with the average, maximum and minimum weekly total of `daily_counts`.

    The same ISO week number is combined across years unless `by_year` is set.
    """
    week = week_start("started_date") if by_year else weekofyear("started_date")
    valid_daily = filter_without_pushdown(daily, isnotnull("started_date"))
    weekly = valid_daily.groupBy(week).agg(F.sum("count").alias("rides"))
    return weekly.agg(
        avg("rides").alias("average_rides"),
        F.max("rides").alias("max_rides"),
        F.min("rides").alias("min_rides"),
    )


def with_week_over_week(counts: DataFrame, *partition_cols: str) -> DataFrame:
    """Rename each day's ``count`` to ``ride_count`` and compare it with seven days earlier."""
    return (
        counts.withColumnRenamed("count", "ride_count")
        .withColumn(
            "last_week_ride_count",
            lag_one_week("ride_count", "started_date", partition_cols),
        )
        .withColumn(
            "diff_vs_last_week", col("ride_count") - col("last_week_ride_count")
        )
    )


def weekday_comparison(daily: DataFrame) -> DataFrame:
    """Add the ISO weekday and the week-over-week change to `daily_counts`."""
    weekday = iso_weekday("started_date").alias("day_of_week")
    return with_week_over_week(daily.select("started_date", weekday, "count"))


def rides_per_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily ride counts to a single CSV file."""
    folder = get_job_folder(spark, "rides_per_day", data_dir, output_dir)
    return write_report(daily_counts(read_rides(spark, data_dir)), folder)


def weekly_ride_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_year: bool = False,
) -> DataFrame:
    """Write the average, maximum and minimum weekly ride count to a single CSV file.

    The same ISO week number is combined across years unless `by_year` is set. Partial weeks are
    included; weeks without rides are not.
    """
    folder = get_job_folder(spark, "weekly_ride_stats", data_dir, output_dir)
    daily = daily_counts(read_rides(spark, data_dir))
    return write_report(weekly_statistics(daily, by_year), folder)


def rides_vs_last_week(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the week-over-week change in daily ride counts to a single CSV file.

    The change is null if the same day of the previous week had no rides, so an outage is not
    mistaken for growth.
    """
    folder = get_job_folder(spark, "rides_vs_last_week", data_dir, output_dir)
    return write_report(
        weekday_comparison(daily_counts(read_rides(spark, data_dir))), folder
    )


def rides_per_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides with a non-null ID and days with rides per ISO year and week."""
    daily = (
        read_rides(spark, data_dir)
        .groupBy("started_date")
        .agg(count("ride_id").alias("ids"))
    )
    valid_daily = filter_without_pushdown(daily, isnotnull("started_date"))
    return valid_daily.groupBy(
        week_start("started_date").alias("week_start"),
        iso_year("started_date").alias("iso_year"),
        weekofyear("started_date").alias("iso_week"),
    ).agg(
        F.sum("ids").alias("ride_count"),
        count("*").cast("int").alias("days_with_rides"),
    )


def ride_counts_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the ride CSV files once and write the daily, weekly and week-over-week reports.

    Returns the week-over-week report with the weekly statistics on every row.
    """
    folder = get_job_folder(spark, "ride_counts_job", data_dir, output_dir)
    rides = with_date_and_duration(ride_csv_typed_scan(spark, data_dir))
    daily = checkpointed(daily_counts(rides))
    _, weekly, comparison = run_concurrently(
        spark,
        lambda: write_single_csv(daily, f"{folder}/rides_per_day"),
        lambda: write_report(weekly_statistics(daily), f"{folder}/weekly_ride_stats"),
        lambda: write_report(weekday_comparison(daily), f"{folder}/rides_vs_last_week"),
    )
    statistics = weekly.select(struct("*")).scalar()
    return comparison.withColumn("weekly", statistics).select(
        *comparison.columns, "weekly.*"
    )
