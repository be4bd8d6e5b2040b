"""Exploratory analysis of trips: date windows, rider ages, frequencies and column profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    dayofmonth,
    grouping,
    isnotnull,
    last_day,
    weekofyear,
    when,
    zeroifnull,
)

from wharfline.functions.dates import age_on, date_literal
from wharfline.functions.parsing import parse_grouped_decimal
from wharfline.operators.profiling import describe_columns, value_frequencies
from wharfline.operators.ranking import (
    asc_nulls_last,
    desc_with_tiebreakers,
    top_n_lists,
    top_n,
)
from wharfline.operators.shaping import filter_without_pushdown
from wharfline.plans.trips.records import prepare_trips, read_trips
from wharfline.sources.tables import read_table


def station_trips_in_date_windows(
    spark: SparkSession, data_dir: str, today: str = "2019-12-15", week: int = 23
) -> DataFrame:
    """Count each station's trips in three date windows.

    The windows are: from 14 days before `today` onward, from then through `today`, and after ISO
    `week`. `today` is never read from the system clock, so reruns are deterministic.
    """
    end_date = date_literal(today)
    date = col("date")
    start_date = date_sub(end_date, 14)
    valid_trips = filter_without_pushdown(read_trips(spark, data_dir), date.isNotNull())
    return valid_trips.groupBy("from_station_name").agg(
        count_if(date >= start_date).alias("since_trips"),
        count_if(date.between(start_date, end_date)).alias("between_trips"),
        count_if(weekofyear(date) > week).alias("after_week_trips"),
    )


def longest_trip_per_age(
    spark: SparkSession, data_dir: str, today: str = "2019-12-31"
) -> DataFrame:
    """Find the longest trip for each of the ten youngest and ten oldest rider ages as of `today`.

    Only the birth year is available, so birthdays are assumed to be 1 January. Implausible ages
    are deliberately kept, since the report is meant to surface them.
    """
    trips = _ages_and_durations(read_trips(spark, data_dir), today)
    max_durations = trips.groupBy("age").agg(F.max("trip_duration").alias("longest"))
    rankings = top_n_lists(
        max_durations,
        10,
        youngest=asc_nulls_last("age"),
        oldest=desc_with_tiebreakers("age"),
    )
    return rankings.drop("rank")


def age_duration_frequency(
    spark: SparkSession, data_dir: str, today: str = "2019-12-31"
) -> DataFrame:
    """Count trips per rider age and duration, for the ten longest and ten shortest pairs."""
    trips = _ages_and_durations(read_trips(spark, data_dir), today)
    return top_n_lists(
        trips.groupBy("age", "trip_duration").count(),
        10,
        longest=desc_with_tiebreakers("trip_duration", "age"),
        shortest=asc_nulls_last("trip_duration", "age"),
    )


def shortest_distinct_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten shortest distinct durations, which reveal the minimum duration cutoff."""
    valid_trips = filter_without_pushdown(
        read_trips(spark, data_dir), isnotnull("trip_duration")
    )
    return top_n(
        valid_trips.select("trip_duration").distinct(),
        asc_nulls_last("trip_duration"),
        10,
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of every trip column.

    The duration is parsed as a number first, since as a string "90" would sort after "1,000".
    """
    trips = read_table(spark, data_dir, "trips")
    return describe_columns(
        trips.withColumn("tripduration", parse_grouped_decimal("tripduration"))
    )


def trip_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of user type, gender, birth year, start station and day of the month."""
    start_day = dayofmonth("date").alias("start_day")
    trips = read_trips(spark, data_dir)
    return value_frequencies(
        trips.select("usertype", "gender", "birthyear", "from_station_name", start_day)
    )


def trip_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the trips in one row: rows, distinct rows, stations, months and busiest station.

    Null counts as a distinct station and a distinct month. The table is scanned once.
    """
    raw = read_table(spark, data_dir, "trips")
    distinct_trips = prepare_trips(raw.groupBy(*raw.columns).count())
    keys = ["from_station_id", "month_end", "from_station_name"]
    groups = (
        distinct_trips.withColumn("month_end", last_day("date"))
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            *((grouping(key) == 0).alias(f"by_{key}") for key in keys),
            F.sum("count").alias("rows"),
            count("*").alias("different"),
            F.sum(when(isnotnull("trip_id"), col("count")).otherwise(0)).alias(
                "identified"
            ),
        )
    )
    by_month = col("by_month_end")
    by_name = col("by_from_station_name")
    return groups.agg(
        zeroifnull(F.sum(when(by_month, col("rows")))).alias("trips"),
        zeroifnull(F.sum(when(by_month, col("different")))).alias("distinct_rows"),
        count_if("by_from_station_id").alias("stations"),
        count_if(by_month).alias("month_ends"),
        F.max("month_end").alias("last_month_end"),
        F.max(when(by_name, col("identified"))).alias("busiest_station_trips"),
    )


def _ages_and_durations(trips: DataFrame, today: str) -> DataFrame:
    trips_with_age = trips.select(
        age_on(date_literal(today), "birthyear").alias("age"), "trip_duration"
    )
    return filter_without_pushdown(
        trips_with_age, isnotnull("age") & isnotnull("trip_duration")
    )
