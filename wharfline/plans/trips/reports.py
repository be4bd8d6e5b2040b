"""Standard trip reports: volume, duration, top stations and rider ages.

Rows are not deduplicated, names are matched exactly, and null dates or names form their own group.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, isnotnull, month, year

from wharfline.operators.ranking import (
    first_per_group,
    asc_nulls_last,
    desc_with_tiebreakers,
    top_n_lists,
    top_n_per_group,
)
from wharfline.operators.shaping import filter_without_pushdown
from wharfline.plans.trips.records import read_trips
from wharfline.sinks.reports import write_report, write_single_csv
from wharfline.storage import checkpointed, get_job_folder


def mean_duration() -> Column:
    """Return the mean of the non-null durations, rounded half up to one decimal place."""
    # Round twice so floating-point summation error cannot change how an exact half is rounded.
    return F.round(F.round(avg("trip_duration"), 9), 1)


def daily_metrics(trips: DataFrame) -> DataFrame:
    """Return the count of trips with a non-null ID and the mean duration per start date."""
    return trips.groupBy("date").agg(
        count("trip_id").alias("total_trips"),
        mean_duration().alias("avg_trip_duration"),
    )


def busiest_station_per_month(trips: DataFrame, by_year: bool = False) -> DataFrame:
    """Return the busiest start station per month number, or per year and month if `by_year`."""
    period_cols = {"year": year("date")} if by_year else {}
    period_cols["month"] = month("date")
    counts = (
        trips.withColumns(period_cols)
        .groupBy(*period_cols, "from_station_name")
        .count()
    )
    return first_per_group(
        counts, list(period_cols), desc_with_tiebreakers("count", "from_station_name")
    )


def busiest_stations_of_last_days(
    trips: DataFrame, days: int = 14, n: int = 3
) -> DataFrame:
    """Return the top `n` start stations per day for the `days` days ending at the latest trip."""
    start_date = trips.select(date_sub(F.max("date"), days - 1).cast("string")).scalar()
    # Well-formed timestamp strings sort chronologically, so the scan can skip older files unparsed.
    recent = filter_without_pushdown(
        trips.filter(col("start_time") >= start_date), isnotnull("date")
    )
    counts = recent.groupBy("date", "from_station_name").count()
    return top_n_per_group(
        counts, ["date"], desc_with_tiebreakers("count", "from_station_name"), n
    )


def duration_by_gender(trips: DataFrame) -> DataFrame:
    """Return the mean duration per raw ``gender`` value."""
    return trips.groupBy("gender").agg(mean_duration().alias("average"))


def extreme_trips(trips: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` ``longest`` and ``shortest`` trips with the rider's age in the trip's year."""
    age = (year("date") - col("birthyear").cast("bigint")).try_cast("int")
    trips_with_age = trips.select("trip_id", age.alias("age"), "trip_duration")
    return top_n_lists(
        filter_without_pushdown(
            trips_with_age, isnotnull("age") & isnotnull("trip_duration")
        ),
        n,
        longest=desc_with_tiebreakers("trip_duration", "trip_id", "age"),
        shortest=asc_nulls_last("trip_duration", "trip_id", "age"),
    )


def write_extreme_trips(trips: DataFrame, folder: str) -> DataFrame:
    """Write each ranking from `extreme_trips` to its own CSV report, and return both."""
    rankings = checkpointed(extreme_trips(trips))
    for name in ("longest", "shortest"):
        write_single_csv(
            rankings.filter(col("list") == name), f"{folder}/{name}", ["rank"]
        )
    return rankings


def trip_avg_duration_per_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the average trip duration per day to a single CSV file.

    The average is in seconds, rounded to one decimal place. Outliers are included.
    """
    folder = get_job_folder(spark, "trip_avg_duration_per_day", data_dir, output_dir)
    return write_report(
        daily_metrics(read_trips(spark, data_dir)).drop("total_trips"), folder
    )


def trips_per_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily count of trips with a non-null ID to a single CSV file."""
    folder = get_job_folder(spark, "trips_per_day", data_dir, output_dir)
    report = daily_metrics(read_trips(spark, data_dir)).drop("avg_trip_duration")
    return write_report(report, folder)


def top_start_station_per_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_year: bool = False,
) -> DataFrame:
    """Write the most popular start station per month to a single CSV file.

    The same month is combined across years unless `by_year` is set.
    """
    folder = get_job_folder(spark, "top_start_station_per_month", data_dir, output_dir)
    return write_report(
        busiest_station_per_month(read_trips(spark, data_dir), by_year), folder
    )


def top_three_stations_last_two_weeks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top three start stations per day for the last two weeks to a single CSV file.

    The window ends on the latest start date in the data, not today. Ties are broken by station
    name, ascending.
    """
    folder = get_job_folder(
        spark, "top_three_stations_last_two_weeks", data_dir, output_dir
    )
    report = busiest_stations_of_last_days(read_trips(spark, data_dir))
    return write_report(report, folder, ["date", "rank"])


def trip_avg_duration_by_gender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the average trip duration per gender to a single CSV file."""
    folder = get_job_folder(spark, "trip_avg_duration_by_gender", data_dir, output_dir)
    return write_report(duration_by_gender(read_trips(spark, data_dir)), folder)


def ages_of_longest_and_shortest_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rider ages for the ten longest and ten shortest trips to two CSV files.

    Trips with a null age or duration are excluded. Ties are broken by trip ID, ascending.
    """
    folder = get_job_folder(
        spark, "ages_of_longest_and_shortest_trips", data_dir, output_dir
    )
    return write_extreme_trips(read_trips(spark, data_dir), folder)
