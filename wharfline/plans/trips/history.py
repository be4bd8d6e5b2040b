"""Full-history reporting across the legacy trip schema and the current ride schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, trunc, try_divide, when

from wharfline.operators.shaping import filter_without_pushdown
from wharfline.plans.rides.records import read_rides
from wharfline.plans.trips.records import read_trips


def both_layouts_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report journey count, average duration and the top non-null start station per calendar month.

    Stations are matched by name because the two schemas use different IDs. Trips have a duration
    column; ride durations are derived from the start and end timestamps.
    """
    trips = read_trips(spark, data_dir).select(
        "date", "from_station_name", "trip_duration"
    )
    rides = read_rides(spark, data_dir).select(
        "started_date", "start_station_name", col("duration_seconds").cast("double")
    )
    journeys = trips.union(rides).toDF("date", "station", "duration")
    station_totals = journeys.groupBy(
        trunc("date", "month").alias("month_start"), "station"
    ).agg(
        count("*").alias("journeys"),
        F.sum("duration").alias("seconds"),
        count("duration").alias("timed"),
    )
    sort_key = struct((-col("journeys")).alias("order"), "station", "journeys")
    top_station = F.min(when(isnotnull("station"), sort_key))
    return (
        filter_without_pushdown(station_totals, isnotnull("month_start"))
        .groupBy("month_start")
        .agg(
            F.sum("journeys").alias("journeys"),
            try_divide(F.sum("seconds"), F.sum("timed")).alias("avg_duration"),
            top_station["station"].alias("top_station"),
            top_station["journeys"].alias("top_station_journeys"),
        )
    )
