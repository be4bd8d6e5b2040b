"""Trip jobs that read directly from zip archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, isnotnull

from wharfline.concurrency import run_concurrently
from wharfline.functions.parsing import parse_as, parse_grouped_decimal
from wharfline.operators.shaping import filter_without_pushdown
from wharfline.plans.rides.records import RIDE_TYPES
from wharfline.plans.trips import reports
from wharfline.plans.trips.records import prepare_trips
from wharfline.sinks.reports import (
    write_csv,
    write_parquet,
    write_report,
    write_single_csv,
)
from wharfline.sources.archives import (
    PROVENANCE,
    csv_blocks,
    csv_records,
    only_problems,
    only_records,
    read_archives,
    rename_headers,
)
from wharfline.sources.tables import column_types
from wharfline.storage import checkpointed, get_job_folder, staged

# Maps source column names to their names in the unified schema.
LAYOUT_COLUMN_MAPPING = {
    "ride_id": "trip_id",
    "started_at": "start_time",
    "ended_at": "end_time",
    "tripduration": "trip_duration",
}
# Input columns for the reports. trip_id is a string so that trips with non-numeric IDs still count.
REPORT_INPUT_TYPES = {
    "trip_id": "string",
    "start_time": "string",
    "tripduration": "string",
    "from_station_name": "string",
    "gender": "string",
    "birthyear": "int",
}


def combine_layouts(archives: DataFrame) -> DataFrame:
    """Combine zipped trips in the legacy and current layouts, keeping all columns from both."""
    source_types = column_types("trips") | RIDE_TYPES
    types = {
        LAYOUT_COLUMN_MAPPING.get(name, name): data_type
        for name, data_type in source_types.items()
    }
    records = only_records(
        csv_records(rename_headers(csv_blocks(archives), LAYOUT_COLUMN_MAPPING), types)
    )
    return records.withColumn("trip_duration", parse_grouped_decimal("trip_duration"))


def zip_trip_layouts_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write zipped trips in both layouts to one Parquet table and return its main columns.

    Equivalent columns are unified using `LAYOUT_COLUMN_MAPPING`. Columns missing from a layout
    are null for its rows.
    """
    folder = get_job_folder(spark, "zip_trip_layouts_union", data_dir, output_dir)
    combined = write_parquet(
        combine_layouts(read_archives(spark, data_dir, "trips")), folder
    )
    return combined.select(
        *PROVENANCE,
        *LAYOUT_COLUMN_MAPPING.values(),
        "from_station_name",
        "start_station_name",
        "usertype",
        "member_casual",
        "gender",
    )


def trip_reports_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the legacy-layout trips from their archives once and write all seven CSV reports.

    Archives that are unreadable or contain no CSV are listed in ``skipped_archives``. Returns the
    metrics from both daily reports in one DataFrame.
    """
    folder = get_job_folder(spark, "trip_reports_job", data_dir, output_dir)
    blocks = csv_blocks(read_archives(spark, data_dir))
    legacy_blocks = filter_without_pushdown(
        blocks, isnotnull("problem") | array_contains("header", "tripduration")
    )
    prepared_df = prepare_trips(csv_records(legacy_blocks, REPORT_INPUT_TYPES))
    staged_df = staged(prepared_df.drop("member", "other_columns", "tripduration"))
    trips = only_records(staged_df)
    trips_with_bigint_id = trips.withColumn("trip_id", parse_as("trip_id", "bigint"))

    def write_daily_reports() -> DataFrame:
        daily_df = checkpointed(reports.daily_metrics(trips))
        write_single_csv(
            daily_df.drop("total_trips"), f"{folder}/trip_avg_duration_per_day"
        )
        write_single_csv(daily_df.drop("avg_trip_duration"), f"{folder}/trips_per_day")
        return daily_df

    monthly_top_stations = reports.busiest_station_per_month(trips)
    recent_top_stations = reports.busiest_stations_of_last_days(trips)
    duration_by_gender = reports.duration_by_gender(trips)
    sort_columns = ["date", "rank"]
    extremes_folder = f"{folder}/ages_of_longest_and_shortest_trips"
    daily_df, *_ = run_concurrently(
        spark,
        write_daily_reports,
        lambda: write_report(
            monthly_top_stations, f"{folder}/top_start_station_per_month"
        ),
        lambda: write_report(
            recent_top_stations,
            f"{folder}/top_three_stations_last_two_weeks",
            sort_columns,
        ),
        lambda: write_report(
            duration_by_gender, f"{folder}/trip_avg_duration_by_gender"
        ),
        lambda: reports.write_extreme_trips(trips_with_bigint_id, extremes_folder),
        lambda: write_csv(only_problems(staged_df), f"{folder}/skipped_archives"),
    )
    return daily_df
