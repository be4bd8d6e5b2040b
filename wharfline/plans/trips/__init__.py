"""Jobs for bike trips in the legacy schema."""

from wharfline.plans.trips.exploration import (
    age_duration_frequency,
    longest_trip_per_age,
    shortest_distinct_durations,
    station_trips_in_date_windows,
    trip_column_profile,
    trip_overview,
    trip_value_frequencies,
)
from wharfline.plans.trips.history import both_layouts_monthly_report
from wharfline.plans.trips.reports import (
    ages_of_longest_and_shortest_trips,
    top_start_station_per_month,
    top_three_stations_last_two_weeks,
    trip_avg_duration_by_gender,
    trip_avg_duration_per_day,
    trips_per_day,
)
from wharfline.plans.trips.zipped import trip_reports_job, zip_trip_layouts_union

__all__ = [
    "age_duration_frequency",
    "ages_of_longest_and_shortest_trips",
    "both_layouts_monthly_report",
    "longest_trip_per_age",
    "shortest_distinct_durations",
    "station_trips_in_date_windows",
    "top_start_station_per_month",
    "top_three_stations_last_two_weeks",
    "trip_avg_duration_by_gender",
    "trip_avg_duration_per_day",
    "trip_column_profile",
    "trip_overview",
    "trip_reports_job",
    "trip_value_frequencies",
    "trips_per_day",
    "zip_trip_layouts_union",
]
