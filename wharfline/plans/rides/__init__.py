"""Bike rides that use the newer schema."""

from wharfline.plans.rides.counts import (
    ride_counts_job,
    rides_per_day,
    rides_per_iso_week,
    rides_vs_last_week,
    weekly_ride_stats,
)
from wharfline.plans.rides.duration_model import ride_duration_model
from wharfline.plans.rides.durations import (
    approx_duration_percentiles,
    daily_ride_duration_flag,
    overlong_rides,
    ride_day_span_frequency,
    rides_with_day_span,
)
from wharfline.plans.rides.merge import ride_merge_and_daily_refresh
from wharfline.plans.rides.quality import (
    approx_ride_distinct_counts,
    ride_expectation_report,
    ride_quality_alerts,
    ride_quality_gate_job,
)
from wharfline.plans.rides.records import ride_csv_dropped_lines, ride_csv_typed_scan

__all__ = [
    "approx_duration_percentiles",
    "approx_ride_distinct_counts",
    "daily_ride_duration_flag",
    "overlong_rides",
    "ride_counts_job",
    "ride_csv_dropped_lines",
    "ride_csv_typed_scan",
    "ride_day_span_frequency",
    "ride_duration_model",
    "ride_expectation_report",
    "ride_merge_and_daily_refresh",
    "ride_quality_alerts",
    "ride_quality_gate_job",
    "rides_per_day",
    "rides_per_iso_week",
    "rides_vs_last_week",
    "rides_with_day_span",
    "weekly_ride_stats",
]
