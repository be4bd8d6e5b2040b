"""Structured Streaming jobs.

Each job processes all available files and then stops. Rerun it with the same ``output_dir`` to
ingest new files or to resume after a failure. Without an ``output_dir``, it starts from scratch.
"""

from wharfline.streaming.archives import stream_archive_ingest
from wharfline.streaming.drives import stream_drive_state
from wharfline.streaming.rides import (
    stream_daily_ride_totals,
    stream_ride_validation,
    stream_station_hourly_rides,
)

__all__ = [
    "stream_archive_ingest",
    "stream_daily_ride_totals",
    "stream_drive_state",
    "stream_ride_validation",
    "stream_station_hourly_rides",
]
