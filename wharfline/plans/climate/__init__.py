"""Jobs that load and analyze hourly readings from climate files."""

from wharfline.plans.climate.readings import climate_readings_load_job
from wharfline.plans.climate.temperatures import (
    hottest_readings_per_file,
    rides_and_temperature_per_day,
)

__all__ = [
    "climate_readings_load_job",
    "hottest_readings_per_file",
    "rides_and_temperature_per_day",
]
