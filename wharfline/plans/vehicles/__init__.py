"""Ingestion and reporting jobs for the electric vehicle register."""

from wharfline.plans.vehicles.register import vehicle_csv_to_table, vehicle_reports_job
from wharfline.plans.vehicles.reports import (
    postal_code_vehicle_summary,
    top_three_vehicle_makes,
    top_three_vehicle_models,
    top_vehicle_per_postal_code,
    vehicle_distinct_counts,
    vehicles_per_city,
    vehicles_per_model_year,
)

__all__ = [
    "postal_code_vehicle_summary",
    "top_three_vehicle_makes",
    "top_three_vehicle_models",
    "top_vehicle_per_postal_code",
    "vehicle_csv_to_table",
    "vehicle_distinct_counts",
    "vehicle_reports_job",
    "vehicles_per_city",
    "vehicles_per_model_year",
]
