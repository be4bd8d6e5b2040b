"""Jobs that profile the loaded tables."""

from wharfline.plans.catalog.inventory import (
    column_report,
    table_inventory,
    table_samples,
)

__all__ = ["column_report", "table_inventory", "table_samples"]
