"""Jobs that enrich and analyze daily disk drive health reports."""

from wharfline.plans.drives.enrichment import (
    drive_capacity_buckets,
    drive_capacity_rank_in_brand,
    drive_enrichment_job,
    drive_file_lineage,
    drive_primary_key,
    drive_rank_frequency,
    drive_storage_ranking,
)
from wharfline.plans.drives.failures import (
    drive_failure_rate_by_model,
    drive_failure_risk_model,
)

__all__ = [
    "drive_capacity_buckets",
    "drive_capacity_rank_in_brand",
    "drive_enrichment_job",
    "drive_failure_rate_by_model",
    "drive_failure_risk_model",
    "drive_file_lineage",
    "drive_primary_key",
    "drive_rank_frequency",
    "drive_storage_ranking",
]
