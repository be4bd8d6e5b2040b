"""Jobs that land and inspect downloaded zip archives."""

from wharfline.plans.archives.landing import archive_landing_job, zip_top_level_extract

__all__ = [
    "archive_landing_job",
    "zip_top_level_extract",
]
