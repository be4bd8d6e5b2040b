"""HTML directory listings and the files they link to."""

from wharfline.plans.listings.downloads import (
    index_broken_links,
    index_match_max_temperature_job,
    index_minute_matches,
)
from wharfline.plans.listings.scraping import (
    html_table_rows,
    index_csv_links,
    index_listing_rows,
    index_tree_depths,
    page_link_list,
)

__all__ = [
    "html_table_rows",
    "index_broken_links",
    "index_csv_links",
    "index_listing_rows",
    "index_match_max_temperature_job",
    "index_minute_matches",
    "index_tree_depths",
    "page_link_list",
]
