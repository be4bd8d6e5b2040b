"""Jobs that process directory trees of JSON documents."""

from wharfline.plans.documents.flattening import json_field_census, json_tree_to_csv_job

__all__ = ["json_field_census", "json_tree_to_csv_job"]
