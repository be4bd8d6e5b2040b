"""Gzip manifests and the text files they list."""

from wharfline.plans.manifests.text_files import manifest_entry_audit, manifest_text_job

__all__ = ["manifest_entry_audit", "manifest_text_job"]
