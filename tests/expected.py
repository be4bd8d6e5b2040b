"""Jobs that can be validated against equivalent SQL or a brute-force reference implementation."""

import json

from pyspark.sql import DataFrame

from tests.brute_force import archives, csv_files, documents, stations, web
from wharfline.jobs import discover_jobs, get_equivalent_sql

BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (archives, csv_files, documents, stations, web)
    for name in discover_jobs()
    if hasattr(module, name)
}
EXACT_JOBS = [
    name
    for name, job in discover_jobs().items()
    if name in BRUTE_FORCE or get_equivalent_sql(job)
]
