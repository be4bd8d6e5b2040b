"""Discover jobs by name and load their equivalent SQL files."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from wharfline import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs exported by `wharfline.plans` subpackages and `wharfline.streaming`."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [
        *(importlib.import_module(info.name) for info in module_infos),
        streaming,
    ]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job with default parameters, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
