"""Job registry. A job is a function that takes a SparkSession and paths and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("tablewright.plans", "tablewright.streaming")
DEFAULT_SEED = 20

_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job, exposing its parameters as options."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


def load_reference_sql(function: Job) -> str | None:
    """Load a job's DuckDB reference query from ``<job>.sql`` next to its module. Return None if it is missing."""
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
