"""Registry of jobs that can be run from the command line."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job[Function: Callable[..., DataFrame]](function: Function) -> Function:
    """Register a function as a job and return it unchanged. It must take a SparkSession, then plain arguments."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import the job modules and return all registered jobs, keyed by name."""
    for package in map(
        importlib.import_module, ("chainring.plans", "chainring.streaming")
    ):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
