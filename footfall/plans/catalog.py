"""Discover the built-in jobs and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from footfall import plans

Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first two parameters are `spark` and `data_dir`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from every module in this package, sorted by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))
