"""Discover jobs: public functions in ``plans`` and ``streaming`` that take ``spark`` first."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages
from types import ModuleType

from pyspark.sql import DataFrame

from tillworks import plans, streaming

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return public functions defined in ``module`` that take ``spark`` first, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
    }


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs
