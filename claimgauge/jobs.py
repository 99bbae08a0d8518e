"""Job discovery.

A job is a public function that requires only ``spark`` and ``source_dir`` and returns a DataFrame.
New jobs are automatically exposed on the command line and covered by the shared job tests.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("datasets", "plans", "reports", "operators", "quality", "models")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (import_module(f"claimgauge.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(import_module(module.name), inspect.isfunction)
            jobs |= {
                name: member
                for name, member in members
                if member.__module__ == module.name and _is_job(member)
            }
    return jobs


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "source_dir"] and not function.__name__.startswith("_")
