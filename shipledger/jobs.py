"""Discover the jobs that can be run by name.

A job is a public function ``job(spark, source, ...)`` that returns a DataFrame. Jobs that write data take
``target`` as their third parameter. All remaining options are keyword parameters with defaults.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "profiling", "quality", "reports", "streaming", "models")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    return {
        job.__name__: job
        for package in JOB_PACKAGES
        for job in _discover_package_jobs(f"shipledger.{package}")
    }


def _discover_package_jobs(package: str) -> list[Job]:
    modules = pkgutil.iter_modules(
        importlib.import_module(package).__path__, f"{package}."
    )
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    ]
