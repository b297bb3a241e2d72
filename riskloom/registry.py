"""Registry of jobs that can be run by name from the command line."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOB_PACKAGES = ("riskloom.plans", "riskloom.streaming")

_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, data_dir)`` as a job under its own name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import the job modules and return all batch and streaming jobs, keyed by name."""
    for package in JOB_PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_jobs.items()))
