"""Registry of the jobs and services that can be run by name."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("tidemart.plans", "tidemart.streaming", "tidemart.models")

_JOBS: dict[str, Job] = {}
_SERVICES: dict[str, Callable] = {}


def job(function: Job) -> Job:
    """Register a ``(spark, data_dir, **options)`` function as a job under its own name."""
    _JOBS[function.__name__] = function
    return function


def service(function: Callable) -> Callable:
    """Register a ``start_<name>(spark, ...)`` function as a service whose streaming queries run until stopped."""
    _SERVICES[function.__name__.removeprefix("start_")] = function
    return function


def get_jobs() -> dict[str, Job]:
    _import_job_modules()
    return dict(sorted(_JOBS.items()))


def get_services() -> dict[str, Callable]:
    _import_job_modules()
    return dict(sorted(_SERVICES.items()))


def _import_job_modules() -> None:
    for package in JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        ):
            import_module(module.name)
