"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierhouse import jobs, models, reports
from tierhouse.sources.archive import Source

Job = Callable[[SparkSession, Source], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public job, report and model functions whose first parameters are `(spark, source)`, by name."""
    jobs_by_name = {}
    for package in (jobs, reports, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "source"]
                if (
                    has_job_signature
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs_by_name[name] = function
    return jobs_by_name
