"""Job discovery and lookup by name, such as `gold.region_totals`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakesmelt import jobs

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return this package's public `(spark, data_dir)` functions, keyed by `module.function`."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        module = importlib.import_module(f"{jobs.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                jobs_by_name[f"{module_info.name}.{name}"] = function
    return jobs_by_name
