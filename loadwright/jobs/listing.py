"""Discovery of built-in jobs for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadwright import jobs

type Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's public functions with the signature ``(spark, data_dir)``, keyed by ``module.function``."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        if module_info.name.endswith("_sql"):
            continue
        module = importlib.import_module(f"{jobs.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                jobs_by_name[f"{module_info.name}.{name}"] = function
    return jobs_by_name
