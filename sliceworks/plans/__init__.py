"""Job definitions, grouped by domain.

A job is a function ``(spark, data_dir, ...) -> DataFrame`` in the ``jobs`` module of a domain package. It
reads its inputs from ``data_dir``. Jobs that write data also take ``work_dir``: pass the same directory
again to resume an interrupted run, or omit it to create a new one under the shared directory.

If a job's result can be expressed in SQL, a DuckDB reference query is stored next to its module as
``<job name>.sql``. The tests compare the results of the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    )
    modules = (
        importlib.import_module(f"{__name__}.{package}.jobs") for package in packages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for a job with default parameters, or None if it has none."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
