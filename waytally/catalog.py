"""Discover the library's jobs and load the reference SQL that defines their expected output."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = ("waytally.streaming", "waytally.plans", "waytally.models")

Jobs = dict[str, Callable[..., DataFrame]]


def jobs() -> Jobs:
    """Return all traffic jobs, keyed by name."""
    jobs_by_name = {}
    for package in JOB_PACKAGES:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            jobs_by_name |= discover_jobs(importlib.import_module(module_info.name))
    return jobs_by_name


def discover_jobs(module: ModuleType) -> Jobs:
    """Return a module's jobs by name: its public functions that take `(spark, data_dir)` and return a DataFrame."""
    jobs_by_name = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        has_job_parameters = list(signature.parameters)[:2] == ["spark", "data_dir"]
        is_local_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if (
            is_local_public
            and has_job_parameters
            and signature.return_annotation == "DataFrame"
        ):
            jobs_by_name[name] = function
    return jobs_by_name


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB reference queries that compute each job's output from the input tables, keyed by job name.

    They are not written to scale. Each is in the `sql` folder next to its job and may use views in `shared_views.sql`.
    """
    views_sql = (files("waytally") / "shared_views.sql").read_text()
    sql_dirs = [
        sql_dir
        for package in JOB_PACKAGES
        if (sql_dir := files(package) / "sql").is_dir()
    ]
    return {
        path.name.removesuffix(
            ".sql"
        ): f"{views_sql}SELECT * FROM (\n{path.read_text()})"
        for sql_dir in sql_dirs
        for path in sorted(sql_dir.iterdir(), key=lambda path: path.name)
    }
