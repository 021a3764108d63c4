"""Registry of command-line jobs and lookup of their equivalent SQL queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
AnyJob = TypeVar("AnyJob", bound=Job)

_JOBS: dict[str, Job] = {}


def job(function: AnyJob) -> AnyJob:
    """Register a function as a job. Its first parameter is the session; the others become command-line options."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    for package in map(import_module, ("martwright.plans", "martwright.streaming")):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_JOBS.items()))


def get_sql_statement(function: Job) -> str | None:
    """Return the DuckDB query over the input tables that is equivalent to the job with default arguments, if any."""
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
