"""Named queries. Each takes a session and a data directory, runs operators or jobs, and returns a DataFrame.

A query that runs a job creates new tables for it in the shared scratch directory and returns the job's output.
Each module has a companion ``_sql`` module with equivalent DuckDB SQL, where possible, as a reference for tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_MODULES = ("catalog", "intake", "reports", "search", "analysis", "streams")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
