"""Catalog of named queries: functions that take a session and a folder and return a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "ingest",
    "streaming",
    "models",
    "plans",
    "analytics",
    "quality",
    "monitoring",
    "lifecycle",
)


def get_area_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in an area's ``queries`` module, keyed by name."""
    module = import_module(f"skyledger.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
