"""Discovery of named queries: the public functions in each package's `queries` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "ingest",
    "models",
    "insights",
    "quality",
    "matching",
    "streaming",
    "learning",
)


def get_named_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and the input directory."""
    modules = [
        importlib.import_module(f"larder.{package}.queries") for package in PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query) and query.__module__ == module.__name__
        if not name.startswith("_")
    }
