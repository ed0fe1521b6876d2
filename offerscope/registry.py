"""The ready-made queries by name. Each is a function of a session and a data folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "collection",
    "cleaning",
    "plans",
    "dashboard",
    "market",
    "models",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """The public functions of a package's ``queries`` module."""
    module = import_module(f"{__package__}.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """The queries of all packages."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
