"""Registry of named queries: the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_PACKAGES = ("plans", "operators", "sources", "reports", "models", "streaming")


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return queries by name. Each takes a session and input directory and returns a DataFrame."""
    modules = [
        import_module(f"haulbook.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
