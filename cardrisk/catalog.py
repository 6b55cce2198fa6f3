"""Discovery of named queries: public functions taking (spark, data_dir) in each package's query modules."""

import importlib
import importlib.util
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

_PACKAGES = (
    "evaluation",
    "features",
    "investigation",
    "modeling",
    "plans",
    "profiling",
    "streaming",
)
_QUERY_MODULES = [
    f"cardrisk.{package}.{module}"
    for package in _PACKAGES
    for module in ("queries", "steps")
]


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries over the card tables, keyed by name."""
    queries = {}
    for module_name in filter(importlib.util.find_spec, _QUERY_MODULES):
        queries |= get_module_queries(importlib.import_module(module_name))
    return queries
