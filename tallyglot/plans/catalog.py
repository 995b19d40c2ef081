"""Discover the predefined queries and look them up by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tallyglot import plans


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every function in this package whose first parameters are ``spark`` and ``data_dir``."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            parameters = list(inspect.signature(function).parameters)
            if function.__module__ == module.name and parameters[:2] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return queries
