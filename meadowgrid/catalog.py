"""Query discovery. A query is a public function that takes ``spark`` and ``data_dir`` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from meadowgrid import models, plans, streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries in the ``streaming``, ``plans`` and ``models`` packages, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (streaming, plans, models)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
