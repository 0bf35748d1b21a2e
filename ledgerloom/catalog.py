"""Registry of reports, jobs, streams and models, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from ledgerloom import jobs, models, plans, streaming


@cache
def commands() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions whose first two parameters are ``spark`` and ``source``."""
    registry = {}
    for package in (plans, jobs, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                leading_params = list(inspect.signature(function).parameters)[:2]
                if is_public and leading_params == ["spark", "source"]:
                    registry[name] = function
    return dict(sorted(registry.items()))
