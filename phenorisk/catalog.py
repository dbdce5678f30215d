"""Registry of entry points, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

PACKAGES = ("phenorisk.jobs", "phenorisk.queries", "phenorisk.streaming")


@cache
def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in ``PACKAGES`` whose first two parameters are ``spark`` and ``data_dir``."""
    registry = {}
    for package in map(importlib.import_module, PACKAGES):
        for submodule in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(submodule.name), inspect.isfunction
            ):
                is_public_api = (
                    function.__module__ == submodule.name and not name.startswith("_")
                )
                if is_public_api and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    registry[name] = function
    return registry
