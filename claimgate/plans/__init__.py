"""Jobs and reports.

Most consist of two functions: a source-agnostic DataFrame transformation, and a `(spark, data_dir)` entry point that
runs it on an extract. Jobs that write output use scratch storage and return the written data.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose first parameters are `(spark, data_dir)`, keyed by name."""
    modules = (
        importlib.import_module(mod_info.name)
        for mod_info in pkgutil.walk_packages(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
