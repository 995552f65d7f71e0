"""End-to-end jobs over a dataset, each a function `(spark, data_dir) -> DataFrame`.

`data_dir` is read-only and holds the Parquet tables listed in `sources.dataset`. Plans that write
data create a new store under `spark.checkpoint.dir` and return the results read back from it.
Keyword argument defaults define the standard run.

`sql/` contains independent DuckDB SQL reference implementations used by the tests.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def get_plans_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans, keyed by function name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(__path__)
        if info.name not in ("defaults", "sql")
    ]
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in module_names
    ]
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
