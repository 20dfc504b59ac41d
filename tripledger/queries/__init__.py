"""Query entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a dataset (see ``tripledger.sources.dataset``) and is never modified. Queries that
write tables use a new namespace in the shared directory and return the data read back from it.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "loading",
    "silver",
    "gold",
    "quality",
    "maintenance",
    "reports",
    "audit",
    "streams",
    "models",
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query entry points, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{submodule}")
        for submodule in _QUERY_MODULES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
