"""Registry of named queries used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    behaviour,
    dashboard,
    estimates,
    inventory,
    loading,
    modelling,
    quality,
    streams,
    supply_chain,
    updates,
    warehouse,
)

_MODULES = (
    loading,
    modelling,
    supply_chain,
    inventory,
    dashboard,
    quality,
    behaviour,
    warehouse,
    updates,
    streams,
    estimates,
)


class NamedQuery(NamedTuple):
    """A ``(spark, data_dir)`` query function with its description and optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    duckdb_sql: str | None


def named_queries() -> dict[str, NamedQuery]:
    """Return each public function in the query modules with its ``*_SQL`` constant, if any."""
    return {
        name: NamedQuery(
            func, inspect.getdoc(func), getattr(module, f"{name.upper()}_SQL", None)
        )
        for module in _MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and name[0] != "_"
    }
