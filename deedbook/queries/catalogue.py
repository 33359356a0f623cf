"""Query lookup by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from deedbook.queries import (
    dashboard,
    loading,
    market,
    models,
    properties,
    quality,
    snapshot,
    streams,
)

_MODULES = (loading, snapshot, dashboard, quality, market, properties, models, streams)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries whose only required arguments are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and _needs_only_inputs(function)
    }


def get_sql_definitions() -> dict[str, str]:
    """Return the reference SQL for each query that has it. The SQL assumes the query's default parameters."""
    return {
        name: sql
        for name, query in get_all_queries().items()
        if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
    }


def _needs_only_inputs(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
