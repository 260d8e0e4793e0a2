"""Predefined queries: each reads its tables from a directory and returns one DataFrame.

All take ``(spark, data_dir)``. Additional parameters have defaults, except the ids in
:mod:`~marquee.queries.lookups`. Queries that write take an ``output`` directory, which defaults
to a new path under the cluster's shared directory.

``sql/`` holds DuckDB SQL reference implementations of most queries, which the tests compare against.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name: the public functions defined in this package's public modules."""
    module_names = (
        info.name for info in pkgutil.iter_modules(__path__) if info.name[0] != "_"
    )
    modules = (import_module(f"{__name__}.{name}") for name in module_names)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Models, estimates and queries with no unique result do not."""
    return resources.files(__name__).joinpath(f"sql/{name}.sql").is_file()


def sql_for(name: str) -> str:
    """Return a query's reference SQL, expanding each ``{{other}}`` placeholder to ``other.sql`` as a subquery."""
    template = (
        resources.files(__name__)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{sql_for(match[1])})", template
    )
