"""Look up the built-in queries and their SQL statements by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from milkshed.queries import (
    diagnostics,
    editions,
    maintenance,
    model_search,
    production,
    reports,
    saved_models,
    series,
    weekly,
    workbooks,
)

QUERY_MODULES = (
    workbooks,
    editions,
    series,
    diagnostics,
    production,
    model_search,
    saved_models,
    reports,
    maintenance,
    weekly,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_statements() -> dict[str, str]:
    """Return each query's DuckDB SQL, if ``<module>_sql`` defines it under the uppercased name."""
    statements = {}
    for name, query in get_all_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and hasattr(
            import_module(sql_module_name), name.upper()
        ):
            statements[name] = getattr(import_module(sql_module_name), name.upper())
    return statements
