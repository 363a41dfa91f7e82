"""Discovery of named queries and their reference definitions in DuckDB SQL.

A definition can declare dependencies on other definitions with a `-- uses: a, b` line and reference them as tables.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from latebell import plans

Query = Callable[[SparkSession, str], DataFrame]


def _list_topic_packages() -> list[str]:
    return [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module_info.ispkg
    ]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the `queries` modules, keyed by name."""
    modules = [
        importlib.import_module(f"{package}.queries")
        for package in _list_topic_packages()
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, str]:
    entries = (
        entry
        for package in _list_topic_packages()
        for entry in files(package).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"-- uses: (.+)", sql_files()[name])
    dependencies = [
        dep
        for direct_dep in (uses_match[1].split(", ") if uses_match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return [*dict.fromkeys(dependencies), name]


def sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for query `name` over the source tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
