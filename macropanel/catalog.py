"""Registry of named queries, with reference SQL defining the expected results for most of them.

A query is a public function taking `(spark, data_dir)` in a subpackage's `queries` module. It runs
a job over the input tables in `data_dir` and returns the result. Any files it writes go to a new
directory under `spark.checkpoint.dir`.

Each subpackage's `sql` directory contains DuckDB reference implementations, written for clarity
rather than scale. The tests validate the Spark jobs against them.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "operators",
    "sinks",
    "plans",
    "streaming",
    "monitoring",
    "analysis",
    "models",
)
_INCLUDE = re.compile(r"^ *-- include (\w+)\.(\w+)$", re.MULTILINE)


def queries() -> dict[str, Query]:
    registry = {}
    for package in _PACKAGES:
        module = import_module(f"macropanel.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                registry[name] = function
    return registry


def load_expected_sql() -> dict[str, str]:
    """Load the available DuckDB reference SQL by query name. It reads views named after the input tables."""
    return {
        file.name.removesuffix(".sql"): expand_includes(file.read_text("utf-8"))
        for package in _PACKAGES
        for file in _get_sql_folder(package).iterdir()
        if not file.name.startswith("_")
    }


def expand_includes(statement: str) -> str:
    """Replace each `-- include package.name` line with that file from the package's `sql` directory."""

    def resolve_include(match: re.Match) -> str:
        return expand_includes(
            _get_sql_folder(match[1]).joinpath(f"{match[2]}.sql").read_text("utf-8")
        )

    return _INCLUDE.sub(resolve_include, statement)


def _get_sql_folder(package: str):
    return resources.files(f"macropanel.{package}").joinpath("sql")
