"""Registry of named queries and the reference SQL that defines their expected results.

A query is a public function ``(spark, data_dir)`` in a package's ``queries`` module. Next to that
module, ``sql/NAME.sql`` computes the same result in DuckDB, written for clarity rather than scale.
A statement may read the tables in a data folder and the statements named on its ``-- uses:`` line.
"""

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "operators",
    "sources",
    "sinks",
    "crawl",
    "audit",
    "mining",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (
        import_module(f"{__package__}.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def statements() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by name."""
    folders = (
        resources.files(f"{__package__}.{package}") / "sql" for package in PACKAGES
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }


def statement_steps(name: str) -> dict[str, str]:
    """Return the statement ``name`` and its transitive dependencies in topological order."""
    sql_by_name = statements()
    dependencies, pending = {}, [name]
    while pending:
        statement = pending.pop()
        uses_match = re.search(r"^-- uses: (.+)$", sql_by_name[statement], re.MULTILINE)
        dependencies[statement] = uses_match[1].split(", ") if uses_match else []
        pending += [dep for dep in dependencies[statement] if dep not in dependencies]
    return {
        step: sql_by_name[step]
        for step in TopologicalSorter(dependencies).static_order()
    }


def expected_sql(name: str) -> str:
    """Build a self-contained DuckDB query for ``name``, with its dependencies as CTEs."""
    ctes = (f"{step} AS (\n{sql})" for step, sql in statement_steps(name).items())
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
