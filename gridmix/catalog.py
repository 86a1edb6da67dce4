"""Registry of jobs and their reference SQL queries.

A job is a public function in a ``jobs`` module. If its result can be expressed in SQL, the adjacent
``sql`` directory holds a DuckDB query of the same name, and the tests compare the two. A
``-- uses: a, b`` directive includes ``a.sql`` and ``b.sql`` as CTEs with those names.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "generation",
    "sites",
    "weather",
    "sources",
    "models",
    "streaming",
)


def _get_public_functions(*module_names: str) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in map(import_module, module_names)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes a SparkSession, the input directory, then options."""
    return _get_public_functions(
        *[f"gridmix.{package}.jobs" for package in JOB_PACKAGES]
    )


def get_study_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, using the fixed dates in ``gridmix.study`` instead of the current time."""
    return jobs() | _get_public_functions("gridmix.study")


def get_sql_definitions() -> dict[str, str]:
    """Return a self-contained DuckDB query for each job in ``get_study_jobs`` that has one."""
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        deps = re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", queries[name], re.MULTILINE))
        )
        return [resolved for dep in deps for resolved in resolve_dependencies(dep)] + [
            name
        ]

    def build_query(name: str) -> str:
        ctes = [
            f"{dep} AS (\n{queries[dep]})"
            for dep in dict.fromkeys(resolve_dependencies(name))
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in jobs() if name in queries}
