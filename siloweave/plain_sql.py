"""Load the reference DuckDB SQL that defines each query's expected result.

Each package stores its statements in its ``sql`` directory, and the tests compare their results
with the Spark jobs. A statement can include one from ``siloweave.plans`` as ``${name}``.
"""

from collections.abc import Callable
from importlib.resources import files
from string import Template


def load_sql(package: str, name: str) -> str:
    """Load the SQL statement ``name`` from a package, expanding placeholders into subqueries."""
    template = Template(_get_sql_path(package, name).read_text(encoding="utf-8"))
    subqueries = {
        key: f"({load_sql('siloweave.plans', key)})"
        for key in template.get_identifiers()
    }
    return template.substitute(subqueries)


def load_sql_for_query(query: Callable) -> str | None:
    """Load the SQL named after a query function, or return None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    name = query.__name__
    return (
        load_sql(package, name)
        if package and _get_sql_path(package, name).is_file()
        else None
    )


def _get_sql_path(package: str, name: str):
    return files(package) / "sql" / f"{name}.sql"
