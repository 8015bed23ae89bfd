"""Reference implementations of the queries in plain DuckDB SQL.

Each file in ``sql`` contains one SELECT that references input tables and other files by name. The SQL favours
readability over performance, uses the queries' default arguments and expects a UTC session. The tests compare
the Spark query results against it.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_definition(name: str) -> bool:
    """Return whether a SQL definition file exists for ``name``."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def prepend_sql_dependencies(query: str) -> str:
    """Return ``query`` with its transitive SQL dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name not in dependencies and has_definition(name):
                definition = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
                resolve_dependencies(definition)
                dependencies[name] = definition

    resolve_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if dependencies else query


def get_sql_definition(name: str) -> str:
    """Return the complete SQL statement for the named query, including its dependencies."""
    return prepend_sql_dependencies(f"SELECT * FROM {name}")
