"""Reference SQL statements for validating query results against DuckDB.

Each query's statement is stored in ``sql/<query>.sql`` in its package. It references landed tables by
name, and can reference the result of another statement by that statement's name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by its own name."""
    direct_dependencies = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _read_sql(name))
        if table in _SQL_FILES
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dependency
                    for table in direct_dependencies
                    for dependency in _resolve_dependencies(table)
                ),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Build a query's full SQL statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
