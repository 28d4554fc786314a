"""Reference DuckDB SQL for the named queries, over the same input tables.

The SQL favors clarity over scalability, and the tests compare each query with its reference. A
statement can select from another statement, or from a file in ``sql/parts``, by name.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def build_sql(name: str) -> str:
    """Build a query's SQL, including its transitive dependencies as CTEs."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in (_SQL_DIR, _SQL_DIR / "parts")
        for file in folder.iterdir()
        if file.is_file()
    }
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[current])
        dependencies[current] = [table for table in tables if table in sql_by_name]
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
