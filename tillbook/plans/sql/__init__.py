"""DuckDB reference SQL defining the expected query results, written independently of the Spark code.

Each ``<query>.sql`` is a single ``SELECT`` over the raw tables. It may also reference other queries and the
shared steps in ``steps/`` by name; ``build_statement`` prepends those dependencies as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in _SQL_DIR.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = (
        table
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _texts()[name])
        if table in _texts()
    )
    return [
        *(
            cte
            for dependency in dependencies
            for cte in _resolve_dependencies(dependency)
        ),
        name,
    ]


def build_statement(name: str) -> str:
    """Build a query's full SQL statement. Running it requires the raw tables as views with matching names."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_texts()[cte]}\n)"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
