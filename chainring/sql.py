"""DuckDB reference queries used to cross-check job results.

Each query is stored next to its job as ``<result>.sql``. It can read the input tables and the results
of any queries it declares as dependencies in a ``-- needs:`` line.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def get_query_names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_load_sql_files())


def build_query(query_name: str) -> str:
    """Build a self-contained query for ``query_name``, with its transitive dependencies as CTEs."""
    sql_by_name = _load_sql_files()
    dependencies: dict[str, list[str]] = {}
    pending = [query_name]
    while pending:
        name = pending.pop()
        dependencies[name] = [
            dep
            for line in _DEPENDENCY_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in dependencies[name] if dep not in dependencies]
    ctes = ",\n".join(
        f"{name} AS (\n{sql_by_name[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {query_name}"
