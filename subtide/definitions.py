"""Reference SQL definitions of job outputs, written for DuckDB.

Each ``<name>.sql`` file next to an operator defines the expected result, favoring clarity over
scalability. It references raw tables by name and declares dependencies on other definitions in ``-- uses:`` lines.
Tests compare every job against its definition; the jobs themselves never run this SQL.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    lines = re.findall(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = [dep for line in lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            upstream
            for dep in direct_deps
            for upstream in (*_resolve_dependencies(dep), dep)
        )
    )


def build_definition_query(name: str) -> str:
    """Build a self-contained query for a definition, inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
