"""Reference SQL definitions of the queries, for validating results on a single machine with DuckDB.

Each definition lives in the ``sql`` directory of its query's package and is written for clarity rather than scale.
Definitions expect the tables to be registered as views with the same names, and work in any session time zone. A
definition can declare dependencies on others with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the named definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
