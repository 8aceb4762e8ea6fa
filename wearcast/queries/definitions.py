"""Reference SQL for the queries, used to verify their results on a small copy of the data.

The statements use DuckDB's dialect and favour clarity over scalability. A statement declares its
dependencies with a line such as ``-- uses: first, second``.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """List the queries that have reference SQL, excluding underscore-prefixed shared CTEs."""
    names = (file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())
    return sorted(name for name in names if not name.startswith("_"))


def load_sql_definition(name: str) -> str:
    """Return the SQL for ``name``, with its transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
