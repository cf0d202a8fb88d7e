"""Reference SQL for the queries, in DuckDB's dialect over views named after the input tables.

The definitions favour readability over scalability, and the tests compare query results against
them. A definition can declare dependencies on other definitions in a `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def build_sql_definition(name: str) -> str:
    """Build a standalone SQL statement for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _load_with_dependencies(dependency)
    return ctes | {name: sql}
