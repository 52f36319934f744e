"""Reference implementations of the named queries in plain SQL for DuckDB.

Each ``sql/<result>.sql`` file sits next to the Spark code that computes the same result. The SQL
favours clarity over scalability and queries views named after the vault's tables; the tests
compare the two implementations. A ``-- uses: a, b`` directive declares other SQL files to include
as CTEs. An ``-- again: a`` directive inlines another file's full statement, so that it runs against
tables redefined by the enclosing query.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_results() -> list[str]:
    """Return the sorted names of the results that have a SQL implementation."""
    return sorted(_SQL_FILES)


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named result."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a file and its transitive dependencies by name, in topological order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            dependencies |= _resolve_sql_dependencies(dependency)
    return dependencies | {
        name: re.sub(r"-- again: (\w+)", lambda match: build_sql(match[1]), sql)
    }
