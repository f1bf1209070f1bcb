"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

The statements are stored in ``sql/``, and the tests compare query results against them. A statement can reference
the input tables by name, as well as any other statements listed on its ``-- uses:`` line.
"""

from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")
_DEPENDENCY_PREFIX = "-- uses:"


def load_definition(name: str) -> str:
    """Return the named SQL statement with all its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = (
        dep
        for line in sql.splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
        for dep in line.removeprefix(_DEPENDENCY_PREFIX).split()
    )
    return {
        cte_name: cte_sql
        for dep in dependencies
        for cte_name, cte_sql in _steps(dep).items()
    } | {name: sql}
