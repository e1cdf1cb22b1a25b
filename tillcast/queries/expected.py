"""Reference SQL for validating query results against DuckDB.

``sql/<query>.sql`` reads the input tables as views of the same name. It may also reference the
CTEs in ``sql/shared``, which define the cleaning rules once for all queries.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def load_expected_sql() -> dict[str, str]:
    """Return a self-contained SQL statement for each query that has a reference SQL file."""
    shared_ctes = _read_sql_files(_SQL_DIR / "shared")
    return {
        name: _prepend_ctes(sql, shared_ctes)
        for name, sql in _read_sql_files(_SQL_DIR).items()
    }


def _read_sql_files(sql_dir: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in sorted(sql_dir.glob("*.sql"))
    }


def _resolve_cte_dependencies(sql: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return the names of the shared CTEs that ``sql`` transitively uses, in dependency order."""
    dependencies = []
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in shared_ctes:
            dependencies += [
                *_resolve_cte_dependencies(shared_ctes[name], shared_ctes),
                name,
            ]
    return list(dict.fromkeys(dependencies))


def _prepend_ctes(sql: str, shared_ctes: dict[str, str]) -> str:
    ctes = [
        f"{name} AS (\n{shared_ctes[name]}\n)"
        for name in _resolve_cte_dependencies(sql, shared_ctes)
    ]
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)"
