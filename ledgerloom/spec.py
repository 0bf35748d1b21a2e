"""Reference DuckDB SQL for each query, used as a specification in tests.

The statements live in the ``sql`` directory next to the code they describe. They favor clarity
over performance, and read from the input tables and the shared CTEs in ``ledgerloom/sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_spec_names() -> list[str]:
    """Return the names of the queries that have a SQL specification."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_spec_sql(name: str) -> str:
    """Load a query's reference SQL, including the shared CTEs it depends on."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return prepend_shared_ctes(path.read_text(encoding="utf-8"))


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that the statement references, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            path = _PACKAGE_DIR / "sql" / f"{name}.sql"
            if name not in ctes and path.exists():
                body = path.read_text(encoding="utf-8")
                collect_ctes(body)
                ctes[name] = body

    collect_ctes(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
