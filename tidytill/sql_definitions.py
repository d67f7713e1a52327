"""Reference SQL definitions for validating query results against a second engine.

Each query is defined by the DuckDB statement in ``sql/<query name>.sql`` next to its module. The
statement reads the data directory's tables through views of the same names. A ``-- uses: a, b``
directive declares dependencies on other SQL files in this package, which are prepended as CTEs.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_sql_definition(query: Callable) -> str | None:
    """Return self-contained SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    _collect_dependencies(statement, ctes)
    if not ctes:
        return statement
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"


def _collect_dependencies(statement: str, ctes: dict[str, str]) -> None:
    """Recursively add a statement's dependencies to ``ctes`` in topological order.

    ``file AS alias`` sets the CTE name, so that shared SQL can run against different inputs.
    """
    for directive in _USES_PATTERN.findall(statement):
        for dependency in directive.split(", "):
            file_stem, _, alias = dependency.partition(" AS ")
            if (alias or file_stem) not in ctes:
                (path,) = _PACKAGE_DIR.glob(f"**/sql/{file_stem}.sql")
                body = path.read_text(encoding="utf-8")
                _collect_dependencies(body, ctes)
                ctes[alias or file_stem] = body
