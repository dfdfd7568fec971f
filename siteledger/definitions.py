"""Reference SQL for each result, written independently of the Spark code and tested against it.

Each definition is in the ``sql`` directory of the package that computes the result. Queries use
the DuckDB dialect and read views named after the input tables. An ``{other_result}`` placeholder
references another definition.

Exact rounding uses integer arithmetic. For positive ``m``, ``n / m`` rounded half away from zero to
one decimal place is ``(20 * n + sign(n) * m) // (2 * m) / 10``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_sql_definitions() -> list[str]:
    return list(_SQL_FILES)


def definition(name: str) -> str:
    """Return the SQL for the named result, with referenced definitions inlined as subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{definition(match[1])})", template
    )
