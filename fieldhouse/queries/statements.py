"""Reference DuckDB SQL queries over the input tables, used to verify the Spark jobs' results.

Each statement is a file in the `sql` folder next to the code it verifies. It can reference other
statements by file name, declaring them in a `-- uses: ...` line. The jobs never run these queries.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent


def build_statement(name: str) -> str:
    """Build the SQL for the named statement, with its dependencies as materialized CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{_read_sql_file(step)})" for step in _steps(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> list[str]:
    deps = " ".join(
        re.findall(r"^-- uses: (.*)$", _read_sql_file(name), re.MULTILINE)
    ).split()
    return list(dict.fromkeys([*(step for dep in deps for step in _steps(dep)), name]))


@cache
def _read_sql_file(name: str) -> str:
    [path] = _PACKAGE.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
