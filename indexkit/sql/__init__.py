"""DuckDB SQL that states what a query returns, one file per query.

Each ``NAME.sql`` reads the input tables as views named after them. Shared
common table expressions live in ``NAME.cte.sql`` and are included with
``{{NAME}}``. Tests run a query on Spark and its SQL on DuckDB over the same
small tables and compare the rows.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str, parts: dict[str, str], depth: int = 0) -> str:
    if depth > 10:
        raise ValueError("include nesting too deep")
    return _INCLUDE.sub(lambda m: _expand(parts[m.group(1)], parts, depth + 1).strip(), text)


def query_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has a SQL statement."""
    files = {f.name: f.read_text(encoding="utf-8") for f in resources.files(__name__).iterdir() if f.name.endswith(".sql")}
    parts = {n[: -len(".cte.sql")]: t for n, t in files.items() if n.endswith(".cte.sql")}
    return {
        n[: -len(".sql")]: _expand(t, parts)
        for n, t in sorted(files.items())
        if not n.endswith(".cte.sql")
    }
