"""Plain-SQL statements of the jobs' results, used by the tests as an independent check.

Each ``NAME.sql`` states in plain SQL (DuckDB dialect, over the tables registered as views
under their own names) what job ``NAME`` returns. A query that reads the relation
``clean_readings`` gets the clean-readings query as a common table expression.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)

# Derived relations a query may read, each defined by its own SQL file, in dependency order.
_DERIVED = ("clean_readings", "weather", "horizon_hits", "validation_rows")


def available() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))


def _raw(name: str) -> str:
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        path = os.path.join(_HERE, f"_{name}.sql")
    with open(path, encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def load(name: str) -> str:
    """The full, self-contained SQL of job ``name``."""
    body = _strip_comments(_raw(name))
    ctes: list[tuple[str, str]] = []

    def need(text: str, own: str) -> None:
        for dep in _DERIVED:
            if dep != own and re.search(rf"\b{dep}\b", text) and dep not in [c[0] for c in ctes]:
                dep_sql = _strip_comments(_raw(dep))
                need(dep_sql, dep)
                ctes.append((dep, dep_sql))

    need(body, name)
    if not ctes:
        return body
    prefix = ",\n".join(f"{n} AS (\n{s}\n)" for n, s in ctes)
    if re.match(r"(?is)^with\s", body):
        return f"WITH {prefix},\n{body[4:].lstrip()}"
    return f"WITH {prefix}\n{body}"
