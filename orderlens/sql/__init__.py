"""Reference statements in DuckDB SQL for queries whose result SQL can state exactly.

Each ``NAME.sql`` reads the cleaned lines as ``cleaned`` (``cleaned_lines.sql`` over the raw
``order_lines`` table); ``reference_sql(NAME)`` returns one self-contained statement.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return "\n".join(line for line in f.read().splitlines() if not line.lstrip().startswith("--"))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and f != "cleaned_lines.sql")


def cleaned_lines_sql() -> str:
    return _read("cleaned_lines")


def reference_sql(name: str) -> str:
    body = _read(name).strip().rstrip(";")
    cleaned = cleaned_lines_sql().strip().rstrip(";")
    if body.upper().startswith("WITH "):
        return f"WITH cleaned AS ({cleaned}),\n{body[5:]}"
    return f"WITH cleaned AS ({cleaned})\n{body}"
