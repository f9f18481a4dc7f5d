"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file holds one SELECT over the raw tables (registered
as views under their table names) or over earlier layers, with a
``-- depends:`` line naming those layers.  ``reference_sql(name)`` inlines
the dependencies as CTEs in data-dependency order.  The test-suite runs the
same job in Spark and compares the results.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    m = re.search(r"^--\s*depends:(.*)$", text, re.M)
    deps = [d.strip() for d in (m.group(1).split(",") if m else []) if d.strip()]
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()
    return deps, body


def _order(name: str, seen: list[str]) -> None:
    deps, _ = _read(name)
    for d in deps:
        if d not in seen:
            _order(d, seen)
            seen.append(d)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` with its layers inlined as CTEs."""
    layers: list[str] = []
    _order(name, layers)
    _, body = _read(name)
    if not layers:
        return body
    ctes = ",\n".join(f"{layer} AS (\n{_read(layer)[1]}\n)" for layer in layers)
    if body.lstrip().upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS result"
    return f"WITH {ctes}\n{body}"
