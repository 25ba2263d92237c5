"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file beside this module computes one query over the input
tables registered as views under their own names.  A file may use other
reference queries as named inputs; its first line lists them
(``-- uses: staged_sales, dominant_region``) and ``composed`` inlines them as
common table expressions, so every composed text is self-contained.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(os.path.abspath(__file__))


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def composed(name: str) -> str:
    """The query's SQL with every named input inlined as a CTE, dependencies first."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(sql_text(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    if not order:
        return sql_text(name)
    ctes = ",\n".join(f"{dep} AS (\n{sql_text(dep)}\n)" for dep in order)
    body = "\n".join(ln for ln in sql_text(name).splitlines()
                     if not ln.lstrip().startswith("--")).lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
