"""Oracle SQL (DuckDB dialect) stating what each query returns.

Each ``NAME.sql`` file is one SELECT over the input tables
(``statement_files``, ``statement_lines``, ``product_list``) or over other
files of this folder, named in its first line as ``-- uses: a, b``. The tests
run the composed statement in DuckDB and compare it with the Spark result.
Money is held as integer cents, and a rounded quotient ``n / d`` of integers
is written ``sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) / 100``,
which rounds halves away from zero without any floating point.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"--\s*uses:(.*)")


def sql_text(name: str) -> str:
    """The body of ``name.sql``."""
    return (resources.files(__package__) / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all oracle SQL files."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def dependencies(name: str) -> list[str]:
    first = sql_text(name).splitlines()[0]
    m = _USES.match(first)
    return [d.strip() for d in m.group(1).split(",") if d.strip()] if m else []


def composed(name: str) -> str:
    """One statement computing ``name``, with every file it depends on as a CTE."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in dependencies(n):
            visit(d)
        order.append(n)

    visit(name)
    ctes = ",\n".join(f"{n} AS (\n{sql_text(n).strip()}\n)" for n in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"
