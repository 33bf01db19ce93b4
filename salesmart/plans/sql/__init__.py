"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

Each ``<query>.sql`` file is a standalone SELECT over the raw tables, registered
as views under their own names. Shared steps (the clean tables, the star schema)
are CTE fragments in ``ctes/``; a file names the fragments it needs on a first
line ``-- uses: a, b``, and :func:`reference_sql` expands them in dependency
order. The SQL is written independently of the Spark jobs and serves as their
test oracle; it uses a fixed run clock equal to ``salesmart.settings.AS_OF``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


def _read(path: Path) -> tuple[list[str], str]:
    text = path.read_text()
    uses: list[str] = []
    lines = text.splitlines()
    if lines and lines[0].startswith("-- uses:"):
        uses = [u.strip() for u in lines[0][len("-- uses:"):].split(",") if u.strip()]
        text = "\n".join(lines[1:])
    return uses, text.strip().rstrip(";")


def _collect(name: str, seen: list[str]) -> None:
    uses, _ = _read(_HERE / "ctes" / f"{name}.sql")
    for dep in uses:
        _collect(dep, seen)
    if name not in seen:
        seen.append(name)


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


@cache
def reference_sql(name: str) -> str:
    """The expanded reference SQL of one query."""
    uses, body = _read(_HERE / f"{name}.sql")
    order: list[str] = []
    for dep in uses:
        _collect(dep, order)
    if not order:
        return body
    ctes = ",\n".join(_read(_HERE / "ctes" / f"{n}.sql")[1] for n in order)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
