"""Jobs over a folder of input tables.

Each public function takes ``(spark, folder)``, reads the tables it needs
from ``<folder>/<table>.parquet`` and returns the job's result DataFrame.
Reference SQL (for DuckDB, over the same tables registered as views)
lives in ``.sql`` files beside these modules and is read with
``reference_sql(name)``; the tests compare each job with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_INCLUDE = "-- include: "


def reference_sql(name: str) -> str:
    """The DuckDB query stating what job ``name`` returns.

    A file may start with ``-- include: other`` lines; each included file
    defines a common table expression of that name, and they are prefixed
    as a ``WITH`` clause.
    """
    text = (_SQL_DIR / f"{name}.sql").read_text()
    lines = text.splitlines()
    includes = [ln[len(_INCLUDE):].strip() for ln in lines if ln.startswith(_INCLUDE)]
    body = "\n".join(ln for ln in lines if not ln.startswith(_INCLUDE))
    if not includes:
        return body
    ctes = []
    seen: set[str] = set()

    def add(n: str) -> None:
        if n in seen:
            return
        sub = (_SQL_DIR / f"{n}.cte.sql").read_text().splitlines()
        for dep in [ln[len(_INCLUDE):].strip() for ln in sub if ln.startswith(_INCLUDE)]:
            add(dep)
        seen.add(n)
        ctes.append(f"{n} AS (\n" + "\n".join(ln for ln in sub if not ln.startswith(_INCLUDE)) + "\n)")

    for n in includes:
        add(n)
    return "WITH " + ",\n".join(ctes) + "\n" + body


def available_sql() -> list[str]:
    """Names of jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.name.endswith(".cte.sql"))
