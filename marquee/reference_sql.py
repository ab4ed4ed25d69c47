"""Reference SQL for the queries whose result plain SQL can state.

Each query's statement lives in a ``.sql`` file beside the operator that
computes it, written for DuckDB over views named after the stored tables.
Statements may use the shared views of ``operators/split_views.sql``.
"""

from __future__ import annotations

from importlib import resources

_SHARED = "split_views"


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str, package: str = "marquee.operators") -> str:
    """The complete statement for query ``name`` with the shared views prepended."""
    body = "\n".join(
        line for line in _read(package, name).splitlines() if not line.startswith("--")
    ).strip().rstrip(";")
    shared = _read("marquee.operators", _SHARED).strip()
    shared = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    if body[:5].upper() == "WITH ":
        return f"WITH {shared},\n{body[5:]}"
    return f"WITH {shared}\n{body}"


def available(package: str = "marquee.operators") -> list[str]:
    """Names of the queries with a reference statement in ``package``."""
    return sorted(
        p.name[:-4]
        for p in resources.files(package).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] != _SHARED
    )
