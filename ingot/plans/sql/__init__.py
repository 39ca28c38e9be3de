"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file is a complete query over the tables registered as
views under their own names.  Files that build on the first-load warehouse
start with ``-- uses: <prelude>``; the shared common-table expressions of
that prelude (``warehouse.sql``, ``activity.sql``, ``replay.sql``) are put in
front of them.  The test suite runs each file in
DuckDB and compares the result with the Spark query.
"""

from __future__ import annotations

from importlib import resources

_PRELUDES = ("warehouse", "activity", "replay")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """Full SQL text of reference query ``name``."""
    body = _read(name)
    first = body.lstrip().splitlines()[0] if body.strip() else ""
    if first.startswith("-- uses:"):
        prelude = first.split(":", 1)[1].strip()
        return load(prelude) + "\n" + body
    return body


def reference_sql() -> dict[str, str]:
    """Every reference query, by query name."""
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                   if p.name.endswith(".sql") and p.name[:-4] not in _PRELUDES)
    return {n: load(n) for n in names}
