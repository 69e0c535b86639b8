"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test the
Spark jobs over the same tables registered as views under their names.

Files named ``<job>.sql`` may use ``{snapshots}``, which expands to the shared
definition of de-duplicated crawl snapshots (``_snapshots.sql``; the query then
reads the CTE ``snap``), and ``{feed}``, the parsed feed payloads (``_feed.sql``,
CTE ``feed``)."""
from __future__ import annotations

from importlib import resources

_HERE = resources.files(__name__)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in _HERE.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    body = (_HERE / f"{name}.sql").read_text()
    for part in ("snapshots", "feed", "items", "runfiles", "fresh", "day", "latest"):
        if "{" + part + "}" in body:
            body = body.replace("{" + part + "}", (_HERE / f"_{part}.sql").read_text().strip())
    return body
