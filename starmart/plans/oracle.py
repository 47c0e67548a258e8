"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, over the landed tables registered as views under their
own names, what the query of the same name returns. The SQL is written for DuckDB and serves as an
independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("starmart.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
