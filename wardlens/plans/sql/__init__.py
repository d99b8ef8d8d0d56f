"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file is a DuckDB statement over the service tables
registered as views under their own names. The test suite runs it beside the
Spark job and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
