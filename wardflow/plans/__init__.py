"""Batch jobs: silver cleaning, gold marts, audit reports and finance views.

``plans/sql`` holds, for many jobs, a plain SQL statement over the raw tables (registered as
views under their table names) that states what the job returns; the test suite runs it on
DuckDB and compares the results with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
