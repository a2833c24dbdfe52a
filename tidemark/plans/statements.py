"""SQL statements, one file per query in ``plans/sql``, stating each result in plain SQL.

The statements use DuckDB's dialect over views named like the input tables.
Tests run them next to the Spark jobs and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    root = resources.files("tidemark.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    return resources.files("tidemark.plans").joinpath("sql", f"{name}.sql").read_text()
