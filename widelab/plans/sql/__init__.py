"""DuckDB SQL stating what some jobs return, over views named after the tables.

Each file is named after the job it describes; tests run the job on Spark
and the SQL on DuckDB over the same Parquet tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
