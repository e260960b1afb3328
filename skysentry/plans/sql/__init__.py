"""Reference SQL (DuckDB dialect) stating what some queries return, for tests."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL file ``<name>.sql`` of this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
