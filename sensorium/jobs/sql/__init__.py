"""Reference SQL (DuckDB dialect) that states what a job returns, one file per job.

The tables are expected as views under their own names.  Instants are compared
as TIMESTAMPTZ and converted to UTC wall time only for calendar arithmetic, so
the statements do not depend on the DuckDB session's time zone.  Tests run each
statement next to the Spark job and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
