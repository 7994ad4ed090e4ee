"""SQL (DuckDB dialect) stating what some reports return, used to test them.

Each file is named for the query it states and reads the input tables as views
named after them (project_base, pa_pages, run_log, etl_control). Parameters are
the fixed values of `fundwise.jobs` (run time 2027-01-01, calendar through
2028-12-31, k = 10).
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
