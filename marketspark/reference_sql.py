"""DuckDB reference SQL shipped beside the jobs it describes.

Each ``NAME.sql`` file next to a job module states, in plain SQL over views
named after the tables (``stored_bars``, ``bar_feed`` ...), what the job of the
same name returns. The test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("marketspark.plans", "marketspark.streaming")


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    for pkg in _PACKAGES:
        path = resources.files(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(f"no reference SQL for {name!r}")
