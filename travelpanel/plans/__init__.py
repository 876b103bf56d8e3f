"""Jobs: each takes ``(spark, raw_dir)`` and returns a DataFrame.

``raw_dir`` is a folder holding the raw extracts as ``<table>.parquet``.
Some queries also carry a cross-check statement in ``sql/<query>.sql``: an
independent formulation over the same raw tables (registered as views under
their names) that the test suite compares the Spark job with.
"""

from __future__ import annotations

from importlib import resources


def cross_check_sql(name: str) -> str:
    """The cross-check statement of a query, over raw tables named as views."""
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text()


def cross_check_names() -> list[str]:
    """Queries that have a cross-check statement."""
    folder = resources.files(__name__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
