"""Reference SQL for the jobs, written for DuckDB over views named after the tables.

Each ``sql/NAME.sql`` file, beside the code of job ``NAME`` (batch jobs in
``doorcount/plans``, continuous jobs in ``doorcount/streaming``), states in
plain SQL what the job returns.  The test suite runs the SQL with DuckDB
over the same Parquet tables and compares it with the Spark job row by row.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("doorcount.plans", "doorcount.streaming")


def _files() -> dict[str, object]:
    found = {}
    for package in PACKAGES:
        folder = resources.files(package) / "sql"
        for path in folder.iterdir():
            if path.name.endswith(".sql"):
                found[path.name[:-4]] = path
    return found


def oracle_names() -> list[str]:
    """Names of the jobs that have a reference SQL file."""
    return sorted(_files())


def oracle_sql(name: str) -> str:
    """Reference SQL of job ``name``."""
    return _files()[name].read_text()
