"""DataFrame-to-DataFrame operators: aggregates, ranks, gaps, trends, risk and ingest rules.

Beside the Python code lie ``<name>.sql`` files: plain SQL over the same
tables (``payments``, ``api_requests``, ``upload_files``, ...) that states
what a result holds.  The test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` beside the operators."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    """Names of all stored SQL statements."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
