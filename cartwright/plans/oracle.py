"""Reference SQL for the reports, as plain SQL over the landed tables.

Each ``sql/<report>.sql`` states what one report returns, written independently of the Spark
code, for engines that register the landed tables as views under their own names. The tests
run it with DuckDB and compare the rows with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def report_sql(name: str) -> str:
    """The reference SQL text of one report."""
    return resources.files("cartwright.plans").joinpath("sql", f"{name}.sql").read_text()


def reports_with_sql() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files("cartwright.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
