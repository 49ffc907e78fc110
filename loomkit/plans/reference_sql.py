"""Plain SQL statements of what several jobs return, for cross-checking the Spark plans.

Each ``sql/<job>.sql`` states a job's result over the raw tables registered as
views under their own names, usually in the naive form (self-joins, correlated
subqueries, explicit spines) that the Spark job is designed to avoid.  They run
on any engine with PostgreSQL-like SQL; the tests run them on DuckDB.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference statement of job ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()
