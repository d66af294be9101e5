"""Reference SQL kept beside the jobs: each file states in plain SQL what one job returns.

The statements run on DuckDB over the raw tables registered as views under
their own names, and the test suite compares every job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
