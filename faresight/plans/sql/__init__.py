"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the
tests to check the Spark plans.  Each file is named for what it computes and
reads the input tables as views under their table names."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
