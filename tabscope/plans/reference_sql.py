"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file ``sql/<job>.sql`` computes the same rows as the job of that name
over views named after the source's tables; the tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
