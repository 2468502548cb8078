"""DuckDB reference queries, one ``<query>.sql`` per job, over tables registered under their names."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference query of one job."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_queries() -> dict[str, str]:
    """Every reference query, keyed by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
