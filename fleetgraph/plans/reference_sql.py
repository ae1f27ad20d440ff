"""Reference SQL for the jobs that a plain SQL query can state.

Each ``sql/<job>.sql`` file computes what the job of the same name returns, over views named
like the tables; it is written for DuckDB and the tests compare the Spark job against it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
