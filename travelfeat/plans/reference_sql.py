"""DuckDB SQL that states what several jobs return, over views named after the
input tables. Each ``sql/<job>.sql`` file sits beside the jobs and is used by
the test-suite as an independent statement of the job's result."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
