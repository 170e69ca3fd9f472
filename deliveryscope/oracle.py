"""Reference SQL of the queries that plain SQL can state, for testing.

Each ``.sql`` file beside an operator module states, in DuckDB SQL over the
stored tables registered as views under their own names, what one query
returns.  The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "operators" / "sql"


def all_sql() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
