"""DuckDB statements that state the expected result of the jobs SQL can express.

Each ``cardlake/plans/<job>.sql`` reads the landing tables as views named
after them (``txn_feed``, ``card_snap``, ...) and returns the job's rows. The
tests compare every such job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans"

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
