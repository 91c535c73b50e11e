"""Reference SQL for the queries, in DuckDB's dialect, used to test the Spark plans.

``feed_cleaning.sql`` states the cleaning of ``order_feed`` into
``clean_transactions`` (and the latest ledger state as ``ledger_latest``) as
a chain of common table expressions. Each ``<query>.sql`` file holds the
rest of one query: optional further expressions, each starting with a
comma, then the final SELECT. ``reference_sql(name)`` joins the two into
one statement over the tables ``order_feed``, ``landed_files`` and
``run_ledger``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent
PRELUDE = "feed_cleaning"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    query = (SQL_DIR / f"{name}.sql").read_text()
    return f"{prelude}\n{query}"
