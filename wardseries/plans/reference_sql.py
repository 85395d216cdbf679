"""Reference SQL for the report queries, kept as ``.sql`` files in ``plans/sql``.

Each file states, in plain DuckDB/ANSI SQL over the stored tables (registered
as views under their table names), what the job of the same name returns. The
tests run both and compare; the SQL is written independently of the Spark plan
so the two do not share a mistake. ``{name}`` in a file stands for the query of
that name.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def sql_text(name: str) -> str:
    """The reference SQL of job ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return re.sub(r"\{(\w+)\}", lambda part: f"({sql_text(part[1])})", f.read())


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
