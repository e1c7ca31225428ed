"""SQL statements of some jobs' results, for DuckDB over the same tables.

Each ``sql/<job>.sql`` file states what one job returns, written independently of the Spark
plan. A file may use another file's statement as a sub-query by naming it ``(__<job>__)``.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    """The self-contained SQL of one job, with referenced statements expanded."""
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        text = fh.read()
    return re.sub(r"__([a-z0-9_]+)__", lambda m: load(m.group(1)), text)


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
