"""Reference SQL of the named queries, for checking them with another engine.

Each ``sql/<name>.sql`` file states, in plain SQL over the warehouse tables
(registered as views under their table names), what the query of the same
name returns, with the same default parameters.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """{query name: SQL text} for every query that has reference SQL."""
    out = {}
    if os.path.isdir(SQL_DIR):
        for f in sorted(os.listdir(SQL_DIR)):
            if f.endswith(".sql"):
                with open(os.path.join(SQL_DIR, f)) as fh:
                    out[f[:-4]] = fh.read()
    return out
