"""Runnable queries and jobs over a folder of tables.

Every function takes ``(spark, table_dir, **parameters)``; reports return a
DataFrame, jobs write tables under the session's shared work folder and return
the written result read back.
"""

import os


def reference_sql(name: str) -> str:
    """SQL text (DuckDB dialect) stating what report ``name`` returns, used in tests."""
    path = os.path.join(os.path.dirname(__file__), "sql", f"{name}.sql")
    with open(path, encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    folder = os.path.join(os.path.dirname(__file__), "sql")
    return sorted(n[:-4] for n in os.listdir(folder) if n.endswith(".sql"))
