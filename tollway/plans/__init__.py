"""End-to-end queries: DataFrame in, DataFrame out, plus table-level runners.

Each ``run_*`` function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the query's DataFrame. The
``sql/`` folder holds the same queries written in plain SQL over the tables,
used to check the Spark plans.
"""

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def query_sql(name: str) -> str:
    """Plain-SQL statement of query ``name`` over tables registered by name."""
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def query_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
