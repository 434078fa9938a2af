"""Speed arithmetic and id-list formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_mean(sum_name: str, count_name: str) -> Column:
    """Exact integer mean truncated toward zero: 60.5 gives 60, -60.5 gives -60.

    Both arguments name 64-bit columns (a ``sum`` of int speeds is already a
    long), so the sum cannot wrap; ``div`` is Spark's truncating division.
    """
    return F.expr(f"CAST(`{sum_name}` AS BIGINT) div `{count_name}`")


def format_id_list(ids: Column | str) -> Column:
    """Render vehicle ids as ``[ 2 - 4 ]`` (``[ 7 ]`` for one id), ascending as numbers."""
    arr = F.col(ids) if isinstance(ids, str) else ids
    as_text = F.transform(F.sort_array(arr), lambda x: x.cast("string"))
    return F.concat(F.lit("[ "), F.array_join(as_text, " - "), F.lit(" ]"))
