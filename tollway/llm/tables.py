"""Reading the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ids that are sent to all tasks at most: about 50 MB as a hash table.
BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def are_few(ids: DataFrame) -> bool:
    """Whether all rows of ``ids`` can be sent to all tasks."""
    return ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS


def rows_with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in the one column of ``ids``.

    Up to ``BROADCAST_IDS`` ids go to where the rows are, so that the rows'
    texts stay put; more are joined by a shuffle. ``ids`` is read twice.
    """
    return rows.join(F.broadcast(ids) if are_few(ids) else ids, key, "left_semi")


def join_some(rows: DataFrame, some: DataFrame, key: str) -> DataFrame:
    """All rows with the columns that ``some`` has for their ``key``, or nulls.

    Where ``some`` has up to ``BROADCAST_IDS`` keys, only rows with one of them
    are moved. ``some`` is read three times.
    """
    if not are_few(some.select(key)):
        return rows.join(some, key, "left")
    ids = F.broadcast(some.select(key))
    moved = rows.join(ids, key, "left_semi").join(some, key)
    return moved.unionByName(rows.join(ids, key, "left_anti"), allowMissingColumns=True)
