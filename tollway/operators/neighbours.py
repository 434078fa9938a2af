"""The row before each row of a group, also for groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import window_start

#: Seconds of one group that are put in order in one place.
BLOCK_SECONDS = 900


def with_previous(rows: DataFrame, key: str | list[str], order: list[str], block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``rows`` with the row before each in its group as the struct ``previous``.

    ``order``, which starts with ``time``, puts the rows of a group in order and
    names the fields of ``previous``; it is null for a group's first row.

    A group is cut into blocks of time that are put in order each by itself. The
    first row of a block then gets the last one of the block before: one row for
    each block, however many reports an id that many vehicles share has.
    """
    keys = [key] if isinstance(key, str) else key
    blocks = rows.withColumns({"block": window_start("time", block_seconds), "here": F.struct(*order)})
    within = Window.partitionBy(*keys, "block").orderBy(*order)
    near = blocks.withColumn("before", F.lag("here").over(within))
    lasts = blocks.groupBy(*keys, "block").agg(F.max("here").alias("last"))
    across = lasts.withColumn("carried", F.lag("last").over(Window.partitionBy(*keys).orderBy("block"))).drop("last")
    joined = near.join(across, [*keys, "block"])
    return joined.withColumn("previous", F.coalesce("before", "carried")).drop("block", "here", "before", "carried")
