"""Event-time watermark replay over the receive clock, as a distributed scan.

A streaming job that reads reports in receive order holds, at each moment,
the greatest event time it has seen. For a report received at second ``r`` that
is ``M(r)``: the greatest ``time`` among reports received strictly before
``r``. Computing it is a prefix maximum over the receive clock.

Done as a two-level scan so no step sees the whole table in one task:

1. reports collapse to one row per receive second (hash aggregate, partial);
2. receive seconds are cut into blocks of ``block_seconds``; each block's
   maximum is found, and the exclusive prefix over blocks is a window over
   one row per block;
3. inside each block, a window partitioned by block gives the exclusive prefix
   over its seconds;
4. ``M`` is the larger of the two.

Only step 2's window runs in a single task, over one row per block
(``run length / block_seconds`` rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

DEFAULT_BLOCK_SECONDS = 3600


def max_time_received_before(
    reports: DataFrame, block_seconds: int = DEFAULT_BLOCK_SECONDS, materialize: bool = False
) -> DataFrame:
    """One row per receive second: ``recv_time`` and ``seen_max``, the greatest
    ``time`` among reports with a smaller ``recv_time`` (null for the first).

    ``materialize`` writes the per-second maxima (one row per receive second)
    to the session's checkpoint folder first, so the two branches of the scan
    read it instead of each aggregating the reports again.
    """
    if block_seconds <= 0:
        raise ValueError("block_seconds must be positive")
    per_second = (
        reports.groupBy("recv_time")
        .agg(F.max("time").alias("second_max"))
        .withColumn("block", F.expr(f"recv_time div {int(block_seconds)}"))
    )
    if materialize:
        checkpoint_root(per_second.sparkSession)
        per_second = per_second.checkpoint(eager=True)
    block_max = per_second.groupBy("block").agg(F.max("second_max").alias("block_max"))
    earlier_blocks = block_max.select(
        "block",
        F.max("block_max")
        .over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before_block"),
    )
    in_block = per_second.select(
        "recv_time",
        "block",
        F.max("second_max")
        .over(Window.partitionBy("block").orderBy("recv_time").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before_in_block"),
    )
    return in_block.join(earlier_blocks, "block").select(
        "recv_time", F.greatest("before_block", "before_in_block").alias("seen_max")
    )
