"""Which reports a real-time hourly job would have dropped as late.

A streaming job reading reports in receive order closes an hour once its
watermark (greatest event time seen, less a delay ``D``) reaches the hour's
end; a report for a closed hour is then dropped. The audit replays that rule
over the whole table in batch: ``M(r)`` is the greatest time among valid
reports received strictly before report ``r``, and ``r`` is late when
``window_start + 3600 <= M(r) - D``. Copies with one receive time are judged
alike; each listed copy is one output row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.windows import window_start
from ..operators.watermark import DEFAULT_BLOCK_SECONDS, max_time_received_before
from ..schema import HOUR_SECONDS, POSITION_REPORT_SCHEMA
from ..sources.reports import read_position_reports, valid_reports


def late_report_audit(
    reports: DataFrame,
    watermark_delay_seconds: int = 0,
    window_seconds: int = HOUR_SECONDS,
    block_seconds: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Every valid report its window had closed for on arrival, with its nine
    columns, ``window_start`` and the ``watermark`` it met."""
    if watermark_delay_seconds < 0:
        raise ValueError("watermark delay must not be negative")
    seconds = int(window_seconds)
    valid = valid_reports(reports).withColumn("window_start", window_start("time", seconds))
    seen = max_time_received_before(valid.where(F.col("recv_time").isNotNull()), block_seconds, materialize=True)
    seen = seen.where(F.col("seen_max").isNotNull()).withColumn("watermark", F.col("seen_max") - F.lit(int(watermark_delay_seconds)))
    late = valid.join(F.broadcast(_closing_times(valid, seen, seconds)), "window_start").where(F.col("recv_time") >= F.col("closed_at"))
    columns = [f.name for f in POSITION_REPORT_SCHEMA.fields]
    return late.join(seen, "recv_time").select(*columns, "window_start", "watermark")


def _closing_times(valid: DataFrame, seen: DataFrame, seconds: int) -> DataFrame:
    """``closed_at`` for each window that closes: the first receive second whose
    watermark has reached its end. One row per window of the feed.

    The watermark never falls, so a window closes together with the next later
    one that a receive second closes last.
    """
    last_closed = window_start("watermark", seconds) - F.lit(seconds)
    closings = seen.groupBy(last_closed.alias("window_start")).agg(F.min("recv_time").alias("closed_at"))
    windows = valid.select("window_start").distinct().withColumn("closed_at", F.lit(None).cast("bigint"))
    later = Window.orderBy(F.desc("window_start")).rangeBetween(Window.unboundedPreceding, 0)
    both = windows.unionByName(closings).withColumn("closed_at", F.min("closed_at").over(later))
    return both.where(F.col("closed_at").isNotNull()).distinct()


DEFAULT_DELAYS = (0, 300, 600, 900, 1800, 3600)


def watermark_delay_choice(
    reports: DataFrame,
    delays: Sequence[int] = DEFAULT_DELAYS,
    window_seconds: int = HOUR_SECONDS,
    block_seconds: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """What each watermark delay would lose: ``delay_seconds``, ``n_late`` reports,
    the ``n_late_hours`` they belong to, and ``n_reports`` in all.

    A report is late under every delay up to the time by which the watermark had
    passed the end of its window when it came. Reports are counted by window and
    receive second first, and all delays are then judged in the same pass.
    """
    if min(delays, default=0) < 0:
        raise ValueError("watermark delay must not be negative")
    delays = sorted({int(d) for d in delays})
    valid = valid_reports(reports)
    seen = max_time_received_before(valid.where(F.col("recv_time").isNotNull()), block_seconds, materialize=True)
    counts = valid.groupBy(window_start("time", window_seconds).alias("window_start"), "recv_time").agg(F.count("*").alias("n"))
    passed = F.col("seen_max") - F.col("window_start") - F.lit(int(window_seconds))
    late = [F.coalesce(F.sum(F.when(passed >= d, F.col("n"))), F.lit(0)).alias(f"late_{d}") for d in delays]
    windows = counts.join(seen, "recv_time", "left").groupBy("window_start").agg(F.sum("n").alias("n"), *late)
    rows = [
        F.struct(F.lit(d).cast("bigint").alias("delay_seconds"), F.coalesce(F.sum(f"late_{d}"), F.lit(0)).alias("n_late"), F.count_if(F.col(f"late_{d}") > 0).alias("n_late_hours"))
        for d in delays
    ]
    total = windows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_reports"), F.array(*rows).alias("rows"))
    return total.select(F.explode("rows").alias("row"), "n_reports").select("row.*", "n_reports")


def run_late_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_report_audit(read_position_reports(spark, tables_dir))


def run_watermark_delay_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermark_delay_choice(read_position_reports(spark, tables_dir))
