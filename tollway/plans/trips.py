"""Trips: what one vehicle reports without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.speeds import truncated_mean
from ..functions.windows import window_start
from ..sources.reports import read_position_reports, valid_reports

DEFAULT_GAP_SECONDS = 300
#: Seconds of one vehicle's reports that are put in order in one place.
BLOCK_SECONDS = 900


def vehicle_trips(reports: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """One row per trip: ``vid``, the time, expressway and segment of its first
    and its last report, ``n_reports`` and the truncated ``avg_speed``.

    A trip ends where the vehicle's next report comes more than ``gap_seconds``
    later. Reports go by time, xway and segment; repeated rows count.

    The reports of a vehicle are cut into blocks of time, trips are found in
    each block, and those that go on in a later block are then joined. An id
    that many vehicles share is so spread over as many tasks as it has blocks,
    and only the parts of its trips meet in one place.
    """
    if gap_seconds < 0 or block_seconds <= 0:
        raise ValueError("the gap must not be negative, and blocks must be longer than 0 seconds")
    place = F.struct("time", "xway", "seg")
    rows = valid_reports(reports).select("vid", "time", "speed", place.alias("place"), window_start("time", block_seconds).alias("block"))
    parts = _joined(rows.withColumns({"start": F.col("time"), "end": F.col("time")}), ["vid", "block"], gap_seconds).agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("n_reports"), F.sum("speed").alias("speed_sum")
    )
    parts = parts.withColumns({"start": F.col("first.time"), "end": F.col("last.time")}).drop("trip")
    trips = _joined(parts, ["vid"], gap_seconds).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_reports").alias("n_reports"), F.sum("speed_sum").alias("speed_sum")
    )
    ends = [F.col(f"{row}.{field}").alias(f"{name}_{field}") for row, name in (("first", "start"), ("last", "end")) for field in ("time", "xway", "seg")]
    return trips.select("vid", *ends, "n_reports", truncated_mean("speed_sum", "n_reports").alias("avg_speed"))


def _joined(rows: DataFrame, keys: list[str], gap_seconds: int):
    """Rows with ``start`` and ``end`` grouped by ``keys`` and by runs without a long gap."""
    order = Window.partitionBy(*keys).orderBy("start")
    begins = F.col("start") - F.lag("end").over(order) > gap_seconds
    marked = rows.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int"))
    return marked.withColumn("trip", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(*keys, "trip")


def run_vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_trips(read_position_reports(spark, tables_dir))
