"""Speeding vehicles on a stretch of road.

The speeding program: eastbound reports (direction 0) on segments
``start_segment..end_segment`` (both ends included, nothing when start > end)
are grouped per tumbling window and vehicle; a vehicle whose truncated mean
speed is strictly above the limit is a speeder (60.5 truncates to 60, which
does not exceed 60). Speeders are then listed per window and the expressway
of their first report in the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import can_pack, key_time, key_xway, time_xway_key
from ..functions.speeds import format_id_list, truncated_mean
from ..functions.windows import check_window_seconds, window_start
from ..operators.vehicles import speeding_rosters, vehicle_speeds
from ..operators.windowing import Windowing
from ..sources.job_args import read_job_args, speeding_args
from ..sources.reports import read_position_reports, valid_reports

# Parameters used when a caller names none.
DEFAULT_SPEED_LIMIT = 65
DEFAULT_WINDOW_SECONDS = 1800
DEFAULT_START_SEGMENT = 30
DEFAULT_END_SEGMENT = 45
EASTBOUND = 0


def _stretch(reports: DataFrame, start_segment: int, end_segment: int, direction: int | None) -> DataFrame:
    cond = F.col("seg").between(F.lit(int(start_segment)), F.lit(int(end_segment)))
    if direction is not None:
        cond = cond & (F.col("dir") == F.lit(int(direction)))
    return valid_reports(reports).where(cond)


def speeder_rows(
    reports: DataFrame,
    speed_limit: int,
    window_seconds: int,
    start_segment: int,
    end_segment: int,
    direction: int | None = EASTBOUND,
    keys: list[str] | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Per window, ``keys`` and vid with a mean above ``speed_limit``:
    ``time`` (least), ``xway`` (earliest report, least xway on a tie),
    ``n_reports`` and ``avg_speed``. Keeps the streaming ``window`` column.
    ``direction=None`` keeps both directions (pass ``keys=["dir"]`` to split)."""
    w = Windowing(check_window_seconds(window_seconds), streaming)
    rows = vehicle_speeds(_stretch(reports, start_segment, end_segment, direction), w, keys or [], label="first")
    return rows.where(F.col("avg_speed") > F.lit(int(speed_limit)))


def speeding_vehicle_rows(
    reports: DataFrame,
    speed_limit: int = DEFAULT_SPEED_LIMIT,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    start_segment: int = DEFAULT_START_SEGMENT,
    end_segment: int = DEFAULT_END_SEGMENT,
) -> DataFrame:
    """``window_start, vid, time, xway, n_reports, avg_speed`` per speeder."""
    rows = speeder_rows(reports, speed_limit, window_seconds, start_segment, end_segment)
    return rows.select("window_start", "vid", "time", "xway", "n_reports", "avg_speed")


def speeding_vehicles(
    reports: DataFrame,
    speed_limit: int = DEFAULT_SPEED_LIMIT,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    start_segment: int = DEFAULT_START_SEGMENT,
    end_segment: int = DEFAULT_END_SEGMENT,
    direction: int = EASTBOUND,
    streaming: bool = False,
) -> DataFrame:
    """``window_start, time, xway, n_vehicles, vids`` per window and
    first-report expressway holding a speeder."""
    w = Windowing(check_window_seconds(window_seconds), streaming)
    speeders = speeder_rows(
        reports, speed_limit, window_seconds, start_segment, end_segment, direction, streaming=streaming
    )
    out = w.finish(speeding_rosters(speeders, w, []))
    return out.select("window_start", "time", "xway", "n_vehicles", "vids")


def speeding_vehicles_by_direction(
    reports: DataFrame,
    speed_limit: int = DEFAULT_SPEED_LIMIT,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    start_segment: int = DEFAULT_START_SEGMENT,
    end_segment: int = DEFAULT_END_SEGMENT,
) -> DataFrame:
    """The speeding lists of every direction value at once, keyed by ``dir``;
    a vehicle that drove both ways is judged per direction."""
    w = Windowing(check_window_seconds(window_seconds))
    speeders = speeder_rows(reports, speed_limit, window_seconds, start_segment, end_segment, None, ["dir"])
    return speeding_rosters(speeders, w, ["dir"]).select(
        F.col("dir").cast("int").alias("dir"), "window_start", "time", "xway", "n_vehicles", "vids"
    )


def speeding_vehicles_by_args(reports: DataFrame, args: DataFrame) -> DataFrame:
    """The speeding lists for every runnable speeding argument set, in one job.

    Sets that differ only in their speed limit share one pass: means are worked
    out per window length and stretch, and each limit is applied to them after.
    A stretch meets the segments that occur in the reports, so that matching
    reports to stretches is an equi-join on ``seg`` however wide the stretch.
    Sets with equal arguments give equal rows under their own ids; a set whose
    start is above its end covers no segment.
    """
    stretch = ["window_seconds", "start_segment", "end_segment"]
    runs = speeding_args(args)
    # The first-report label packs (time offset, xway) into a long when every
    # set's window is short enough (one small aggregate over the set table).
    longest = runs.agg(F.max("window_seconds")).first()[0]
    packed = longest is None or can_pack(longest)
    first = time_xway_key() if packed else F.struct("time", "xway")
    eastbound = valid_reports(reports).where(F.col("dir") == F.lit(EASTBOUND))
    segments = eastbound.select("seg").distinct()
    covered = segments.join(runs.select(*stretch).distinct(), F.col("seg").between(F.col("start_segment"), F.col("end_segment")))
    joined = eastbound.join(covered, "seg").withColumn("window_start", window_start("time", F.col("window_seconds")))
    means = (
        joined.groupBy(*stretch, "window_start", "vid")
        .agg(
            F.sum("speed").alias("speed_sum"),
            F.count(F.lit(1)).alias("n_reports"),
            F.min(first).alias("first"),
        )
        .withColumn("avg_speed", truncated_mean("speed_sum", "n_reports"))
        .withColumn("xway", key_xway(F.col("first")) if packed else F.col("first.xway"))
        .withColumn("time", key_time(F.col("first")) if packed else F.col("first.time"))
    )
    speeders = means.join(runs.select("arg_id", "speed_limit", *stretch), stretch).where("avg_speed > speed_limit")
    return (
        speeders.groupBy("arg_id", "window_start", "xway")
        .agg(
            F.min("time").alias("time"),
            F.count(F.lit(1)).alias("n_vehicles"),
            F.collect_list("vid").alias("ids"),
        )
        .select("arg_id", "window_start", "time", "xway", "n_vehicles", format_id_list("ids").alias("vids"))
    )


def run_speeding_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speeding_vehicles(read_position_reports(spark, tables_dir))


def run_speeding_vehicle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speeding_vehicle_rows(read_position_reports(spark, tables_dir))


def run_speeding_vehicles_by_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speeding_vehicles_by_direction(read_position_reports(spark, tables_dir))


def run_speeding_vehicles_by_args(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speeding_vehicles_by_args(read_position_reports(spark, tables_dir), read_job_args(spark, tables_dir))
