"""Hourly vehicle mean speeds and the fastest vehicle per expressway.

The segment-speed program: on one road segment, both directions, each
vehicle's truncated mean speed per hour, labelled with the expressway of its
last report there; then, per hour and expressway, the vehicle with the highest
mean (least vid on a tie). The same pair of aggregates also runs over every
segment at once and over the whole network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.vehicles import fastest_per_xway, vehicle_speeds, xway_changes
from ..operators.windowing import Windowing
from ..schema import HOUR_SECONDS
from ..sources.reports import read_position_reports, valid_reports

# Segment used when a caller names none; any segment value may be given.
DEFAULT_SEGMENT = 42


def _hourly(streaming: bool, window_seconds: int = HOUR_SECONDS) -> Windowing:
    return Windowing(window_seconds, streaming)


def hourly_vehicle_rows(
    reports: DataFrame, keys: list[str], streaming: bool = False, window_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Per window (hourly by default), ``keys`` and vid: xway of the last
    report (by time, then greatest xway), report count and truncated mean
    speed. Keeps the streaming ``window`` column so a second stage can regroup
    on the same window."""
    return vehicle_speeds(valid_reports(reports), _hourly(streaming, window_seconds), keys, label="last")


def segment_vehicle_speeds(
    reports: DataFrame, segment: int = DEFAULT_SEGMENT, streaming: bool = False, window_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """``window_start, vid, xway, avg_speed`` for reports on ``segment``."""
    on_segment = reports.where(F.col("seg") == F.lit(int(segment)))
    rows = hourly_vehicle_rows(on_segment, [], streaming, window_seconds)
    return _hourly(streaming, window_seconds).finish(rows).select("window_start", "vid", "xway", "avg_speed")


def segment_fastest_vehicle(
    reports: DataFrame, segment: int = DEFAULT_SEGMENT, streaming: bool = False, window_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """``window_start, vid, xway, avg_speed``: per window and xway on
    ``segment``, the vehicle with the highest mean, least vid on a tie. Both
    stages share the window."""
    w = _hourly(streaming, window_seconds)
    on_segment = reports.where(F.col("seg") == F.lit(int(segment)))
    rows = hourly_vehicle_rows(on_segment, [], streaming, window_seconds)
    return w.finish(fastest_per_xway(rows, w, [])).select("window_start", "vid", "xway", "avg_speed")


def segment_vehicle_speeds_all_segments(reports: DataFrame) -> DataFrame:
    """The segment speeds of every segment value present, in one aggregation:
    ``seg, window_start, vid, xway, avg_speed``."""
    rows = hourly_vehicle_rows(reports, ["seg"])
    return rows.select("seg", "window_start", "vid", "xway", "avg_speed")


def segment_fastest_vehicle_all_segments(reports: DataFrame) -> DataFrame:
    """The fastest vehicle per segment, hour and xway:
    ``seg, window_start, vid, xway, avg_speed``."""
    rows = hourly_vehicle_rows(reports, ["seg"])
    return fastest_per_xway(rows, _hourly(False), ["seg"]).select("seg", "window_start", "vid", "xway", "avg_speed")


def vehicle_hourly_speeds(reports: DataFrame, streaming: bool = False) -> DataFrame:
    """Network-wide ``window_start, vid, xway, n_reports, avg_speed``."""
    rows = hourly_vehicle_rows(reports, [], streaming)
    return _hourly(streaming).finish(rows).select("window_start", "vid", "xway", "n_reports", "avg_speed")


def xway_hourly_fastest(reports: DataFrame, streaming: bool = False) -> DataFrame:
    """Network-wide fastest vehicle per hour and xway."""
    w = _hourly(streaming)
    rows = hourly_vehicle_rows(reports, [], streaming)
    return w.finish(fastest_per_xway(rows, w, [])).select("window_start", "vid", "xway", "avg_speed")


def vehicle_xway_changes(reports: DataFrame, streaming: bool = False) -> DataFrame:
    """Vehicle-hours on more than one expressway, with the first-report and
    last-report labels the speed queries give them."""
    w = _hourly(streaming)
    return w.finish(xway_changes(valid_reports(reports), w)).select(
        "window_start", "vid", "first_xway", "last_xway", "n_xways", "n_reports"
    )


def run_segment_vehicle_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_vehicle_speeds(read_position_reports(spark, tables_dir), DEFAULT_SEGMENT)


def run_segment_fastest_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_fastest_vehicle(read_position_reports(spark, tables_dir), DEFAULT_SEGMENT)


def run_segment_vehicle_speeds_all_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_vehicle_speeds_all_segments(read_position_reports(spark, tables_dir))


def run_segment_fastest_vehicle_all_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_fastest_vehicle_all_segments(read_position_reports(spark, tables_dir))


def run_vehicle_hourly_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_hourly_speeds(read_position_reports(spark, tables_dir))


def run_xway_hourly_fastest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xway_hourly_fastest(read_position_reports(spark, tables_dir))


def run_vehicle_xway_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_xway_changes(read_position_reports(spark, tables_dir))
