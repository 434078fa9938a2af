"""Hourly lane and expressway traffic counts.

The exit-lane count is the first of the three report programs: every report
from lane 4, per hour, over all expressways together, labelled with the time
and expressway of the hour's first exit report. The variants split it by
expressway, count vehicles instead of reports, or count every lane.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.speeds import truncated_mean
from ..operators.counts import (
    labelled_approx_vehicles,
    labelled_counts,
    labelled_distinct_vehicles,
    report_and_vehicle_counts,
)
from ..operators.windowing import Windowing
from ..schema import EXIT_LANE, HOUR_SECONDS
from ..sources.reports import read_position_reports, valid_reports


def _hourly(streaming: bool, window_seconds: int = HOUR_SECONDS) -> Windowing:
    return Windowing(window_seconds, streaming)


def exit_lane_counts(
    reports: DataFrame,
    lane: int = EXIT_LANE,
    per_xway: bool = False,
    distinct: bool = False,
    approx: bool = False,
    streaming: bool = False,
    window_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Hourly exit-lane traffic.

    One row per hour with at least one valid report in ``lane``:
    ``window_start, time, xway, lane, n_reports`` (``n_vehicles`` when
    ``distinct``). ``time`` is the least report time. Over all expressways
    (``per_xway=False``) ``xway`` is that of the first report ordered by
    (time, vid, xway); with ``per_xway`` the expressway is part of the key.
    ``distinct`` counts distinct vehicles exactly, ``approx`` with a sketch.
    Windows are hourly unless ``window_seconds`` says otherwise.
    """
    w = _hourly(streaming, window_seconds)
    exits = valid_reports(reports).where(F.col("lane") == F.lit(lane))
    keys = ["lane", "xway"] if per_xway else ["lane"]
    if distinct and approx:
        out = labelled_approx_vehicles(exits, w, keys)
        measure = "n_vehicles"
    elif distinct:
        out = labelled_distinct_vehicles(exits, w, keys)
        measure = "n_vehicles"
    else:
        out = labelled_counts(exits, w, keys)
        measure = "n_reports"
    out = w.finish(out)
    return out.select(
        "window_start",
        "time",
        F.col("xway_label").cast("int").alias("xway"),
        F.col("lane").cast("int").alias("lane"),
        F.col(measure).cast("bigint").alias(measure),
    )


def lane_hourly_counts(reports: DataFrame, streaming: bool = False) -> DataFrame:
    """Per hour and lane value (any value, not only 0-4): least time, xway of
    the first report by (time, vid, xway), number of reports."""
    w = _hourly(streaming)
    out = w.finish(labelled_counts(valid_reports(reports), w, ["lane"]))
    return out.select(
        "window_start",
        F.col("lane").cast("int").alias("lane"),
        "time",
        F.col("xway_label").cast("int").alias("xway"),
        F.col("n_reports").cast("bigint").alias("n_reports"),
    )


def hourly_report_counts_per_xway(reports: DataFrame, approx: bool = False, streaming: bool = False) -> DataFrame:
    """Per hour and expressway: reports, distinct vehicles and least time.

    With ``approx`` the vehicle count is a HyperLogLog++ estimate, never above
    the report count, and ``first_time`` is left out.
    """
    w = _hourly(streaming)
    out = w.finish(report_and_vehicle_counts(valid_reports(reports), w, ["xway"], approx=approx))
    cols = [
        "window_start",
        F.col("xway").cast("int").alias("xway"),
        F.col("n_reports").cast("bigint").alias("n_reports"),
        F.col("n_vehicles").cast("bigint").alias("n_vehicles"),
    ]
    if not approx:
        cols.append(F.col("first_time").cast("bigint").alias("first_time"))
    return out.select(*cols)


def xway_segment_hourly_counts(reports: DataFrame, streaming: bool = False) -> DataFrame:
    """Hourly volume on every stretch: per hour, xway, dir and seg, the
    report count and truncated mean speed."""
    w = _hourly(streaming)
    out = (
        w.bucket(valid_reports(reports))
        .groupBy(*w.keys, "xway", "dir", "seg")
        .agg(F.count(F.lit(1)).alias("n_reports"), F.sum("speed").alias("speed_sum"))
    )
    return w.finish(out).select(
        "window_start",
        F.col("xway").cast("int").alias("xway"),
        F.col("dir").cast("int").alias("dir"),
        F.col("seg").cast("int").alias("seg"),
        "n_reports",
        truncated_mean("speed_sum", "n_reports").alias("avg_speed"),
    )


# Table-level entry points: read the tables under ``tables_dir`` and run.


def run_exit_lane_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exit_lane_counts(read_position_reports(spark, tables_dir))


def run_exit_lane_counts_per_xway(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exit_lane_counts(read_position_reports(spark, tables_dir), per_xway=True)


def run_exit_lane_distinct_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exit_lane_counts(read_position_reports(spark, tables_dir), distinct=True)


def run_exit_lane_distinct_vehicles_per_xway(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exit_lane_counts(read_position_reports(spark, tables_dir), per_xway=True, distinct=True)


def run_exit_lane_distinct_vehicles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exit_lane_counts(read_position_reports(spark, tables_dir), distinct=True, approx=True)


def run_lane_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lane_hourly_counts(read_position_reports(spark, tables_dir))


def run_hourly_report_counts_per_xway(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_report_counts_per_xway(read_position_reports(spark, tables_dir))


def run_hourly_distinct_vehicles_per_xway_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_report_counts_per_xway(read_position_reports(spark, tables_dir), approx=True)


def run_xway_segment_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xway_segment_hourly_counts(read_position_reports(spark, tables_dir))
