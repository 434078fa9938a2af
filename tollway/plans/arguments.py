"""Running the report programs for the argument sets users submitted.

Submitted argument sets are checked first (program name normalised, required
arguments present, positive window); the runnable ones then run together in
one job, each result row tagged with its ``arg_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.vehicles import fastest_per_xway
from ..operators.windowing import HOURLY
from ..sources.job_args import read_job_args, segment_args, validated_args
from ..sources.reports import read_position_reports
from .speeding import run_speeding_vehicles_by_args, speeding_vehicles_by_args
from .speeds import hourly_vehicle_rows


def job_args_validation(args: DataFrame) -> DataFrame:
    """``arg_id, program_name, ok, problem`` for every submitted set."""
    return validated_args(args).select("arg_id", "program_name", "ok", "problem")


def _segment_runs(reports: DataFrame, args: DataFrame) -> DataFrame:
    """Per-vehicle hourly rows of every requested segment, tagged by arg_id.

    Reports are aggregated once per segment that some set asks for; the
    aggregate then joins the (small) set table on the segment, so two sets
    naming one segment share the work and each gets its own rows.
    """
    runs = segment_args(args)
    wanted = reports.join(runs.select(F.col("segment").alias("seg")).distinct(), "seg", "left_semi")
    rows = hourly_vehicle_rows(wanted, ["seg"])
    return rows.join(runs, rows["seg"] == runs["segment"])


def segment_speeds_by_args(reports: DataFrame, args: DataFrame) -> DataFrame:
    """``arg_id, window_start, vid, xway, avg_speed`` for every runnable
    segment-speed set."""
    return _segment_runs(reports, args).select("arg_id", "window_start", "vid", "xway", "avg_speed")


def segment_fastest_by_args(reports: DataFrame, args: DataFrame) -> DataFrame:
    """``arg_id, window_start, vid, xway, avg_speed``: the fastest vehicle per
    hour and xway for every runnable segment-speed set."""
    runs = segment_args(args)
    wanted = reports.join(runs.select(F.col("segment").alias("seg")).distinct(), "seg", "left_semi")
    fastest = fastest_per_xway(hourly_vehicle_rows(wanted, ["seg"]), HOURLY, ["seg"])
    return fastest.join(runs, fastest["seg"] == runs["segment"]).select(
        "arg_id", "window_start", "vid", "xway", "avg_speed"
    )


def run_job_args_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_args_validation(read_job_args(spark, tables_dir))


def run_segment_speeds_by_args(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_speeds_by_args(read_position_reports(spark, tables_dir), read_job_args(spark, tables_dir))


def run_segment_fastest_by_args(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_fastest_by_args(read_position_reports(spark, tables_dir), read_job_args(spark, tables_dir))


__all__ = [
    "job_args_validation",
    "segment_speeds_by_args",
    "segment_fastest_by_args",
    "speeding_vehicles_by_args",
    "run_speeding_vehicles_by_args",
]
