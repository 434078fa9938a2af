"""Argument sets users submitted for the report programs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.args import EXIT_LANES, SEGMENT_SPEED, SPEEDING, program_name
from .reports import table_path

# Checks in the order they are reported: the first that applies is the problem.
PROBLEMS = (
    "unknown_program",
    "missing_speed_limit",
    "missing_window_seconds",
    "missing_start_segment",
    "missing_end_segment",
    "missing_segment",
    "window_not_positive",
)


def read_job_args(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "job_args"))


def with_program_name(args: DataFrame) -> DataFrame:
    return args.withColumn("program_name", program_name("program"))


def problem(program_col: Column | str = "program_name") -> Column:
    """First problem that stops an argument set from running, or null."""
    p = F.col(program_col) if isinstance(program_col, str) else program_col
    speeding = p == F.lit(SPEEDING)
    segment = p == F.lit(SEGMENT_SPEED)
    known = p.isin(EXIT_LANES, SPEEDING, SEGMENT_SPEED)
    return (
        F.when(~known | p.isNull(), F.lit("unknown_program"))
        .when(speeding & F.col("speed_limit").isNull(), F.lit("missing_speed_limit"))
        .when(speeding & F.col("window_seconds").isNull(), F.lit("missing_window_seconds"))
        .when(speeding & F.col("start_segment").isNull(), F.lit("missing_start_segment"))
        .when(speeding & F.col("end_segment").isNull(), F.lit("missing_end_segment"))
        .when(segment & F.col("segment").isNull(), F.lit("missing_segment"))
        .when(speeding & (F.col("window_seconds") <= 0), F.lit("window_not_positive"))
    )


def validated_args(args: DataFrame) -> DataFrame:
    """Every argument set with ``program_name``, ``ok`` and ``problem``."""
    named = with_program_name(args)
    return named.withColumn("problem", problem()).withColumn("ok", F.col("problem").isNull())


def speeding_args(args: DataFrame) -> DataFrame:
    """Runnable speeding argument sets: arg_id, speed_limit, window_seconds,
    start_segment, end_segment."""
    return (
        validated_args(args)
        .where(F.col("ok") & (F.col("program_name") == F.lit(SPEEDING)))
        .select(
            "arg_id",
            F.col("speed_limit").cast("bigint").alias("speed_limit"),
            F.col("window_seconds").cast("bigint").alias("window_seconds"),
            F.col("start_segment").cast("int").alias("start_segment"),
            F.col("end_segment").cast("int").alias("end_segment"),
        )
    )


def segment_args(args: DataFrame) -> DataFrame:
    """Runnable segment-speed argument sets: arg_id, segment."""
    return (
        validated_args(args)
        .where(F.col("ok") & (F.col("program_name") == F.lit(SEGMENT_SPEED)))
        .select("arg_id", F.col("segment").cast("int").alias("segment"))
    )
