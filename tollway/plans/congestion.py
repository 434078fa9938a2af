"""Traffic jams: neighbouring segments on which traffic is slow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.speeds import truncated_mean
from ..functions.windows import check_window_seconds, window_start
from ..sources.reports import read_position_reports, valid_reports

DEFAULT_WINDOW_SECONDS = 300
DEFAULT_SPEED_LIMIT = 40


def slow_stretches(reports: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS, speed_limit: int = DEFAULT_SPEED_LIMIT) -> DataFrame:
    """The longest runs of neighbouring slow segments per window, xway and dir:
    ``start_segment``, ``end_segment``, ``n_reports`` and ``avg_speed``.

    A segment is slow if the truncated mean of its reports in the window is
    below the limit; one without reports breaks a run. Reports are summed up by
    segment before anything is put in order, so what is ordered in one place is
    one row for each segment of a road.
    """
    window = window_start("time", check_window_seconds(window_seconds)).alias("window_start")
    road = ["window_start", "xway", "dir"]
    segments = valid_reports(reports).select(window, "xway", "dir", "seg", "speed").groupBy(*road, "seg")
    segments = segments.agg(F.sum("speed").alias("speed_sum"), F.count("*").alias("n_reports"))
    slow = segments.where(truncated_mean("speed_sum", "n_reports") < int(speed_limit))
    run = F.col("seg") - F.row_number().over(Window.partitionBy(*road).orderBy("seg"))
    runs = slow.withColumn("run", run).groupBy(*road, "run").agg(
        F.min("seg").alias("start_segment"), F.max("seg").alias("end_segment"), F.sum("n_reports").alias("n_reports"), F.sum("speed_sum").alias("speed_sum")
    )
    return runs.select(*road, "start_segment", "end_segment", "n_reports", truncated_mean("speed_sum", "n_reports").alias("avg_speed"))


def run_slow_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slow_stretches(read_position_reports(spark, tables_dir))
