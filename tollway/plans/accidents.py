"""Which vehicles drove towards an accident, and when they could have been warned."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.accidents import accident_minutes, stopped_vehicles, warnings, with_accident_start
from ..schema import POSITION_REPORT_SCHEMA
from ..sources.reports import read_position_reports

#: Reports that arrive later than this many seconds are of no use for a warning.
MAX_DELAY = 60


def timely_reports(reports: DataFrame, max_delay: int = MAX_DELAY) -> DataFrame:
    """Complete reports that were received at most ``max_delay`` seconds after their time."""
    complete = reduce(lambda a, b: a & b, (F.col(name).isNotNull() for name in POSITION_REPORT_SCHEMA.names))
    return reports.where(complete & (F.col("recv_time") - F.col("time") <= int(max_delay)))


def accident_warnings(reports: DataFrame, max_delay: int = MAX_DELAY) -> DataFrame:
    """One row for each vehicle and accident it drove towards, over past reports.

    Gives the same warnings as the live job in ``streaming.accidents``.
    """
    timely = timely_reports(reports, max_delay)
    return warnings(with_accident_start(accident_minutes(stopped_vehicles(timely))), timely)


def run_accident_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accident_warnings(read_position_reports(spark, tables_dir))
