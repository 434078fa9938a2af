"""Vehicle ids that several vehicles use at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.neighbours import with_previous
from ..sources.reports import read_position_reports, valid_reports

#: Feet per second that no vehicle exceeds (150 mph).
GREATEST_SPEED = 220


def shared_vehicle_ids(reports: DataFrame, greatest_speed: int = GREATEST_SPEED) -> DataFrame:
    """``vid, n_jumps, first_time`` of ids that move faster than any vehicle can.

    Moves are judged between an id's neighbouring positions on one expressway; two
    positions at one time are a jump as well. Such ids are default or cloned
    transponders, whose speeds and trips mean little.
    """
    places = valid_reports(reports).where("pos is not null").select("vid", "xway", "time", "pos").distinct()
    moves = with_previous(places, ["vid", "xway"], ["time", "pos"])
    feet = F.abs(F.col("pos").cast("bigint") - F.col("previous.pos"))
    jumps = moves.where(feet > greatest_speed * (F.col("time") - F.col("previous.time")))
    return jumps.groupBy("vid").agg(F.count("*").alias("n_jumps"), F.min("time").alias("first_time"))


def run_shared_vehicle_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_vehicle_ids(read_position_reports(spark, tables_dir))
