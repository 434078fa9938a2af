"""Accidents, seen as several vehicles that stand still at one place, and the
vehicles that drive towards them.

A place is an expressway, direction, segment and position. Times are put into
minutes; neighbouring minutes with an accident at one place are one accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import window_start

PLACE = ["xway", "dir", "seg", "pos"]
MINUTE = 60
#: A vehicle stands still if its last four reports within this many seconds show one place.
STOP_SECONDS = 120
#: How many segments before an accident vehicles are warned.
WARNED_SEGMENTS = 4


def stopped_vehicles(reports: DataFrame) -> DataFrame:
    """``vid``, ``minute`` and place of each second at which a vehicle stands still.

    Its distinct places are in order of time and then of place. The four last
    ones can only be equal if the two seconds between show that place alone, so
    the first and last place of each second decide. An id that many vehicles
    share thus has one row a second, however many reports it has.
    """
    place = F.struct(*PLACE)
    seconds = reports.groupBy("vid", "time").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    before = Window.partitionBy("vid").orderBy("time")
    here = F.col("first")
    still = here == F.lag("last", 3).over(before)
    for k in (1, 2):
        still &= (here == F.lag("first", k).over(before)) & (here == F.lag("last", k).over(before))
    still &= F.col("time") - F.lag("time", 3).over(before) <= STOP_SECONDS
    return seconds.withColumn("still", still).where("still").select("vid", window_start("time", MINUTE).alias("minute"), "first.*")


def accident_minutes(stopped: DataFrame) -> DataFrame:
    """The places and minutes at which two or more vehicles stand still."""
    vehicles = stopped.groupBy(*PLACE, "minute").agg(F.min("vid").alias("least"), F.max("vid").alias("greatest"))
    return vehicles.where("least < greatest").select(*PLACE, "minute")


def with_accident_start(minutes: DataFrame) -> DataFrame:
    """``minutes`` with the first minute of their accident as ``accident_start``.

    A minute that has one already, from an earlier part of the accident, hands
    it on to those that follow.
    """
    if "accident_start" not in minutes.columns:
        minutes = minutes.withColumn("accident_start", F.col("minute"))
    number = F.row_number().over(Window.partitionBy(*PLACE).orderBy("minute"))
    runs = minutes.withColumn("run", F.col("minute") - MINUTE * number)
    return runs.withColumn("accident_start", F.min("accident_start").over(Window.partitionBy(*PLACE, "run"))).drop("run")


def warnings(accidents: DataFrame, reports: DataFrame) -> DataFrame:
    """``vid``, place, ``accident_start`` and ``warn_time`` for each vehicle and accident.

    A vehicle is warned at its first report from the segments before the place,
    in the minute after one with the accident. Few reports come from there, so they
    are picked out before they are grouped.
    """
    behind = F.explode(F.sequence(F.lit(1), F.lit(WARNED_SEGMENTS))).alias("behind")
    seg = F.col("seg").cast("bigint")
    zones = accidents.select("*", behind).select(
        "xway", "dir", F.when(F.col("dir") == 0, seg - F.col("behind")).otherwise(seg + F.col("behind")).alias("near"),
        (F.col("minute") + MINUTE).alias("minute"), F.col("seg"), F.col("pos"), "accident_start",
    )
    drivers = reports.select("vid", "xway", "dir", F.col("seg").cast("bigint").alias("near"), window_start("time", MINUTE).alias("minute"), "time")
    met = drivers.join(zones, ["xway", "dir", "near", "minute"])
    return met.groupBy("vid", *PLACE, "accident_start").agg(F.min("time").alias("warn_time"))
