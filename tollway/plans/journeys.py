"""Where vehicles enter and leave the network, and what they owe for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import check_window_seconds, window_start
from ..operators.neighbours import with_previous
from ..schema import EXIT_LANE, REQUIRED_FIELDS
from ..sources.reports import read_position_reports, valid_reports

ENTRY_LANE = 0
TOLL_WINDOW_SECONDS = 300
FREE_CARS = 2
FREE_FLOW_SPEED = 60
PIECE = ["xway", "dir", "seg"]


def entry_exit_flows(reports: DataFrame) -> DataFrame:
    """``entry_xway, entry_seg, exit_xway, exit_seg, n_journeys, avg_seconds``.

    A journey is an exit report whose vehicle's last report on an entry or exit
    lane was an entry. Resent reports count once, whatever speed they give.
    """
    ends = valid_reports(reports).where(F.col("lane").isin(ENTRY_LANE, EXIT_LANE))
    ends = ends.select("vid", "time", "lane", *PIECE).distinct()
    pairs = with_previous(ends, "vid", ["time", "lane", "xway", "dir", "seg"])
    journeys = pairs.where((F.col("lane") == EXIT_LANE) & (F.col("previous.lane") == ENTRY_LANE))
    flows = journeys.groupBy(
        F.col("previous.xway").alias("entry_xway"), F.col("previous.seg").alias("entry_seg"),
        F.col("xway").alias("exit_xway"), F.col("seg").alias("exit_seg"),
    )
    flows = flows.agg(F.count("*").alias("n_journeys"), F.sum(F.col("time") - F.col("previous.time")).alias("seconds"))
    return flows.withColumn("avg_seconds", F.expr("seconds div n_journeys")).drop("seconds")


def segment_tolls(reports: DataFrame, window_seconds: int = TOLL_WINDOW_SECONDS, free_cars: int = FREE_CARS, free_speed: int = FREE_FLOW_SPEED) -> DataFrame:
    """``xway, dir, seg, window_start, price`` where entering a segment costs something.

    A segment with more than ``free_cars`` vehicles and a mean speed below
    ``free_speed`` costs ``2 * (vehicles - free_cars) ** 2`` in the next window.
    ``reports`` are valid and distinct.
    """
    window = window_start("time", check_window_seconds(window_seconds))
    # First per vehicle, so that a shared id is summed up before the second shuffle.
    vehicles = reports.groupBy(*PIECE, window.alias("window"), "vid").agg(F.sum("speed").alias("speed"), F.count("*").alias("n"))
    traffic = vehicles.groupBy(*PIECE, "window").agg(F.count("*").alias("vehicles"), F.sum("speed").alias("speed"), F.sum("n").alias("n"))
    busy = traffic.where((F.col("vehicles") > free_cars) & (F.col("speed") < free_speed * F.col("n")))
    above = F.col("vehicles") - free_cars
    return busy.select(*PIECE, (F.col("window") + window_seconds).alias("window_start"), (2 * above * above).alias("price"))


def vehicle_toll_bills(reports: DataFrame, window_seconds: int = TOLL_WINDOW_SECONDS, free_cars: int = FREE_CARS, free_speed: int = FREE_FLOW_SPEED) -> DataFrame:
    """``vid, n_entries, n_tolled, toll``: what every vehicle pays.

    A vehicle enters a segment where its report shows another one than the report
    before, and pays what :func:`segment_tolls` asks for at that time. Repeated
    reports count once.
    """
    distinct = valid_reports(reports).select(*REQUIRED_FIELDS).distinct()
    # Which reports enter a segment doesn't depend on speed or lane.
    places = distinct.select("vid", "time", *PIECE).distinct()
    moves = with_previous(places, "vid", ["time", *PIECE])
    same = F.struct(*PIECE) == F.struct(*[F.col(f"previous.{name}") for name in PIECE])
    entries = moves.where(F.col("previous").isNull() | ~same).withColumn("window_start", window_start("time", window_seconds))
    counted = entries.groupBy("vid", *PIECE, "window_start").agg(F.count("*").alias("n"))
    billed = counted.join(segment_tolls(distinct, window_seconds, free_cars, free_speed), [*PIECE, "window_start"], "left")
    tolled = F.when(F.col("price").isNotNull(), F.col("n")).otherwise(0)
    return billed.groupBy("vid").agg(
        F.sum("n").alias("n_entries"), F.sum(tolled).alias("n_tolled"), F.sum(F.coalesce(F.col("price") * F.col("n"), F.lit(0))).alias("toll")
    )


def run_entry_exit_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entry_exit_flows(read_position_reports(spark, tables_dir))


def run_vehicle_toll_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_toll_bills(read_position_reports(spark, tables_dir))
