"""Per-vehicle window aggregates and what is built on them.

A vehicle's window row carries its truncated mean speed and one expressway
label. The key is the vehicle alone, not (vehicle, expressway): a vehicle that
changes expressway inside a window gets one blended mean, labelled from its
first report (speeding lists) or its last report (segment speeds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import (
    decode_xway,
    fastest_key,
    fastest_speed,
    fastest_vid,
    first_xway_agg,
    key_xway,
    last_xway_agg,
    time_xway_key,
)
from ..functions.speeds import format_id_list, truncated_mean
from .windowing import Windowing


def vehicle_speeds(reports: DataFrame, w: Windowing, keys: list[str], label: str) -> DataFrame:
    """One row per window, ``keys`` and vehicle.

    Columns: the keys, ``vid``, ``time`` (least time), ``xway`` (of the first
    report by time then least xway when ``label == "first"``, of the last report
    by time then greatest xway when ``label == "last"``), ``n_reports`` and
    ``avg_speed``.
    """
    if label == "first":
        label_agg = first_xway_agg(w.seconds, "label_key")
    elif label == "last":
        label_agg = last_xway_agg(w.seconds, "label_key")
    else:
        raise ValueError(f"label must be 'first' or 'last', got {label!r}")
    agg = (
        w.bucket(reports)
        .groupBy(*w.keys, *keys, "vid")
        .agg(
            F.sum("speed").alias("speed_sum"),
            F.count(F.lit(1)).alias("n_reports"),
            F.min("time").alias("time"),
            label_agg,
        )
    )
    return agg.select(
        *w.keys,
        *keys,
        "vid",
        "time",
        decode_xway(w.seconds, "label_key").alias("xway"),
        "n_reports",
        truncated_mean("speed_sum", "n_reports").alias("avg_speed"),
    )


def speeding_rosters(speeders: DataFrame, w: Windowing, keys: list[str]) -> DataFrame:
    """Per window, ``keys`` and first-report xway: least first time, number of
    speeders and their ids as ``[ a - b ]``, ascending as numbers.

    The id list is the one piece of state that grows inside a group: the output
    row must hold every id. ``collect_list`` aggregates partially per map task,
    so each task ships one list per group.
    """
    return (
        speeders.groupBy(*w.keys, *keys, "xway")
        .agg(
            F.min("time").alias("time"),
            F.count(F.lit(1)).alias("n_vehicles"),
            F.collect_list("vid").alias("ids"),
        )
        .withColumn("vids", format_id_list("ids"))
        .drop("ids")
    )


def fastest_per_xway(vehicle_rows: DataFrame, w: Windowing, keys: list[str]) -> DataFrame:
    """Per window, ``keys`` and xway, the vehicle row with the highest mean
    speed; a tie goes to the least vid. A top-1 hash aggregate over one packed
    key, not a sort or a window."""
    best = vehicle_rows.groupBy(*w.keys, *keys, "xway").agg(F.min(fastest_key()).alias("best"))
    return best.select(
        *w.keys,
        *keys,
        fastest_vid("best").alias("vid"),
        "xway",
        fastest_speed("best").alias("avg_speed"),
    )


def xway_changes(reports: DataFrame, w: Windowing) -> DataFrame:
    """Vehicle-windows whose reports carry more than one distinct xway.

    Reports first collapse per (window, vid, xway) with their count and their
    first and last times; the second aggregation per (window, vid) then counts
    distinct xways and picks the first and last labels. Both are hash
    aggregations with partial aggregation.
    """
    per_xway = (
        w.bucket(reports)
        .groupBy(*w.keys, "vid", "xway")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("time").alias("time_min"),
            F.max("time").alias("time_max"),
        )
    )
    packed = w.seconds <= 2**31
    first = time_xway_key("time_min") if packed else F.struct(F.col("time_min").alias("time"), F.col("xway"))
    last = time_xway_key("time_max") if packed else F.struct(F.col("time_max").alias("time"), F.col("xway"))
    per_vehicle = per_xway.groupBy(*w.keys, "vid").agg(
        F.count(F.lit(1)).alias("n_xways"),
        F.sum("n").alias("n_reports"),
        F.min(first).alias("first"),
        F.max(last).alias("last"),
    )
    return per_vehicle.where(F.col("n_xways") > 1).select(
        *w.keys,
        "vid",
        (key_xway(F.col("first")) if packed else F.col("first.xway")).alias("first_xway"),
        (key_xway(F.col("last")) if packed else F.col("last.xway")).alias("last_xway"),
        "n_xways",
        "n_reports",
    )


__all__ = ["vehicle_speeds", "speeding_rosters", "fastest_per_xway", "xway_changes"]
