"""Windowed report and vehicle counts.

All of these are hash aggregations with map-side partial aggregation, so a
window that holds a large share of all reports (one hour, one hot vehicle id)
is reduced to one partial row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import FirstReportLabel
from .windowing import Windowing

# Relative standard deviation asked of HyperLogLog++ for approximate distinct
# counts. At 3% a 15% miss is a five-sigma event, small groups are counted
# almost exactly, and each group's sketch stays about 2,000 registers.
APPROX_RSD = 0.03


def labelled_counts(reports: DataFrame, w: Windowing, keys: list[str]) -> DataFrame:
    """Per window and ``keys``: least time, xway of the first report ordered
    by (time, vid, xway), and the number of reports."""
    label = FirstReportLabel(w.seconds)
    grouped = w.bucket(reports).groupBy(*w.keys, *keys)
    return grouped.agg(*label.aggs(), F.count(F.lit(1)).alias("n_reports")).select(
        *w.keys,
        *keys,
        label.time().alias("time"),
        label.xway().alias("xway_label"),
        "n_reports",
    )


def labelled_distinct_vehicles(reports: DataFrame, w: Windowing, keys: list[str]) -> DataFrame:
    """Per window and ``keys``: least time, first-report xway and the exact
    number of distinct vehicles.

    Two aggregations instead of a ``countDistinct``: reports collapse to one row
    per vehicle first (partially, map-side), then vehicles are counted. A hot
    vehicle id costs one row per map task, not one row per report.
    """
    label = FirstReportLabel(w.seconds)
    per_vehicle = w.bucket(reports).groupBy(*w.keys, *keys, "vid").agg(*label.aggs())
    return (
        per_vehicle.groupBy(*w.keys, *keys)
        .agg(*label.merge_aggs(), F.count(F.lit(1)).alias("n_vehicles"))
        .select(
            *w.keys,
            *keys,
            label.time().alias("time"),
            label.xway().alias("xway_label"),
            "n_vehicles",
        )
    )


def labelled_approx_vehicles(reports: DataFrame, w: Windowing, keys: list[str]) -> DataFrame:
    """As :func:`labelled_distinct_vehicles` with a HyperLogLog++ sketch per
    group: one pass, fixed memory per group, insensitive to repeated reports."""
    label = FirstReportLabel(w.seconds)
    return (
        w.bucket(reports)
        .groupBy(*w.keys, *keys)
        .agg(*label.aggs(), F.approx_count_distinct("vid", APPROX_RSD).alias("n_vehicles"))
        .select(
            *w.keys,
            *keys,
            label.time().alias("time"),
            label.xway().alias("xway_label"),
            "n_vehicles",
        )
    )


def report_and_vehicle_counts(reports: DataFrame, w: Windowing, keys: list[str], approx: bool = False) -> DataFrame:
    """Per window and ``keys``: reports, distinct vehicles and least time.

    Exact: per-vehicle partial counts, then a sum and a count of vehicles.
    Approximate: one pass with a sketch, capped at the report count.
    """
    bucketed = w.bucket(reports)
    if approx:
        return bucketed.groupBy(*w.keys, *keys).agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.approx_count_distinct("vid", APPROX_RSD).alias("n_vehicles"),
            F.min("time").alias("first_time"),
        ).withColumn("n_vehicles", F.least("n_vehicles", "n_reports"))
    per_vehicle = bucketed.groupBy(*w.keys, *keys, "vid").agg(
        F.count(F.lit(1)).alias("n"), F.min("time").alias("t")
    )
    return per_vehicle.groupBy(*w.keys, *keys).agg(
        F.sum("n").alias("n_reports"),
        F.count(F.lit(1)).alias("n_vehicles"),
        F.min("t").alias("first_time"),
    )
