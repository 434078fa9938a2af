"""Windowed aggregates shared by the batch and streaming queries."""

from .counts import (
    labelled_approx_vehicles,
    labelled_counts,
    labelled_distinct_vehicles,
    report_and_vehicle_counts,
)
from .vehicles import fastest_per_xway, speeding_rosters, vehicle_speeds, xway_changes
from .watermark import max_time_received_before
from .windowing import HOURLY, Windowing

__all__ = [
    "HOURLY",
    "Windowing",
    "fastest_per_xway",
    "labelled_approx_vehicles",
    "labelled_counts",
    "labelled_distinct_vehicles",
    "max_time_received_before",
    "report_and_vehicle_counts",
    "speeding_rosters",
    "vehicle_speeds",
    "xway_changes",
]
