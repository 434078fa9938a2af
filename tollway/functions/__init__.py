"""Scalar column expressions: windows, ordering keys, speeds, line checks."""

from .speeds import format_id_list, truncated_mean
from .windows import check_window_seconds, event_timestamp, window_start

__all__ = [
    "check_window_seconds",
    "event_timestamp",
    "format_id_list",
    "truncated_mean",
    "window_start",
]
