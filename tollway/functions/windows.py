"""Tumbling event-time windows on the integer report clock.

Report time is whole seconds. A tumbling window of ``seconds`` is the half-open
interval ``[w, w + seconds)`` with ``w = floor(time / seconds) * seconds``, so
windows are aligned on time 0. Batch jobs bucket with integer arithmetic; a
streaming job also needs Spark's ``window`` struct on a timestamp column so the
watermark can close windows, and both give the same ``window_start``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest window length for which the packed ordering keys of
# ``functions.ordering`` stay inside a signed 64-bit long.
MAX_PACKED_WINDOW_SECONDS = 2**31


def check_window_seconds(seconds: int) -> int:
    """Validate a window length given by a caller; raises ValueError."""
    if seconds is None:
        raise ValueError("window_seconds is required")
    seconds = int(seconds)
    if seconds <= 0:
        raise ValueError(f"window_seconds must be positive, got {seconds}")
    return seconds


def window_start(time: Column | str, seconds: int | Column) -> Column:
    """Start of the tumbling window holding ``time``: floor(time / seconds) * seconds.

    ``pmod`` keeps the remainder non-negative, so negative times land in the
    window below them, as with Spark's ``window``.
    """
    t = F.col(time) if isinstance(time, str) else time
    s = seconds if isinstance(seconds, Column) else F.lit(int(seconds)).cast("bigint")
    return t - F.pmod(t, s)


#: Latest second that counts for watermarks. Later reports close windows as if
#: they came at that second, and reports before time 0 as if at 0.
LAST_EVENT_SECOND = 2**32


def limited_second(time: Column) -> Column:
    """The report second, moved into the range that watermarks cover."""
    return F.greatest(F.lit(0), F.least(time, F.lit(LAST_EVENT_SECOND)))


def event_timestamp(time: Column | str) -> Column:
    """The report second as a Spark timestamp, for watermarks and ``window``.

    Any valid second has one: those out of range are moved to its nearest end,
    while ``window_start`` stays exact.
    """
    t = F.col(time) if isinstance(time, str) else time
    return F.timestamp_seconds(limited_second(t))
