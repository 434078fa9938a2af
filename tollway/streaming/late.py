"""Streaming hourly counts per expressway with a side output of late reports.

Spark's windowed aggregation drops reports for windows its watermark has
closed and only counts them. This job keeps them: a custom stateful operator
(``applyInPandasWithState``) keyed by (hour, xway) holds each open hour's
running count and first time; a report whose hour the current watermark has
closed goes to the side output instead. An hour's count is emitted once, when
an event-time timeout at the hour's end fires. So, per hour and xway, the
emitted count plus the side rows equals every report received.

A busy expressway-hour is one key; so that it does not load one task, the key
also holds a salt (a hash of the report, ``SALTS`` values). Every salted part
of an hour closes at the same watermark, so all partial counts of an hour are
emitted in the same micro-batch, where the writer adds them up.

The watermark itself is declared on the reports' event time as usual. The
operator's own input filter for late rows would drop exactly the rows this
job must keep, so the column the operator sees as its event time is a
constant far beyond every report (``HOLD_TIME``): that filter never fires,
while timeouts and ``getCurrentWatermarkMs`` still follow the real watermark.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.windows import LAST_EVENT_SECOND, window_start
from ..schema import HOUR_SECONDS, POSITION_REPORT_SCHEMA

# A time beyond every report and the flush report, inside pandas' range.
HOLD_TIME = "2200-01-01 00:00:00"

# Stands in for the window of the flush report, the only one whose event time is
# past the last event second; no window starts there.
NO_WINDOW = -1

COUNT = "count"
LATE = "late"
SALTS = 16

_REPORT_COLUMNS = [f.name for f in POSITION_REPORT_SCHEMA.fields]
OUTPUT_SCHEMA = (
    "kind string, window_start bigint, n_reports bigint, first_time bigint, "
    "time bigint, vid bigint, speed int, xway int, lane int, dir int, seg int, pos int, recv_time bigint"
)
STATE_SCHEMA = "n_reports bigint, first_time bigint"
_OUT_COLUMNS = [c.split()[0] for c in OUTPUT_SCHEMA.split(", ")]


def _count_row(window_start_value: int, xway: int, n: int, first: int) -> pd.DataFrame:
    row = {c: [None] for c in _OUT_COLUMNS}
    row.update(kind=[COUNT], window_start=[window_start_value], xway=[xway], n_reports=[n], first_time=[first])
    return pd.DataFrame(row)[_OUT_COLUMNS]


def _count_or_divert(key, batches, state):
    """Per (hour, xway, salt): add on-time reports to the open count, divert
    reports for a closed hour, and emit the count when the hour closes."""
    ws, xway = int(key[0]), int(key[1])
    # An hour out of the range of watermarks closes with the nearest one in it.
    last = LAST_EVENT_SECOND - LAST_EVENT_SECOND % HOUR_SECONDS
    end_ms = (max(0, min(ws, last)) + HOUR_SECONDS) * 1000
    if ws == NO_WINDOW:
        return
    watermark = state.getCurrentWatermarkMs()
    if state.hasTimedOut:
        n, first = state.get
        state.remove()
        yield _count_row(ws, xway, int(n), int(first))
        return
    if watermark >= end_ms:
        for rows in batches:
            late = rows[_REPORT_COLUMNS].copy()
            late["kind"] = LATE
            late["window_start"] = ws
            late["n_reports"] = pd.Series([pd.NA] * len(late), index=late.index, dtype="Int64")
            late["first_time"] = pd.Series([pd.NA] * len(late), index=late.index, dtype="Int64")
            yield late[_OUT_COLUMNS]
        if state.exists:
            n, first = state.get
            state.remove()
            yield _count_row(ws, xway, int(n), int(first))
        return
    n, first = state.get if state.exists else (0, None)
    for rows in batches:
        earliest = int(rows["time"].min())
        n, first = int(n) + len(rows), earliest if first is None else min(int(first), earliest)
    state.update((n, first))
    # Fires once the watermark reaches the hour's end.
    state.setTimeoutTimestamp(end_ms - 1)


def hourly_counts_with_late(reports: DataFrame, salts: int = SALTS) -> DataFrame:
    """Stream of ``count`` rows (window_start, xway, n_reports, first_time;
    one per salted part of an hour) and ``late`` rows (the nine report
    columns and window_start).

    ``reports`` must already carry the event-time watermark (see
    ``streaming.sources.with_event_time``)."""
    keyed = reports.select(
        *_REPORT_COLUMNS,
        F.when(F.col("event_ts") > F.timestamp_seconds(F.lit(LAST_EVENT_SECOND)), F.lit(NO_WINDOW))
        .otherwise(window_start("time", HOUR_SECONDS))
        .alias("window_start"),
        F.pmod(F.xxhash64("vid", "time", "recv_time"), F.lit(int(salts))).alias("salt"),
        F.lit(HOLD_TIME).cast("timestamp").alias("hold_ts", metadata={"spark.watermarkDelayMs": 0}),
    )
    return keyed.groupBy("window_start", "xway", "salt").applyInPandasWithState(
        _count_or_divert, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


class LateSplitWriter:
    """Writes one micro-batch: counts to ``counts`` (salted parts added up)
    and late reports to ``late``, each under ``batch_id=<n>/`` with
    overwrite, so a replayed batch replaces only its own output."""

    def __init__(self, counts: str, late: str):
        self.counts = counts
        self.late = late

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (
                batch.where(F.col("kind") == F.lit(COUNT))
                .groupBy("window_start", "xway")
                .agg(F.sum("n_reports").alias("n_reports"), F.min("first_time").alias("first_time"))
                .write.mode("overwrite")
                .parquet(f"{self.counts}/batch_id={batch_id}")
            )
            (
                batch.where(F.col("kind") == F.lit(LATE))
                .select(*_REPORT_COLUMNS, "window_start")
                .write.mode("overwrite")
                .parquet(f"{self.late}/batch_id={batch_id}")
            )
        finally:
            batch.unpersist()
