"""Running a windowed report query as a checkpointed Structured Streaming job.

A job reads a landing folder (typed reports, or raw lines it parses and
validates), declares the event-time watermark, builds its result with the
same plan functions the batch queries use, and appends each window to its
sink once the watermark closes it. Progress (files taken, window state, sink
commits) lives in the job's checkpoint folder, so a stopped job restarts
where it left off and never counts a file twice.

Ending the input. Spark closes a window only when a later report moves the
watermark past it, so the last windows of a finite input would stay open.
:meth:`StreamingJob.finish` drops one *flush report* into the job's own
control folder, which is part of the job's input. The flush report passes
the query's filters and carries a time far beyond any real report, so the
watermark passes every open window and they are all emitted; its own window
never closes, so it never reaches the output. After ``finish`` the job is
complete: reports landing later would be late.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.windows import LAST_EVENT_SECOND, event_timestamp, window_start
from ..schema import POSITION_REPORT_SCHEMA, REPORT_FIELDS, REPORT_SCHEMA
from ..sources.report_lines import checked_lines, malformed_lines, number_lines
from ..sources.reports import valid_reports
from .sources import csv_file_stream, ensure_folder, line_file_stream, report_file_stream, with_event_time

# Event time of the flush report: later than the end of any window that holds
# the last event second (and below the hold time of ``streaming.late``).
FLUSH_TIME = LAST_EVENT_SECOND + 2**31

REPORTS = "reports"
LINES = "lines"
CSV_FILES = "csv files"


@dataclass
class FileSink:
    """Append each emitted row to files in ``path`` (exactly once, through the
    sink's own commit log). ``partition_by`` columns become folder names, not
    file content."""

    path: str
    fmt: str = "parquet"
    columns: list[str] | None = None
    partition_by: list[str] = field(default_factory=list)

    def start(self, result: DataFrame, checkpoint: str, name: str | None = None, interval: str | None = None):
        out = result.select(*(self.columns + self.partition_by)) if self.columns else result
        writer = out.writeStream
        if name:
            writer = writer.queryName(name)
        writer = (
            writer.outputMode("append")
            .format(self.fmt)
            .option("path", self.path)
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
        if self.fmt == "csv":
            writer = writer.option("header", "false")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        return writer.start()


@dataclass
class BatchSink:
    """Hand each micro-batch of emitted rows to ``write(batch_df, batch_id)``,
    which must be idempotent: a batch is replayed after a failure."""

    write: Callable[[DataFrame, int], None]

    def start(self, result: DataFrame, checkpoint: str, name: str | None = None, interval: str | None = None):
        writer = result.writeStream
        if name:
            writer = writer.queryName(name)
        writer = writer.outputMode("append").foreachBatch(self.write).option("checkpointLocation", checkpoint)
        writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
        return writer.start()


@dataclass
class Tally:
    """What it takes to tell how many reports a job left out as late: which valid
    reports its query counts, in windows of which length, and the ``window_start``
    and ``n_reports`` of the rows it has emitted."""

    counts: Column
    window_seconds: int
    emitted: Callable[[], DataFrame]


@dataclass
class StreamingJob:
    """A windowed query over a landing folder.

    ``build`` turns the watermarked stream of typed reports into the result;
    ``flush_report`` is a report (dict of the eight fields) that passes the
    query's filters, or None when the query has no windows to close.
    """

    spark: SparkSession
    landing: str
    folder: str
    build: Callable[[DataFrame], DataFrame]
    sink: FileSink | BatchSink
    flush_report: dict | None = None
    input_kind: str = REPORTS
    watermark_delay: int = 0
    max_files_per_trigger: int = 1
    quarantine: str | None = None
    query_name: str | None = None
    state_partitions: int | None = None
    tally: Tally | None = None

    def __post_init__(self):
        if self.input_kind not in (REPORTS, LINES, CSV_FILES):
            raise ValueError(f"input_kind must be {REPORTS!r}, {LINES!r} or {CSV_FILES!r}")
        if self.watermark_delay < 0:
            raise ValueError("watermark delay must not be negative")

    @property
    def control(self) -> str:
        return os.path.join(self.folder, "control")

    @property
    def _schema(self) -> T.StructType:
        return POSITION_REPORT_SCHEMA if self.input_kind == REPORTS else REPORT_SCHEMA

    def _reports(self) -> DataFrame:
        if self.input_kind == REPORTS:
            data = report_file_stream(self.spark, self.landing, self.max_files_per_trigger)
        else:
            read = line_file_stream if self.input_kind == LINES else csv_file_stream
            lines = read(self.spark, self.landing, self.max_files_per_trigger)
            checked = checked_lines(lines)
            data = checked.where(F.col("reason").isNull()).select(*REPORT_FIELDS)
        ensure_folder(self.spark, self.control)
        control = self.spark.readStream.schema(self._schema).parquet(self.control)
        names = [f.name for f in self._schema.fields]
        seen = data.select(*names).withColumn("event_ts", event_timestamp("time"))
        return seen.unionByName(control.select(*names).withColumn("event_ts", F.timestamp_seconds("time")))

    def _start(self, start):
        """Start a query; a new query's state is split into
        ``state_partitions`` partitions (a restarted one keeps the number its
        checkpoint recorded)."""
        if self.state_partitions is None:
            return start()
        key = "spark.sql.shuffle.partitions"
        previous = self.spark.conf.get(key)
        self.spark.conf.set(key, str(int(self.state_partitions)))
        try:
            return start()
        finally:
            self.spark.conf.set(key, previous)

    def _run_main(self) -> None:
        result = self.build(with_event_time(self._reports(), self.watermark_delay))
        query = self._start(lambda: self.sink.start(result, os.path.join(self.folder, "state"), self.query_name))
        query.awaitTermination()

    def _start_side(self, interval: str | None = None):
        """A query without state that sets malformed lines aside and counts the
        reports the job takes, each file's in one micro-batch."""
        if self.tally is None and (self.quarantine is None or self.input_kind == REPORTS):
            return None
        read = {REPORTS: report_file_stream, LINES: line_file_stream, CSV_FILES: csv_file_stream}[self.input_kind]
        files = read(self.spark, self.landing, max_files_per_trigger=None)
        return BatchSink(self._write_side).start(files, os.path.join(self.folder, "side-state"), None, interval)

    def _write_side(self, batch: DataFrame, batch_id: int) -> None:
        """A repeated batch replaces its own output."""
        if self.input_kind == REPORTS:
            return self._write_taken(batch, batch_id)
        checked = checked_lines(number_lines(batch, self.landing) if self.input_kind == CSV_FILES else batch)
        counted = F.lit(False) if self.tally is None else self.tally.counts
        found = checked.where(F.col("reason").isNotNull() | counted).persist()
        try:
            if self.quarantine is not None:
                malformed_lines(found).write.mode("overwrite").parquet(os.path.join(self.quarantine, f"batch_id={batch_id}"))
            if self.tally is not None:
                self._write_taken(found.where(F.col("reason").isNull()), batch_id)
        finally:
            found.unpersist()

    def _write_taken(self, reports: DataFrame, batch_id: int) -> None:
        window = window_start("time", self.tally.window_seconds).alias("window_start")
        taken = valid_reports(reports).where(self.tally.counts).groupBy(window).agg(F.count("*").alias("n_taken"))
        taken.write.mode("overwrite").parquet(os.path.join(self.folder, "taken", f"batch_id={batch_id}"))

    def late_reports(self) -> DataFrame:
        """``window_start`` and ``n_late`` of closed windows that left reports out.

        Both totals come from what the job has written, so they hold across
        restarts. Windows close in order: all up to the last one emitted are closed.
        """
        if self.tally is None:
            raise ValueError("this job does not count its late reports")
        emitted = self.tally.emitted().groupBy("window_start").agg(F.sum("n_reports").alias("n_kept"))
        last = emitted.agg(F.max("window_start")).first()[0]
        taken = self.spark.read.schema("window_start bigint, n_taken bigint").parquet(os.path.join(self.folder, "taken"))
        closed = taken.where(F.col("window_start") <= F.lit(last).cast("bigint")).groupBy("window_start").agg(F.sum("n_taken").alias("n_taken"))
        late = closed.join(emitted, "window_start", "left").withColumn("n_late", F.col("n_taken") - F.coalesce("n_kept", F.lit(0)))
        return late.where("n_late > 0").select("window_start", "n_late")

    def _run_side(self) -> None:
        query = self._start_side()
        if query is not None:
            query.awaitTermination()

    def start(self, interval: str = "1 minute"):
        """Run continuously, taking new files every ``interval``; returns the
        main running query. :meth:`stop` stops it and the side query
        (state is kept); call :meth:`finish` afterwards to close the last
        windows."""
        result = self.build(with_event_time(self._reports(), self.watermark_delay))
        main = self._start(
            lambda: self.sink.start(result, os.path.join(self.folder, "state"), self.query_name, interval)
        )
        side = self._start_side(interval)
        self._running = [q for q in (main, side) if q is not None]
        return main

    def stop(self) -> None:
        """Stop the queries started by :meth:`start`."""
        for query in getattr(self, "_running", []):
            query.stop()
        self._running = []

    def run(self) -> None:
        """Take every file landed so far, then stop (state is kept)."""
        self._run_main()
        self._run_side()

    def finish(self) -> None:
        """Take the remaining files, then close and emit every open window. A job
        that counts its late reports logs their number."""
        self.run()
        if self.flush_report is None:
            return
        row = {name: None for name in self._schema.names}
        row.update(self.flush_report)
        row["time"] = FLUSH_TIME
        flush = self.spark.createDataFrame([tuple(row[n] for n in self._schema.names)], self._schema)
        flush.coalesce(1).write.mode("append").parquet(self.control)
        self._run_main()
        if self.tally is not None:
            n_late = self.late_reports().agg(F.sum("n_late")).first()[0] or 0
            logging.getLogger(__name__).info("%s: %d reports left out as late", self.folder, n_late)


def flush_report(**fields) -> dict:
    """A valid report with the given field values (others set to 0)."""
    base = {"vid": -1, "speed": 0, "xway": 0, "lane": 0, "dir": 0, "seg": 0, "pos": 0, "recv_time": FLUSH_TIME}
    base.update(fields)
    return base
