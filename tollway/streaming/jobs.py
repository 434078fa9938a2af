"""The report queries as streaming jobs.

Each factory returns a :class:`~tollway.streaming.runner.StreamingJob`; call
``run()`` to take the files landed so far and ``finish()`` at the end of the
input. The window logic is the batch plan's, so a window that received no
late report is emitted with exactly the batch row; a report that arrives after
its window was closed by the watermark is left out.

Feeds:

* the typed report feed (Parquet files of position reports), results appended
  to a Parquet folder that keeps ``window_start``;
* landed collector files of raw lines, parsed and validated on the fly, with
  malformed lines appended to a quarantine folder and results appended as
  headerless CSV partitioned by ``window_start`` (the hour is the folder name,
  not a CSV column).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import check_window_seconds
from ..operators.vehicles import fastest_per_xway
from ..operators.windowing import HOURLY
from ..plans import lanes, speeding, speeds
from ..plans.jobs import EXIT_LANE_COUNTS_CSV
from ..schema import EXIT_LANE, HOUR_SECONDS
from ..session import ship_package
from ..sources.report_lines import QUARANTINE_COLUMNS, TYPED_COLUMNS, checked_lines
from ..sources.reports import valid_reports
from .late import LateSplitWriter, hourly_counts_with_late
from .runner import LINES, REPORTS, BatchSink, FileSink, StreamingJob, Tally, flush_report
from .sources import line_file_stream


def _job(spark, landing, folder, output, build, flush, input_kind, watermark_delay, max_files_per_trigger,
         csv_columns=None, quarantine=None, name=None, state_partitions=None, tally=None) -> StreamingJob:
    if csv_columns is None:
        sink = FileSink(output)
    else:
        sink = FileSink(output, fmt="csv", columns=csv_columns, partition_by=["window_start"])
    return StreamingJob(
        spark,
        landing,
        folder,
        build,
        sink,
        flush_report=flush,
        input_kind=input_kind,
        watermark_delay=watermark_delay,
        max_files_per_trigger=max_files_per_trigger,
        quarantine=quarantine,
        query_name=name,
        state_partitions=state_partitions,
        tally=tally,
    )


def _exit_lane_tally(spark: SparkSession, output: str, fmt: str, columns: str) -> Tally:
    def emitted() -> DataFrame:
        return spark.read.schema(f"{columns}, window_start bigint").format(fmt).load(output)

    return Tally(F.col("lane") == EXIT_LANE, HOUR_SECONDS, emitted)


def exit_lane_stream(
    spark: SparkSession,
    landing: str,
    folder: str,
    output: str,
    per_xway: bool = False,
    distinct: bool = False,
    approx: bool = False,
    watermark_delay: int = 0,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingJob:
    """Hourly exit-lane counts (or distinct vehicles) over the typed feed. The job
    can tell how many reports its counts left out as late."""

    def build(reports: DataFrame) -> DataFrame:
        return lanes.exit_lane_counts(reports, per_xway=per_xway, distinct=distinct, approx=approx, streaming=True)

    tally = None if distinct or approx else _exit_lane_tally(spark, output, "parquet", "n_reports bigint")
    return _job(spark, landing, folder, output, build, flush_report(lane=EXIT_LANE), REPORTS,
                watermark_delay, max_files_per_trigger, state_partitions=state_partitions, tally=tally)


def lane_hourly_stream(spark, landing, folder, output, watermark_delay=0, max_files_per_trigger=1, state_partitions: int | None = None) -> StreamingJob:
    """Hourly report counts per lane over the typed feed."""
    return _job(spark, landing, folder, output, lambda r: lanes.lane_hourly_counts(r, streaming=True),
                flush_report(), REPORTS, watermark_delay, max_files_per_trigger, state_partitions=state_partitions)


def vehicle_hourly_stream(spark, landing, folder, output, watermark_delay=0, max_files_per_trigger=1, state_partitions: int | None = None) -> StreamingJob:
    """Network-wide hourly vehicle mean speeds over the typed feed."""
    return _job(spark, landing, folder, output, lambda r: speeds.vehicle_hourly_speeds(r, streaming=True),
                flush_report(), REPORTS, watermark_delay, max_files_per_trigger, state_partitions=state_partitions)


def stretch_volume_stream(spark, landing, folder, output, watermark_delay=0, max_files_per_trigger=1,
                          state_partitions: int | None = None) -> StreamingJob:
    """Hourly report count and truncated mean speed per xway, dir and seg
    (traffic volume on every stretch) over the typed feed."""
    return _job(spark, landing, folder, output, lambda r: lanes.xway_segment_hourly_counts(r, streaming=True),
                flush_report(), REPORTS, watermark_delay, max_files_per_trigger,
                state_partitions=state_partitions)


def network_fastest_stream(spark, landing, folder, output, watermark_delay=0, max_files_per_trigger=1,
                           state_partitions: int | None = None) -> StreamingJob:
    """Per hour and xway, the vehicle with the highest hourly mean speed over
    the whole network, from the typed feed."""
    return _job(spark, landing, folder, output, lambda r: speeds.xway_hourly_fastest(r, streaming=True),
                flush_report(), REPORTS, watermark_delay, max_files_per_trigger,
                state_partitions=state_partitions)


def xway_changes_stream(spark, landing, folder, output, watermark_delay=0, max_files_per_trigger=1,
                        state_partitions: int | None = None) -> StreamingJob:
    """Vehicle-hours whose reports span more than one xway, with first and
    last labels, from the typed feed."""
    return _job(spark, landing, folder, output, lambda r: speeds.vehicle_xway_changes(r, streaming=True),
                flush_report(), REPORTS, watermark_delay, max_files_per_trigger,
                state_partitions=state_partitions)


def segment_speed_stream(spark, landing, folder, output, segment=speeds.DEFAULT_SEGMENT, fastest=False,
                         watermark_delay=0, max_files_per_trigger=1, state_partitions: int | None = None) -> StreamingJob:
    """Per-vehicle hourly means on one segment, or (``fastest``) the fastest
    vehicle per hour and xway there, over the typed feed."""
    seg = int(segment)

    def build(reports: DataFrame) -> DataFrame:
        if fastest:
            return speeds.segment_fastest_vehicle(reports, seg, streaming=True)
        return speeds.segment_vehicle_speeds(reports, seg, streaming=True)

    return _job(spark, landing, folder, output, build, flush_report(seg=seg), REPORTS,
                watermark_delay, max_files_per_trigger, state_partitions=state_partitions)


def _speeding_flush(start_segment: int, end_segment: int) -> dict | None:
    # A stretch with start above end selects nothing, so there is nothing to close.
    if int(start_segment) > int(end_segment):
        return None
    return flush_report(dir=speeding.EASTBOUND, seg=int(start_segment))


def speeding_stream(spark, landing, folder, output, speed_limit=speeding.DEFAULT_SPEED_LIMIT,
                    window_seconds=speeding.DEFAULT_WINDOW_SECONDS, start_segment=speeding.DEFAULT_START_SEGMENT,
                    end_segment=speeding.DEFAULT_END_SEGMENT, watermark_delay=0, max_files_per_trigger=1, state_partitions: int | None = None) -> StreamingJob:
    """Speeding lists per window and xway over the typed feed. A non-positive
    window length is rejected before the job is built."""
    w = check_window_seconds(window_seconds)

    def build(reports: DataFrame) -> DataFrame:
        return speeding.speeding_vehicles(reports, speed_limit, w, start_segment, end_segment, streaming=True)

    return _job(spark, landing, folder, output, build, _speeding_flush(start_segment, end_segment), REPORTS,
                watermark_delay, max_files_per_trigger, state_partitions=state_partitions)


def late_reports_stream(spark, landing, folder, counts_output, late_output, watermark_delay=0,
                        max_files_per_trigger=1, state_partitions: int | None = None) -> StreamingJob:
    """Hourly report counts per xway to ``counts_output`` and, as a side
    output, every report left out because its hour had closed, to
    ``late_output`` (see ``streaming.late``)."""
    ship_package(spark)
    return StreamingJob(
        spark,
        landing,
        folder,
        lambda r: hourly_counts_with_late(valid_reports(r)),
        BatchSink(LateSplitWriter(counts_output, late_output)),
        flush_report=flush_report(),
        input_kind=REPORTS,
        watermark_delay=watermark_delay,
        max_files_per_trigger=max_files_per_trigger,
        state_partitions=state_partitions,
    )


# Jobs over landed collector files of raw lines.


def exit_lane_lines_job(spark, landing, folder, output, quarantine, watermark_delay=0,
                        max_files_per_trigger=1, state_partitions: int | None = None,
                        input_kind: str = LINES) -> StreamingJob:
    """Hourly exit-lane counts from landed report files, appended once per
    closed hour as headerless ``time, xway, lane, n_reports`` CSV under
    ``window_start=<hour>/``; malformed lines go to ``quarantine``. With
    ``input_kind=CSV_FILES`` the collectors' own CSV files are read. The job can
    tell how many reports it left out as late."""
    return _job(spark, landing, folder, output, lambda r: lanes.exit_lane_counts(r, streaming=True),
                flush_report(lane=EXIT_LANE), input_kind, watermark_delay, max_files_per_trigger,
                csv_columns=["time", "xway", "lane", "n_reports"], quarantine=quarantine,
                state_partitions=state_partitions, tally=_exit_lane_tally(spark, output, "csv", EXIT_LANE_COUNTS_CSV))


def speeding_lines_job(spark, landing, folder, output, quarantine, speed_limit=speeding.DEFAULT_SPEED_LIMIT,
                       window_seconds=speeding.DEFAULT_WINDOW_SECONDS, start_segment=speeding.DEFAULT_START_SEGMENT,
                       end_segment=speeding.DEFAULT_END_SEGMENT, watermark_delay=0,
                       max_files_per_trigger=1, state_partitions: int | None = None) -> StreamingJob:
    """Speeding lists from landed report files, appended per closed window as
    headerless ``time, xway, n_vehicles, vids`` CSV under
    ``window_start=<start>/``. Rejects a non-positive window before starting."""
    w = check_window_seconds(window_seconds)

    def build(reports: DataFrame) -> DataFrame:
        return speeding.speeding_vehicles(reports, speed_limit, w, start_segment, end_segment, streaming=True)

    return _job(spark, landing, folder, output, build, _speeding_flush(start_segment, end_segment), LINES,
                watermark_delay, max_files_per_trigger,
                csv_columns=["time", "xway", "n_vehicles", "vids"], quarantine=quarantine,
                state_partitions=state_partitions)


class SegmentSpeedWriter:
    """Writes one micro-batch of closed per-vehicle hours to both folders.

    Both outputs come from the same per-vehicle aggregate. Each hour is
    written as its own ``window_start=<hour>`` partition with dynamic
    partition overwrite, so replaying a batch after a failure rewrites exactly
    the hours it holds, in both folders, and leaves nothing doubled.
    """

    def __init__(self, speeds_output: str, fastest_output: str):
        self.speeds_output = speeds_output
        self.fastest_output = fastest_output

    def _write(self, df: DataFrame, path: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("header", "false")
            .partitionBy("window_start")
            .csv(path)
        )

    def write_speeds(self, per_vehicle: DataFrame) -> None:
        self._write(per_vehicle.select("vid", "xway", "avg_speed", "window_start"), self.speeds_output)

    def write_fastest(self, per_vehicle: DataFrame) -> None:
        fastest = fastest_per_xway(per_vehicle, HOURLY, []).select("vid", "xway", "avg_speed", "window_start")
        self._write(fastest, self.fastest_output)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.write_speeds(batch)
            self.write_fastest(batch)
        finally:
            batch.unpersist()


def segment_speed_lines_job(spark, landing, folder, speeds_output, fastest_output, quarantine,
                            segment=speeds.DEFAULT_SEGMENT, watermark_delay=0, max_files_per_trigger=1,
                            writer: SegmentSpeedWriter | None = None, state_partitions: int | None = None) -> StreamingJob:
    """The segment speed job from landed report files: one hourly per-vehicle
    aggregate feeds the per-vehicle CSV folder and the fastest-vehicle CSV
    folder (both ``vid, xway, avg_speed`` under ``window_start=<hour>/``)."""
    seg = int(segment)

    def build(reports: DataFrame) -> DataFrame:
        return speeds.segment_vehicle_speeds(reports, seg, streaming=True)

    return StreamingJob(
        spark,
        landing,
        folder,
        build,
        BatchSink(writer or SegmentSpeedWriter(speeds_output, fastest_output)),
        flush_report=flush_report(seg=seg),
        input_kind=LINES,
        watermark_delay=watermark_delay,
        max_files_per_trigger=max_files_per_trigger,
        quarantine=quarantine,
        state_partitions=state_partitions,
    )


class IngestWriter:
    """Writes one micro-batch of landed lines: typed rows to ``table`` and
    malformed lines to ``quarantine``, each under ``batch_id=<n>/`` with
    overwrite, so a replayed batch replaces its own output and nothing else."""

    def __init__(self, table: str, quarantine: str):
        self.table = table
        self.quarantine = quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checked = checked_lines(batch).persist()
        try:
            ok = F.col("reason").isNull()
            checked.where(ok).select(*TYPED_COLUMNS).write.mode("overwrite").parquet(
                os.path.join(self.table, f"batch_id={batch_id}")
            )
            checked.where(~ok).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
                os.path.join(self.quarantine, f"batch_id={batch_id}")
            )
        finally:
            checked.unpersist()


def ingest_lines_stream(spark: SparkSession, landing: str, folder: str, table: str, quarantine: str,
                        max_files_per_trigger: int = 1):
    """Continuously parse landed report files into a typed table and a
    quarantine, exactly once across stops: the file source's checkpoint
    records which files each batch took, and a batch's output is replaced
    whole when the batch is replayed. Returns the (started) query; nothing
    is windowed, so no report is dropped as late."""
    lines = line_file_stream(spark, landing, max_files_per_trigger)
    return (
        lines.writeStream.foreachBatch(IngestWriter(table, quarantine))
        .option("checkpointLocation", os.path.join(folder, "state"))
        .trigger(availableNow=True)
        .start()
    )
