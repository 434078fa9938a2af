"""The three report programs as file jobs: landed CSV lines in, headerless
CSV folders out.

Every job checks all eight fields of every line in one pass. In that pass it
stages the malformed lines with their reason (``status=malformed``) and, of the
well-formed reports, those its programs read (``status=ok``):

* fail mode (the default) counts the malformed lines and raises before any
  output folder is written;
* drop mode optionally writes the malformed lines to a quarantine folder;
* the programs then read only the staged reports.

Output folders are checked up front and never overwritten. The staged table
lives under the session's checkpoint folder and goes when the job ends, also
when it fails. Drop mode without a quarantine reads the lines once for a single
program, so it parses them on the fly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import check_window_seconds
from ..operators.vehicles import fastest_per_xway
from ..operators.windowing import HOURLY
from ..session import checkpoint_root, work_folder
from ..sinks.csv import read_headerless_csv, refuse_existing, write_headerless_csv
from ..sources.report_lines import (
    LINE_KEYS,
    MALFORMED,
    OK,
    QUARANTINE_COLUMNS,
    STAGED_SCHEMA_DDL,
    checked_lines,
    read_landed_files,
    read_report_lines,
    staged_rows,
)
from ..schema import EXIT_LANE, REQUIRED_FIELDS
from .lanes import exit_lane_counts
from .speeding import (
    DEFAULT_END_SEGMENT,
    DEFAULT_SPEED_LIMIT,
    DEFAULT_START_SEGMENT,
    DEFAULT_WINDOW_SECONDS,
    EASTBOUND,
    speeding_vehicles,
)
from .speeds import DEFAULT_SEGMENT, hourly_vehicle_rows

EXIT_LANE_COUNTS_CSV = "time bigint, xway int, lane int, n_reports bigint"
SPEEDING_VEHICLES_CSV = "time bigint, xway int, n_vehicles bigint, vids string"
SEGMENT_SPEEDS_CSV = "vid bigint, xway int, avg_speed bigint"

FAIL = "fail"
DROP = "drop"


class MalformedInputError(ValueError):
    """Fail mode found malformed lines; nothing was written."""


@contextmanager
def _checked_reports(
    spark: SparkSession,
    lines: DataFrame,
    outputs: list[str],
    on_malformed: str,
    quarantine: str | None,
    programs: list[Column],
) -> Iterator[DataFrame]:
    """The well-formed reports that one of ``programs``, given as filters, reads."""
    if on_malformed not in (FAIL, DROP):
        raise ValueError(f"on_malformed must be {FAIL!r} or {DROP!r}, got {on_malformed!r}")
    refuse_existing(spark, *outputs, quarantine)
    checkpoint_root(spark)
    wanted = reduce(Column.__or__, programs)
    checked = checked_lines(lines)
    if on_malformed == DROP and quarantine is None and len(programs) == 1:
        yield checked.where(F.col("reason").isNull() & wanted).select(*REQUIRED_FIELDS)
        return
    folder = work_folder(spark, "staged-report-lines")
    try:
        _needed_rows(checked, wanted).write.mode("errorifexists").partitionBy("status").parquet(folder)
        rows = spark.read.schema(STAGED_SCHEMA_DDL).parquet(folder)
        malformed = rows.where(F.col("status") == F.lit(MALFORMED)).select(*QUARANTINE_COLUMNS)
        if on_malformed == FAIL:
            _refuse_malformed(malformed)
        if quarantine is not None:
            malformed.write.mode("errorifexists").parquet(quarantine)
        yield rows.where(F.col("status") == F.lit(OK)).select(*REQUIRED_FIELDS)
    finally:
        _remove(spark, folder)


def _needed_rows(checked: DataFrame, wanted: Column) -> DataFrame:
    """Malformed lines, and of the others those wanted, without what no program reads."""
    malformed = F.col("reason").isNotNull()
    unread = {name: F.when(malformed, F.col(name)) for name in ("pos", *LINE_KEYS)}
    return staged_rows(checked.where(malformed | wanted).withColumns(unread))


def _refuse_malformed(malformed: DataFrame) -> None:
    n_bad = malformed.count()
    if n_bad:
        first = malformed.orderBy("source_file", "landed_at", "line_no").first()
        raise MalformedInputError(
            f"{n_bad} malformed report line(s); first: {first['source_file']} line {first['line_no']}"
            f" ({first['reason']}); nothing was written"
        )


def _remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _on_exit_lane() -> Column:
    return F.col("lane") == F.lit(EXIT_LANE)


def _on_stretch(start_segment: int, end_segment: int) -> Column:
    return (F.col("dir") == F.lit(EASTBOUND)) & F.col("seg").between(int(start_segment), int(end_segment))


def _on_segment(segment: int) -> Column:
    return F.col("seg") == F.lit(int(segment))


def _write_exit_lanes(reports: DataFrame, output: str) -> None:
    write_headerless_csv(exit_lane_counts(reports).select("time", "xway", "lane", "n_reports"), output)


def _write_speeding(reports: DataFrame, output: str, *parameters: int) -> None:
    result = speeding_vehicles(reports, *parameters)
    write_headerless_csv(result.select("time", "xway", "n_vehicles", "vids"), output)


def _write_segment_speeds(reports: DataFrame, speeds_output: str, fastest_output: str, segment: int) -> None:
    """Both outputs come from one aggregate per vehicle, worked out once."""
    per_vehicle = hourly_vehicle_rows(reports.where(_on_segment(segment)), [])
    per_vehicle = per_vehicle.select("window_start", "vid", "xway", "avg_speed").checkpoint(eager=True)
    write_headerless_csv(per_vehicle.select("vid", "xway", "avg_speed"), speeds_output)
    fastest = fastest_per_xway(per_vehicle, HOURLY, []).select("vid", "xway", "avg_speed")
    write_headerless_csv(fastest, fastest_output)


def exit_lane_counts_job(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    on_malformed: str = FAIL,
    quarantine: str | None = None,
) -> DataFrame:
    """Hourly exit-lane counts over all expressways, written to ``output`` as
    ``time, xway, lane, n_reports``. Returns the rows written."""
    with _checked_reports(spark, lines, [output], on_malformed, quarantine, [_on_exit_lane()]) as reports:
        _write_exit_lanes(reports, output)
    return read_headerless_csv(spark, output, EXIT_LANE_COUNTS_CSV)


def speeding_vehicles_job(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    speed_limit: int = DEFAULT_SPEED_LIMIT,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    start_segment: int = DEFAULT_START_SEGMENT,
    end_segment: int = DEFAULT_END_SEGMENT,
    on_malformed: str = FAIL,
    quarantine: str | None = None,
) -> DataFrame:
    """Speeding lists per window and first-report xway, written to ``output``
    as ``time, xway, n_vehicles, vids``. A non-positive window is rejected
    before anything is read."""
    check_window_seconds(window_seconds)
    program = _on_stretch(start_segment, end_segment)
    with _checked_reports(spark, lines, [output], on_malformed, quarantine, [program]) as reports:
        _write_speeding(reports, output, speed_limit, window_seconds, start_segment, end_segment)
    return read_headerless_csv(spark, output, SPEEDING_VEHICLES_CSV)


def segment_speed_job(
    spark: SparkSession,
    lines: DataFrame,
    speeds_output: str,
    fastest_output: str,
    segment: int = DEFAULT_SEGMENT,
    on_malformed: str = FAIL,
    quarantine: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Per-vehicle hourly means on ``segment`` to ``speeds_output`` and the
    fastest vehicle per hour and xway to ``fastest_output``, both as
    ``vid, xway, avg_speed`` (the hour is not written, so equal rows of
    different hours all stay)."""
    outputs = [speeds_output, fastest_output]
    with _checked_reports(spark, lines, outputs, on_malformed, quarantine, [_on_segment(segment)]) as reports:
        _write_segment_speeds(reports, speeds_output, fastest_output, segment)
    return (
        read_headerless_csv(spark, speeds_output, SEGMENT_SPEEDS_CSV),
        read_headerless_csv(spark, fastest_output, SEGMENT_SPEEDS_CSV),
    )


#: Folders that ``all_programs_job`` writes within its output folder.
PROGRAM_OUTPUTS = ("exit_lanes", "speeding", "segment_speed", "segment_fastest")


def all_programs_job(
    spark: SparkSession,
    landing: str,
    output: str,
    speed_limit: int = DEFAULT_SPEED_LIMIT,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    start_segment: int = DEFAULT_START_SEGMENT,
    end_segment: int = DEFAULT_END_SEGMENT,
    segment: int = DEFAULT_SEGMENT,
    on_malformed: str = FAIL,
    quarantine: str | None = None,
) -> DataFrame:
    """All three report programs over the raw CSV files in ``landing``.

    Each line is checked once for all programs, whose CSV folders (see
    ``PROGRAM_OUTPUTS``) go into ``output``. Returns every line written, as
    ``output`` (the folder's name) and ``line``.
    """
    check_window_seconds(window_seconds)
    exit_lanes, speeding, speeds, fastest = folders = [os.path.join(output, name) for name in PROGRAM_OUTPUTS]
    programs = [_on_exit_lane(), _on_stretch(start_segment, end_segment), _on_segment(segment)]
    lines = read_landed_files(spark, landing)
    with _checked_reports(spark, lines, folders, on_malformed, quarantine, programs) as reports:
        _write_exit_lanes(reports, exit_lanes)
        _write_speeding(reports, speeding, speed_limit, window_seconds, start_segment, end_segment)
        _write_segment_speeds(reports, speeds, fastest, segment)
    written = [
        spark.read.text(folder).select(F.lit(name).alias("output"), F.col("value").alias("line"))
        for name, folder in zip(PROGRAM_OUTPUTS, folders, strict=True)
    ]
    return reduce(DataFrame.union, written)


# Table-level runners: drop mode over the report_lines table, outputs in new
# folders under the checkpoint folder, rows read back from the CSV written.


def run_exit_lane_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_report_lines(spark, tables_dir)
    return exit_lane_counts_job(
        spark,
        lines,
        work_folder(spark, "exit-lane-counts"),
        on_malformed=DROP,
        quarantine=work_folder(spark, "exit-lane-counts-quarantine"),
    )


def run_speeding_vehicles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_report_lines(spark, tables_dir)
    return speeding_vehicles_job(
        spark,
        lines,
        work_folder(spark, "speeding-vehicles"),
        on_malformed=DROP,
        quarantine=work_folder(spark, "speeding-vehicles-quarantine"),
    )


def run_segment_speed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_report_lines(spark, tables_dir)
    speeds, _ = segment_speed_job(
        spark,
        lines,
        work_folder(spark, "segment-speeds"),
        work_folder(spark, "segment-fastest"),
        on_malformed=DROP,
        quarantine=work_folder(spark, "segment-speed-quarantine"),
    )
    return speeds


def run_segment_fastest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_report_lines(spark, tables_dir)
    _, fastest = segment_speed_job(
        spark,
        lines,
        work_folder(spark, "segment-speeds"),
        work_folder(spark, "segment-fastest"),
        on_malformed=DROP,
    )
    return fastest
