"""Streaming inputs: landing folders of report files.

A landing folder receives files over time. Spark's file source takes new
files in modification-time order, at most ``max_files_per_trigger`` per
micro-batch, and its checkpoint remembers which files were taken, so a
restarted job never reads a file twice.

Three layouts are read:

* typed reports (the position-report columns), as Parquet files;
* raw report lines (``source_file, line_no, line, landed_at``), one Parquet
  file per landed collector file;
* the collectors' CSV files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import event_timestamp
from ..schema import POSITION_REPORT_SCHEMA, REPORT_LINE_SCHEMA
from ..sources.report_lines import text_line_columns


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on its file system if it is missing."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def _file_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    ensure_folder(spark, landing)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def report_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Typed position reports from the Parquet files landing in ``landing``
    (``None``: every new file in one micro-batch)."""
    return _file_stream(spark, landing, POSITION_REPORT_SCHEMA, max_files_per_trigger)


def line_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Raw report lines from the Parquet files landing in ``landing``
    (``None``: every new file in one micro-batch)."""
    return _file_stream(spark, landing, REPORT_LINE_SCHEMA, max_files_per_trigger)


def csv_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Lines of the CSV files landing in ``landing`` or its subfolders, each with
    its place but not its number (see ``number_lines``)."""
    ensure_folder(spark, landing)
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(landing).select(*text_line_columns())


def with_event_time(reports: DataFrame, delay_seconds: int) -> DataFrame:
    """Add the ``event_ts`` timestamp and declare the event-time watermark.

    The watermark is the greatest event time seen in earlier micro-batches
    less ``delay_seconds``; a window whose end it has passed is closed and
    emitted once, and later reports for it are dropped. Filters written after
    this step are still evaluated before it, so only reports that pass them
    move the watermark. An ``event_ts`` that ``reports`` already has is kept.
    """
    if delay_seconds < 0:
        raise ValueError("watermark delay must not be negative")
    if "event_ts" not in reports.columns:
        reports = reports.withColumn("event_ts", event_timestamp(F.col("time")))
    return reports.withWatermark(
        "event_ts", f"{int(delay_seconds)} seconds"
    )
