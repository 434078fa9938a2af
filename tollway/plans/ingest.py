"""Turning landed report lines into typed reports, a quarantine and a
per-file validation summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.report_lines import (
    checked_lines,
    header_flag,
    malformed_lines,
    read_report_lines,
    well_formed_reports,
)


def ingest_report_lines(lines: DataFrame) -> DataFrame:
    """One typed report per well-formed line (a file that landed twice gives
    its rows twice): the eight values, ``source_file``, ``line_no``,
    ``landed_at``. Nothing is windowed, so late reports are kept."""
    return well_formed_reports(checked_lines(lines))


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line with ``reason`` (too_few_fields, not_an_integer,
    out_of_range) and the 1-based ``field_index`` of the first bad field."""
    return malformed_lines(checked_lines(lines))


def report_file_validation(lines: DataFrame) -> DataFrame:
    """Per landing (source_file, landed_at): line counts, well-formed and
    malformed lines, whether line 1 is the exact header, and the first
    malformed line number. A header counts as malformed."""
    checked = checked_lines(lines)
    bad = F.col("reason").isNotNull()
    return checked.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~bad, F.lit(1))).alias("n_valid"),
        F.count(F.when(bad, F.lit(1))).alias("n_malformed"),
        F.coalesce(F.max(header_flag()), F.lit(False)).alias("has_header"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
    ).select(
        "source_file",
        "landed_at",
        F.col("n_lines").cast("bigint"),
        F.col("n_valid").cast("bigint"),
        F.col("n_malformed").cast("bigint"),
        "has_header",
        F.col("first_bad_line").cast("int"),
    )


def run_ingest_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_report_lines(read_report_lines(spark, tables_dir))


def run_quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_malformed_lines(read_report_lines(spark, tables_dir))


def run_report_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_file_validation(read_report_lines(spark, tables_dir))
