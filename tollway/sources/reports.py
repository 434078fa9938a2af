"""Reading the typed position-report feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import POSITION_REPORT_SCHEMA, REQUIRED_FIELDS


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position_reports table with its declared schema.

    Columns a query does not use are pruned from the Parquet scan by Catalyst,
    and null checks and filters are pushed into it.
    """
    return spark.read.schema(POSITION_REPORT_SCHEMA).parquet(table_path(tables_dir, "position_reports"))


def valid_reports(reports: DataFrame) -> DataFrame:
    """Reports with every field a query reads present.

    ``pos`` and ``recv_time`` are not required: no aggregate reads them.
    Repeated and late rows are kept; they count like any other report.
    """
    cond = None
    for name in REQUIRED_FIELDS:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return reports.where(cond)
