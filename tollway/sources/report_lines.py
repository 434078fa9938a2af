"""Raw report lines from landed collector files.

Each row of a ``report_lines`` table is one line of a landed CSV file:
``source_file, line_no, line, landed_at``. Lines are checked field by field
(see ``functions.lines``); well-formed ones become typed reports and the rest
go to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.lines import with_line_checks
from ..schema import REPORT_FIELD_TYPES, REPORT_FIELDS, REPORT_HEADER
from .reports import table_path

LINE_KEYS = ("source_file", "line_no", "landed_at")
QUARANTINE_COLUMNS = ("source_file", "line_no", "landed_at", "line", "reason", "field_index")
TYPED_COLUMNS = REPORT_FIELDS + LINE_KEYS

# Layout of a staged parse: typed report fields, where the line came from, and
# for malformed lines the text and the reason. ``status`` partitions it.
STAGED_SCHEMA_DDL = (
    ", ".join(f"{n} {t.simpleString()}" for n, t in zip(REPORT_FIELDS, REPORT_FIELD_TYPES))
    + ", source_file string, line_no int, landed_at timestamp, line string, reason string,"
    " field_index int, status string"
)
OK = "ok"
MALFORMED = "malformed"


def read_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "report_lines"))


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed collector CSV files under ``root``, as report lines.

    Gives the ``report_lines`` layout: ``source_file`` (path relative to
    ``root``), ``line_no`` (1-based), ``line`` (without its line break) and
    ``landed_at`` (the file's modification time). A line ends at ``\n`` or
    ``\r\n``.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    return number_lines(raw.select(*text_line_columns()), root)


def text_line_columns() -> list[F.Column]:
    """A text file's line and where it was read, from Spark's text source."""
    return [
        F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value")).alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    ]


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Lines as read from text files under ``root``, in the ``report_lines`` layout.

    Line numbers without sorting any file: a file is read as splits (byte
    ranges), each split's lines arrive in order inside one scan partition,
    where ``monotonically_increasing_id`` is consecutive. One small aggregate
    gives each split's line count and first id; a running sum over a file's
    splits (one row per split) gives the lines before it; a join on the split
    adds that offset back. A very large file costs no more than a small one.
    """
    spark = raw.sparkSession
    jvm = spark.sparkContext._jvm
    hadoop_root = jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(hadoop_root).toString().rstrip("/") + "/"
    raw = raw.withColumn("row_id", F.monotonically_increasing_id())
    splits = raw.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("row_id").alias("first_id")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "path", "block", "first_id", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)).alias("lines_before")
    )
    # One row per split is little enough to broadcast, which spares the lines a shuffle.
    numbered = raw.join(F.broadcast(offsets), ["path", "block"])
    return numbered.select(
        F.when(F.col("path").startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})"))
        .otherwise(F.col("path"))
        .alias("source_file"),
        (F.col("lines_before") + F.col("row_id") - F.col("first_id") + F.lit(1)).cast("int").alias("line_no"),
        "line",
        F.col("landed_at").cast("timestamp").alias("landed_at"),
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``reason``/``field_index`` and the typed fields."""
    return with_line_checks(lines)


def well_formed_reports(checked: DataFrame) -> DataFrame:
    """Typed reports from well-formed lines, with where each line came from."""
    return checked.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def parse_reports(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Typed reports from report lines.

    ``"drop"`` leaves malformed lines out. ``"fail"`` (the default) makes the
    job that evaluates the result stop at the first malformed line, naming its
    file, line number and reason; the check sits in a filter so that column
    pruning cannot remove it.
    """
    checked = checked_lines(lines)
    if on_malformed == "drop":
        return well_formed_reports(checked)
    if on_malformed != "fail":
        raise ValueError(f"on_malformed must be 'fail' or 'drop', got {on_malformed!r}")
    message = F.concat(
        F.lit("malformed report line "),
        F.col("source_file"),
        F.lit(":"),
        F.col("line_no").cast("string"),
        F.lit(" ("),
        F.col("reason"),
        F.lit(")"),
    )
    guard = F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    return checked.where(guard.cast("boolean")).select(*TYPED_COLUMNS)


def malformed_lines(checked: DataFrame) -> DataFrame:
    """Malformed lines unchanged, with the reason and the failing field."""
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def staged_rows(checked: DataFrame) -> DataFrame:
    """One row per line in the staged layout: typed fields for good lines,
    text and reason for malformed ones, and a ``status`` partition column."""
    ok = F.col("reason").isNull()
    return checked.select(
        *[F.when(ok, F.col(n)).alias(n) for n in REPORT_FIELDS],
        *[F.col(n) for n in LINE_KEYS],
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
        "field_index",
        F.when(ok, F.lit(OK)).otherwise(F.lit(MALFORMED)).alias("status"),
    )


def header_flag() -> F.Column:
    """True for a first line that is exactly the report header."""
    return (F.col("line_no") == F.lit(1)) & (F.col("line") == F.lit(REPORT_HEADER))
