"""Loading landed report files into a lasting store.

Collectors sometimes deliver a file again. The store holds the newest landing of
each file only: its typed reports, and its malformed lines with their reason. A
load adds new landings and takes out those they replace in one step, so a load
that fails leaves the store as it was, and one that is repeated changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lines import with_line_checks
from ..schema import HOUR_SECONDS
from ..session import work_folder
from ..sinks.store import PART, Store
from ..sources.report_lines import MALFORMED, OK, QUARANTINE_COLUMNS, STAGED_SCHEMA_DDL, TYPED_COLUMNS, read_report_lines, staged_rows

REPORTS, QUARANTINE, LANDINGS = "reports", "quarantine", "landings"
_TYPES = dict(field.split() for field in STAGED_SCHEMA_DDL.split(", "))
_COLUMNS = {REPORTS: TYPED_COLUMNS, QUARANTINE: QUARANTINE_COLUMNS, LANDINGS: ("source_file", "landed_at")}


def report_store(spark: SparkSession, folder: str) -> Store:
    """The store in ``folder``: ``reports``, ``quarantine`` and ``landings``."""
    return Store(spark, folder, {name: ", ".join(f"{n} {_TYPES[n]}" for n in columns) for name, columns in _COLUMNS.items()})


def load_landings(lines: DataFrame, folder: str) -> None:
    """Load report lines into the store in ``folder``.

    Of each ``source_file`` the store then holds the landing with the greatest
    ``landed_at``, of these lines and of all loaded before, however few of its
    lines are well formed. Parts are hours of landing: a load rewrites only the
    hours that hold a replaced landing. A null ``source_file`` is a file too; a
    line must have a ``landed_at``.
    """
    spark = lines.sparkSession
    store = report_store(spark, folder)
    hour = F.expr(f"unix_seconds(landed_at) div {HOUR_SECONDS}").alias(PART)
    known = store.read(LANDINGS).select(F.col("source_file").alias("known_file"), F.col("landed_at").alias("known_at"), F.col(PART).alias("known_part"))
    newest = lines.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    both = newest.join(known, F.col("source_file").eqNullSafe(F.col("known_file")), "left")
    news = both.where("known_at is null or landed_at > known_at")
    staged = work_folder(spark, "landings")
    news.write.parquet(staged)
    news = spark.read.parquet(staged)
    replaced = [row[0] for row in news.where("known_at is not null").select("known_part").distinct().collect()]
    if not replaced and news.isEmpty():
        return

    fresh = news.select(F.col("source_file").alias("own_file"), F.col("landed_at").alias("own_at"))
    taken = lines.join(fresh, F.col("source_file").eqNullSafe(F.col("own_file")) & (F.col("landed_at") == F.col("own_at")), "left_semi")
    parsed = f"{staged}-parsed"
    staged_rows(with_line_checks(taken)).write.partitionBy("status").parquet(parsed)
    parsed = spark.read.schema(STAGED_SCHEMA_DDL).parquet(parsed)
    new = {
        REPORTS: parsed.where(F.col("status") == OK).select(*TYPED_COLUMNS, hour),
        QUARANTINE: parsed.where(F.col("status") == MALFORMED).select(*QUARANTINE_COLUMNS, hour),
        LANDINGS: news.select("source_file", "landed_at", hour),
    }
    gone = F.col("source_file").eqNullSafe(F.col("own_file"))
    kept = {name: store.read(name, replaced).join(fresh, gone, "left_anti") for name in new} if replaced else {}
    store.change({name: rows.unionByName(kept[name]) if kept else rows for name, rows in new.items()}, replaced)


def run_report_store_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's reports after two loads: the earlier half of the landings,
    and then all of them."""
    lines, folder = read_report_lines(spark, tables_dir), work_folder(spark, "report-store")
    first, last = lines.agg(F.min("landed_at"), F.max("landed_at")).first()
    if first is not None:
        load_landings(lines.where(F.col("landed_at") <= F.lit(first + (last - first) / 2)), folder)
        load_landings(lines, folder)
    return report_store(spark, folder).read(REPORTS).drop(PART)
