"""Live accident warnings over the report feed.

A minute is worked out once every report of it that counts must have come: reports
that arrive late are of no use for a warning. Between micro-batches the job keeps the
reports of the last few minutes, the accidents that still go on and the
vehicles already warned of them. They stand in a store together with the
warnings, and each micro-batch changes all of it in one step: one that is
repeated after a stop finds its minutes done and warns nobody twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.accidents import MINUTE, PLACE, STOP_SECONDS, accident_minutes, stopped_vehicles, warnings, with_accident_start
from ..plans.accidents import MAX_DELAY, timely_reports
from ..sinks.store import PART, Store
from .sources import report_file_stream

_PLACE = "xway int, dir int, seg int, pos int"
_TABLES = {
    "recent": f"vid bigint, time bigint, {_PLACE}",
    "ongoing": f"{_PLACE}, minute bigint, accident_start bigint",
    "warned": f"vid bigint, {_PLACE}, accident_start bigint",
    "warnings": f"vid bigint, {_PLACE}, accident_start bigint, warn_time bigint",
}
#: Parts of the store. All but the warnings are replaced each time.
_PARTS = {"recent": 0, "ongoing": 1, "warned": 2, "warnings": 3}
_KEPT = [part for name, part in _PARTS.items() if name != "warnings"]
BEFORE_ALL, AFTER_ALL = -(2**62), 2**62


class AccidentWarnings:
    """The job over the typed reports that land in ``landing`` in the order in
    which they were received. ``folder`` holds its progress and the warnings."""

    def __init__(self, spark: SparkSession, landing: str, folder: str, max_delay: int = MAX_DELAY, max_files_per_trigger: int = 1):
        self.spark, self.landing, self.folder = spark, landing, folder
        self.max_delay, self.max_files = int(max_delay), max_files_per_trigger
        self.store = Store(spark, os.path.join(folder, "store"), _TABLES)

    def start(self, interval: str | None = None):
        """Start the stream: always on if ``interval`` is given, or else over the
        files landed so far. Returns the running query."""
        reports = timely_reports(report_file_stream(self.spark, self.landing, self.max_files), self.max_delay)
        writer = reports.writeStream.foreachBatch(self.take).option("checkpointLocation", os.path.join(self.folder, "state"))
        return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()

    def take(self, reports: DataFrame, batch_id: int) -> None:
        """Add the reports, and issue the warnings of the minutes that are now complete."""
        reports = reports.persist()
        try:
            latest = reports.agg(F.max("recv_time")).first()[0]
            if latest is not None:
                self._advance(reports, (latest - self.max_delay) // MINUTE * MINUTE)
        finally:
            reports.unpersist()

    def _advance(self, reports: DataFrame, until: int) -> None:
        """Work out the minutes from where the job stands to ``until``."""
        done = self.store.note()
        done = BEFORE_ALL if done is None else done
        until = max(done, until)
        columns = ["vid", "time", *PLACE]
        known = self.store.read("recent").select(*columns).union(reports.select(*columns))
        ready = known.where(F.col("time") < until)
        found = accident_minutes(stopped_vehicles(ready).where(F.col("minute") >= done))
        ongoing = self.store.read("ongoing").drop(PART)
        # Kept rows are few: in as many partitions as there are cores, they are quick to go through again.
        cores = self.spark.sparkContext.defaultParallelism
        accidents = with_accident_start(found.withColumn("accident_start", F.col("minute")).unionByName(ongoing)).coalesce(cores).persist()
        accidents.count()  # Once their size is known, Spark sends few accidents to the reports and not the reports to them.
        accident = [*PLACE, "accident_start"]
        warned = self.store.read("warned").drop(PART)
        new = warnings(accidents, ready.where(F.col("time") >= done)).join(warned, ["vid", *accident], "left_anti").coalesce(cores).persist()
        still = accidents.where(F.col("minute") == until - MINUTE)
        tables = {
            "recent": known.where(F.col("time") >= until - STOP_SECONDS).distinct(),
            "ongoing": still,
            "warned": warned.unionByName(new.drop("warn_time")).join(still, accident, "left_semi"),
            "warnings": new,
        }
        try:
            self.store.change({name: rows.withColumn(PART, F.lit(_PARTS[name]).cast("bigint")) for name, rows in tables.items()}, _KEPT, until)
        finally:
            for rows in (new, accidents):
                rows.unpersist()

    def run(self) -> None:
        """Take every file landed so far, then stop."""
        self.start().awaitTermination()

    def finish(self) -> None:
        """Take the remaining files, then issue the warnings that are outstanding."""
        self.run()
        self._advance(self.store.read("recent"), AFTER_ALL)

    def issued(self) -> DataFrame:
        """The warnings so far: ``vid``, place, ``accident_start`` and ``warn_time``."""
        return self.store.read("warnings").drop(PART)
