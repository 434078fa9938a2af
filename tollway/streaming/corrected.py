"""Hourly traffic per expressway that late reports correct after publication.

The stream keeps a count and a speed sum for every hour and expressway, and each
micro-batch gives the new totals of those it changed. They replace the old ones
in a store, hour by hour, together with the latest report time seen. An hour is
published once a report at or after its end has come. Totals are written, not
differences, so a micro-batch that is repeated after a stop counts nothing twice.

State is one row for each hour and expressway with a report, however many
reports there are, and is never dropped, since a report may come at any time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.speeds import truncated_mean
from ..functions.windows import window_start
from ..schema import HOUR_SECONDS
from ..sinks.store import PART, Store
from ..sources.reports import valid_reports
from .sources import report_file_stream

TRAFFIC = "traffic"
ALL_CLOSED = 2**63 - 1
_SCHEMA = "xway int, n_reports bigint, speed_sum bigint, last_time bigint"


class CorrectedTraffic:
    """The job over the typed reports that land in ``landing``.

    ``folder`` holds its progress and the published table.
    """

    def __init__(self, spark: SparkSession, landing: str, folder: str, max_files_per_trigger: int = 1, state_partitions: int | None = None):
        self.spark, self.landing, self.folder = spark, landing, folder
        self.max_files, self.state_partitions = max_files_per_trigger, state_partitions
        self.store = Store(spark, os.path.join(folder, "published"), {TRAFFIC: _SCHEMA})

    def start(self, interval: str | None = None):
        """Start the stream: always on if ``interval`` is given, or else over the
        files landed so far. Returns the running query."""
        reports = valid_reports(report_file_stream(self.spark, self.landing, self.max_files))
        totals = reports.groupBy(window_start("time", HOUR_SECONDS).alias(PART), "xway").agg(
            F.count("*").alias("n_reports"), F.sum("speed").alias("speed_sum"), F.max("time").alias("last_time")
        )
        writer = totals.writeStream.outputMode("update").foreachBatch(self.correct).option("checkpointLocation", os.path.join(self.folder, "state"))
        writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
        partitions = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.state_partitions or partitions))
        try:
            return writer.start()
        finally:
            self.spark.conf.set("spark.sql.shuffle.partitions", partitions)

    def correct(self, changed: DataFrame, batch_id: int) -> None:
        """Replace the totals of the changed hours and expressways."""
        changed = changed.persist()
        try:
            latest = dict(changed.groupBy(PART).agg(F.max("last_time")).collect())
            if latest:
                kept = self.store.read(TRAFFIC, latest).join(changed, [PART, "xway"], "left_anti")
                seen = max(*latest.values(), self.store.note() or 0)
                self.store.change({TRAFFIC: changed.unionByName(kept).repartition(PART)}, latest, seen)
        finally:
            changed.unpersist()

    def run(self) -> None:
        """Take every file landed so far, then stop."""
        self.start().awaitTermination()

    def finish(self) -> None:
        """Take the remaining files, then publish the hours that are still open."""
        self.run()
        self.store.change({}, note=ALL_CLOSED)

    def published(self) -> DataFrame:
        """``window_start``, ``xway``, ``n_reports`` and ``avg_speed`` of the hours
        published so far, with all corrections."""
        closed = F.col(PART) <= F.lit((self.store.note() or 0) - HOUR_SECONDS)
        return self.store.read(TRAFFIC).where(closed).select(
            F.col(PART).alias("window_start"), "xway", "n_reports", truncated_mean("speed_sum", "n_reports").alias("avg_speed")
        )
