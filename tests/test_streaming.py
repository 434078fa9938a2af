"""Streaming jobs on small made-up report files, one file per micro-batch.

Covers closing the last window at the end of input, reports that arrive
late by one or two micro-batches, the side output of late reports, and a
stop and restart from the checkpoint."""

import glob
import os
import shutil
import tempfile
import time

from tollway.streaming import jobs
from tollway.streaming.runner import FileSink, StreamingJob, flush_report
from tollway.plans import lanes

SCHEMA = "time bigint, vid bigint, speed int, xway int, lane int, dir int, seg int, pos int, recv_time bigint"


class Landing:
    """A landing folder receiving one Parquet file per call, in order."""

    def __init__(self, spark):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="stream-test-")
        self.path = os.path.join(self.root, "landing")
        os.makedirs(self.path)
        self.n = 0
        self.base = time.time() - 3600

    def add(self, times, lane=4, vid=1, seg=10):
        rows = [(t, vid + i, 60, 0, lane, 0, seg, 0, t) for i, t in enumerate(times)]
        tmp = os.path.join(self.root, f"w{self.n}")
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(tmp)
        (part,) = glob.glob(os.path.join(tmp, "*.parquet"))
        target = os.path.join(self.path, f"f{self.n:04d}.parquet")
        shutil.move(part, target)
        os.utime(target, (self.base + self.n, self.base + self.n))
        self.n += 1


def exit_job(spark, landing):
    return jobs.exit_lane_stream(spark, landing.path, os.path.join(landing.root, "job"), os.path.join(landing.root, "out"))


def out_rows(spark, landing):
    return sorted(tuple(r) for r in spark.read.parquet(os.path.join(landing.root, "out")).collect())


def test_last_window_is_emitted_only_at_end_of_input(spark):
    landing = Landing(spark)
    for t in ([0, 10], [30], [3600]):
        landing.add(t)
    job = exit_job(spark, landing)
    job.run()
    assert [r[0] for r in out_rows(spark, landing)] == [0]
    job.finish()
    assert out_rows(spark, landing) == [(0, 0, 0, 4, 3), (3600, 3600, 0, 4, 1)]


def test_report_late_by_one_batch_is_kept(spark):
    landing = Landing(spark)
    for t in ([100], [50], [3600], [200]):
        landing.add([t[0]])
    exit_job(spark, landing).finish()
    assert out_rows(spark, landing)[0] == (0, 50, 0, 4, 3)


def test_report_late_by_two_batches_is_dropped(spark):
    landing = Landing(spark)
    for t in ([100], [50], [3600], [3700], [200]):
        landing.add(t)
    job = exit_job(spark, landing)
    job.finish()
    assert out_rows(spark, landing)[0] == (0, 50, 0, 4, 2)
    assert [tuple(r) for r in job.late_reports().collect()] == [(0, 1)]


def test_restart_takes_only_new_files(spark):
    landing = Landing(spark)
    landing.add([0, 5])
    landing.add([40])
    exit_job(spark, landing).run()
    landing.add([3700])
    exit_job(spark, landing).finish()
    assert out_rows(spark, landing) == [(0, 0, 0, 4, 3), (3600, 3700, 0, 4, 1)]


def test_filters_apply_before_the_watermark(spark):
    landing = Landing(spark)
    landing.add([0])
    landing.add([9000], lane=1)  # not an exit report: must not close hour 0
    landing.add([10], lane=4)
    exit_job(spark, landing).finish()
    assert out_rows(spark, landing) == [(0, 0, 0, 4, 2)]


def test_late_side_output(spark):
    landing = Landing(spark)
    for t in ([100], [50], [3600], [3700], [200]):
        landing.add(t)
    counts, late = os.path.join(landing.root, "counts"), os.path.join(landing.root, "late")
    jobs.late_reports_stream(spark, landing.path, os.path.join(landing.root, "job"), counts, late).finish()
    got_counts = sorted((r["window_start"], r["xway"], r["n_reports"], r["first_time"]) for r in spark.read.parquet(counts).collect())
    got_late = [(r["time"], r["window_start"]) for r in spark.read.parquet(late).collect()]
    assert got_counts == [(0, 0, 2, 50), (3600, 0, 2, 3600)]
    assert got_late == [(200, 0)]


def test_same_plan_as_batch(spark):
    landing = Landing(spark)
    landing.add([0, 10, 20], vid=7)
    landing.add([3600], vid=3)
    job = StreamingJob(
        spark,
        landing.path,
        os.path.join(landing.root, "job"),
        lambda r: lanes.exit_lane_counts(r, distinct=True, streaming=True),
        FileSink(os.path.join(landing.root, "out")),
        flush_report=flush_report(lane=4),
    )
    job.finish()
    assert out_rows(spark, landing) == [(0, 0, 0, 4, 3), (3600, 3600, 0, 4, 1)]


def test_continuous_start_then_finish(spark):
    landing = Landing(spark)
    landing.add([0, 10])
    job = exit_job(spark, landing)
    query = job.start("1 second")
    try:
        query.processAllAvailable()
        landing.add([3700])
        query.processAllAvailable()
    finally:
        job.stop()
    assert [r[0] for r in out_rows(spark, landing)] == [0]
    job.finish()
    assert out_rows(spark, landing) == [(0, 0, 0, 4, 2), (3600, 3700, 0, 4, 1)]


class _StopBeforeQuarantine(jobs.IngestWriter):
    """Writes a batch's typed rows, then stops before its quarantine rows."""

    def __call__(self, batch, batch_id):
        from tollway.sources.report_lines import checked_lines, TYPED_COLUMNS

        checked = checked_lines(batch)
        checked.where("reason IS NULL").select(*TYPED_COLUMNS).write.mode("overwrite").parquet(
            os.path.join(self.table, f"batch_id={batch_id}")
        )
        raise RuntimeError("stopped between the two writes")


def test_ingest_restart_after_stop_between_writes(spark):
    import datetime as dt

    from pyspark.sql.utils import StreamingQueryException

    root = tempfile.mkdtemp(prefix="ingest-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    # Made-up landed files: good lines and one malformed line per file.
    schema = "source_file string, line_no int, line string, landed_at timestamp"
    for n in range(3):
        rows = [(f"collector-0001/reports-{n:03d}.csv", i + 1, f"{i},{n},60,0,4,0,10,5", dt.datetime(2026, 3, 2, 5, n))
                for i in range(4)]
        rows.append((f"collector-0001/reports-{n:03d}.csv", 5, "bad line", dt.datetime(2026, 3, 2, 5, n)))
        tmp = os.path.join(root, f"w{n}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        (part,) = glob.glob(os.path.join(tmp, "*.parquet"))
        target = os.path.join(landing, f"f{n}.parquet")
        shutil.move(part, target)
        os.utime(target, (time.time() - 100 + n, time.time() - 100 + n))
    table, quarantine, folder = (os.path.join(root, p) for p in ("table", "quarantine", "job"))
    failing_writer = _StopBeforeQuarantine(table, quarantine)
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    query = (
        lines.writeStream.foreachBatch(failing_writer)
        .option("checkpointLocation", os.path.join(folder, "state"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        pass
    jobs.ingest_lines_stream(spark, landing, folder, table, quarantine, 1).awaitTermination()
    typed = spark.read.parquet(table).drop("batch_id")
    bad = spark.read.parquet(quarantine).drop("batch_id")
    assert typed.count() == 12 and typed.distinct().count() == 12
    assert bad.count() == 3 and sorted(r["reason"] for r in bad.collect()) == ["too_few_fields"] * 3


def test_late_reports_are_counted_across_restarts(spark):
    landing = Landing(spark)
    for times in ([0, 10], [3600], [7200], [20, 30, 40]):
        landing.add(times)
    exit_job(spark, landing).run()
    assert [tuple(r) for r in exit_job(spark, landing).late_reports().collect()] == [(0, 3)]
    landing.add([50, 3700])
    landing.add([60], lane=1)
    exit_job(spark, landing).finish()
    assert sorted(tuple(r) for r in exit_job(spark, landing).late_reports().collect()) == [(0, 4), (3600, 1)]
