"""Reports at any valid second are counted, on streams as in batch."""

import pytest

from tollway.plans import lanes, speeding
from tollway.schema import POSITION_REPORT_SCHEMA
from tollway.streaming import jobs

FIELDS = [f.name for f in POSITION_REPORT_SCHEMA.fields]


def _reports(spark, rows):
    base = dict(vid=1, speed=70, xway=0, lane=4, dir=0, seg=40, pos=0, recv_time=0)
    return spark.createDataFrame([tuple((base | row)[n] for n in FIELDS) for row in rows], POSITION_REPORT_SCHEMA)


@pytest.mark.parametrize("times", [[-100, 50], [10, 2**32 + 5000], [2**62, 2**62 + 1]])
def test_windows_out_of_the_watermarks_range_close(spark, tmp_path, times):
    reports = _reports(spark, [{"time": t} for t in times])
    reports.coalesce(1).write.parquet(str(tmp_path / "landing"))
    out = str(tmp_path / "out")
    jobs.exit_lane_stream(spark, str(tmp_path / "landing"), str(tmp_path / "job"), out, state_partitions=2).finish()
    want = lanes.exit_lane_counts(reports)
    got = spark.read.parquet(out).select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stretch_of_all_segments_with_an_outlying_one(spark):
    """A hand-worked case: vehicle 1 has a mean of 70 and vehicle 2 of 60."""
    reports = _reports(spark, [{"time": 5, "seg": 2**31 - 1}, {"time": 9, "vid": 2, "speed": 60, "seg": 3}])
    columns = "arg_id long, program string, speed_limit int, window_seconds long, start_segment int, end_segment int, segment int"
    args = spark.createDataFrame(
        [(1, "speeding", 65, 60, 0, 2**31 - 1, None), (2, "speeding", 50, 60, 0, 2**31 - 1, None), (3, "speeding", 50, 60, 9, 3, None)], columns
    )
    got = sorted(map(tuple, speeding.speeding_vehicles_by_args(reports, args).collect()))
    assert got == [(1, 0, 5, 0, 1, "[ 1 ]"), (2, 0, 5, 0, 2, "[ 1 - 2 ]")]
