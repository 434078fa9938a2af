"""Batch results do not depend on row order or on how many partitions the
input and the shuffles have, ties in time included."""

import pytest
from pyspark.sql import functions as F

from table_frames import tables_dir
from tollway.plans import audit, lanes, speeding, speeds
from tollway.sources.reports import read_position_reports

QUERIES = [
    lambda r: lanes.exit_lane_counts(r),
    lambda r: lanes.exit_lane_counts(r, distinct=True),
    lambda r: lanes.lane_hourly_counts(r),
    lambda r: speeds.segment_fastest_vehicle(r, 42),
    lambda r: speeds.vehicle_xway_changes(r),
    lambda r: speeding.speeding_vehicles(r),
    lambda r: audit.late_report_audit(r),
]


@pytest.mark.parametrize("index", range(len(QUERIES)))
def test_same_rows_for_any_partitioning(spark, index):
    query = QUERIES[index]
    base = read_position_reports(spark, tables_dir("odd"))
    results = []
    for partitions, seed in ((1, 1), (13, 2)):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            shuffled = base.repartition(partitions + 2).orderBy(F.rand(seed))
            results.append(sorted(map(tuple, query(shuffled).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1]
    assert results[0] == sorted(map(tuple, query(base).collect()), key=repr)
