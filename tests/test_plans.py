"""Physical plans: no Python on the data path of batch queries, the expected
number of shuffles, hash (not sort) aggregates, filters in the scan and
unread columns pruned."""

import pytest

from table_frames import tables_dir
from tollway.plans import arguments, audit, ingest, lanes, speeding, speeds
from tollway.sources.report_lines import read_report_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH = {
    "exit_lane_counts": lanes.run_exit_lane_counts,
    "exit_lane_distinct_vehicles": lanes.run_exit_lane_distinct_vehicles,
    "lane_hourly_counts": lanes.run_lane_hourly_counts,
    "hourly_report_counts_per_xway": lanes.run_hourly_report_counts_per_xway,
    "xway_segment_hourly_counts": lanes.run_xway_segment_hourly_counts,
    "segment_vehicle_speeds": speeds.run_segment_vehicle_speeds,
    "segment_fastest_vehicle": speeds.run_segment_fastest_vehicle,
    "segment_fastest_vehicle_all_segments": speeds.run_segment_fastest_vehicle_all_segments,
    "vehicle_xway_changes": speeds.run_vehicle_xway_changes,
    "speeding_vehicles": speeding.run_speeding_vehicles,
    "speeding_vehicles_by_args": speeding.run_speeding_vehicles_by_args,
    "segment_fastest_by_args": arguments.run_segment_fastest_by_args,
    "late_report_audit": audit.run_late_report_audit,
    "ingest_report_lines": ingest.run_ingest_report_lines,
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH))
def test_no_python_and_no_sort_aggregate(spark, name):
    plan = plan_of(BATCH[name](spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SortAggregate" not in plan, plan


@pytest.mark.parametrize(
    "name, shuffles",
    [("exit_lane_counts", 1), ("segment_vehicle_speeds", 1), ("speeding_vehicles", 2), ("segment_fastest_vehicle", 2)],
)
def test_shuffle_count(spark, name, shuffles):
    plan = plan_of(BATCH[name](spark, tables_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == shuffles, plan


def test_filters_and_pruning_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = plan_of(lanes.run_exit_lane_counts(spark, tables_dir("sf0.001")))
    assert "EqualTo(lane,4)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "pos" not in scan.split("ReadSchema")[-1] and "recv_time" not in scan
    plan = plan_of(speeds.run_segment_vehicle_speeds(spark, tables_dir("sf0.001")))
    assert "EqualTo(seg,42)" in plan


def test_lines_are_parsed_once_for_all_filters(spark):
    lines = read_report_lines(spark, tables_dir("sf0.001"))
    plan = plan_of(lanes.exit_lane_counts(ingest.ingest_report_lines(lines)))
    assert plan.count("split(") == 1, plan
