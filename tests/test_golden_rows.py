"""Hand-worked rows: filter bounds, window edges, first/last labels, the
truncated mean, ties and numeric id order.

Vehicles 1-10 are made up for the test:
1 averages 60.5 (truncates to 60, not above a limit of 60) and returns in a
later hour; 2 exits twice and moves from expressway 1 to 0; 3 drives west;
4-7 sit on, above, below and inside a segment stretch; 8 and 9 report in the
last second of one hour and the first of the next; 9 and 10 tie.
"""

import pytest

from tollway.plans import lanes, speeding, speeds

GOLDEN = [
    (0, 1, 60, 0, 1, 0, 10, 52800),
    (10, 2, 90, 1, 4, 0, 10, 52900),
    (20, 3, 80, 0, 2, 1, 10, 53000),
    (30, 1, 61, 0, 4, 0, 10, 55000),
    (40, 2, 95, 0, 4, 0, 10, 56000),
    (50, 4, 70, 1, 1, 0, 12, 63400),
    (60, 5, 99, 1, 1, 0, 13, 68700),
    (70, 6, 99, 1, 1, 0, 9, 47600),
    (80, 7, 75, 0, 3, 0, 11, 58100),
    (3599, 8, 50, 1, 4, 1, 10, 53100),
    (3600, 9, 88, 0, 4, 0, 10, 52850),
    (3610, 10, 88, 0, 1, 0, 10, 52950),
    (7300, 1, 40, 2, 1, 0, 10, 52800),
]
SCHEMA = "time bigint, vid bigint, speed int, xway int, lane int, dir int, seg int, pos int, recv_time bigint"


@pytest.fixture(scope="module")
def reports(spark):
    return spark.createDataFrame([r + (r[0],) for r in GOLDEN], SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_exit_lane_counts(reports):
    assert rows(lanes.exit_lane_counts(reports)) == [(0, 10, 1, 4, 4), (3600, 3600, 0, 4, 1)]


def test_exit_lane_variants(reports):
    assert [r[-1] for r in rows(lanes.exit_lane_counts(reports, distinct=True))] == [3, 1]
    assert rows(lanes.exit_lane_counts(reports, per_xway=True)) == [
        (0, 10, 1, 4, 2),
        (0, 30, 0, 4, 2),
        (3600, 3600, 0, 4, 1),
    ]


def test_speeding_hourly(reports):
    got = rows(speeding.speeding_vehicles(reports, 60, 3600, 10, 12))
    assert got == [(0, 10, 1, 2, "[ 2 - 4 ]"), (0, 80, 0, 1, "[ 7 ]"), (3600, 3600, 0, 2, "[ 9 - 10 ]")]


def test_speeding_thirty_seconds(reports):
    got = rows(speeding.speeding_vehicles(reports, 60, 30, 10, 12))
    assert got == [
        (0, 10, 1, 1, "[ 2 ]"),
        (30, 30, 0, 2, "[ 1 - 2 ]"),
        (30, 50, 1, 1, "[ 4 ]"),
        (60, 80, 0, 1, "[ 7 ]"),
        (3600, 3600, 0, 2, "[ 9 - 10 ]"),
    ]


def test_speeding_reversed_stretch_is_empty(reports):
    assert rows(speeding.speeding_vehicles(reports, 0, 3600, 12, 10)) == []


def test_speeding_rejects_bad_window(reports):
    with pytest.raises(ValueError):
        speeding.speeding_vehicles(reports, 60, 0, 10, 12)


def test_segment_vehicle_speeds(reports):
    assert rows(speeds.segment_vehicle_speeds(reports, 10)) == [
        (0, 1, 0, 60),
        (0, 2, 0, 92),
        (0, 3, 0, 80),
        (0, 8, 1, 50),
        (3600, 9, 0, 88),
        (3600, 10, 0, 88),
        (7200, 1, 2, 40),
    ]


def test_segment_fastest_vehicle_tie_goes_to_least_vid(reports):
    assert rows(speeds.segment_fastest_vehicle(reports, 10)) == [
        (0, 2, 0, 92),
        (0, 8, 1, 50),
        (3600, 9, 0, 88),
        (7200, 1, 2, 40),
    ]


def test_id_list_orders_numbers_not_text(spark):
    # Made-up vehicles 9 and 10, both fast on the stretch.
    df = spark.createDataFrame([(0, 10, 90, 0, 1, 0, 5, 0, 0), (1, 9, 90, 0, 1, 0, 5, 0, 1)], SCHEMA)
    assert rows(speeding.speeding_vehicles(df, 50, 60, 5, 5)) == [(0, 0, 0, 2, "[ 9 - 10 ]")]


def test_nulls_are_ignored(spark):
    # A made-up report with no speed and one with no segment.
    df = spark.createDataFrame(
        [(0, 1, None, 0, 4, 0, 10, 0, 0), (5, 2, 70, 0, 4, 0, None, 0, 5), (9, 3, 70, 0, 4, 0, 10, None, 9)], SCHEMA
    )
    assert rows(lanes.exit_lane_counts(df)) == [(0, 9, 0, 4, 1)]


def test_negative_mean_truncates_toward_zero(spark):
    # Made-up negative speeds: -61 and -60 average -60.5, which truncates to -60.
    df = spark.createDataFrame([(0, 1, -61, 0, 1, 0, 3, 0, 0), (1, 1, -60, 0, 1, 0, 3, 0, 1)], SCHEMA)
    assert rows(speeds.segment_vehicle_speeds(df, 3)) == [(0, 1, 0, -60)]
