"""Queries agree with plain-Python statements of their rules on generated
report sets with nulls, repeated rows, a shared vehicle id, ties and reports
received out of order. All rows are made up for the test."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tollway.plans import audit, congestion, lanes, speeding, speeds, trips

SCHEMA = "time bigint, vid bigint, speed int, xway int, lane int, dir int, seg int, pos int, recv_time bigint"

def maybe(strategy):
    return st.one_of(strategy, st.none())


report = st.tuples(
    st.integers(0, 3 * 3600),
    st.sampled_from([0, 1, 2, 3, 9, 10, 11]),
    maybe(st.integers(0, 120)),
    maybe(st.integers(0, 2)),
    maybe(st.integers(0, 4)),
    maybe(st.integers(0, 1)),
    maybe(st.integers(0, 4)),
    maybe(st.integers(0, 10)),
    st.integers(0, 400),
).map(lambda r: r[:8] + (r[0] + r[8],))
reports = st.lists(report, min_size=0, max_size=60).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=10).map(lambda dup: rows + dup) if rows else st.just(rows)
)


def valid(rows):
    return [r for r in rows if None not in r[:7]]


def trunc(total, n):
    q = abs(total) // n
    return q if total >= 0 else -q


def ws(t, w=3600):
    return t - t % w


def no_null(row):
    return tuple(-1 if v is None else v for v in row)


def check(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    good = valid(rows)

    # Exit-lane counts over all expressways.
    groups = defaultdict(list)
    for r in good:
        if r[4] == 4:
            groups[ws(r[0])].append(r)
    want = sorted((h, min(g)[0], min((r[0], r[1], r[3]) for r in g)[2], 4, len(g)) for h, g in groups.items())
    assert sorted(map(tuple, lanes.exit_lane_counts(df).collect())) == want

    # Segment 2 vehicle speeds and the fastest per hour and xway.
    per = defaultdict(list)
    for r in good:
        if r[6] == 2:
            per[(ws(r[0]), r[1])].append(r)
    rows_v = {k: (max((r[0], r[3]) for r in g)[1], trunc(sum(r[2] for r in g), len(g))) for k, g in per.items()}
    assert sorted(map(tuple, speeds.segment_vehicle_speeds(df, 2).collect())) == sorted(
        (h, v, x, a) for (h, v), (x, a) in rows_v.items()
    )
    best = {}
    for (h, v), (x, a) in rows_v.items():
        best[(h, x)] = min(best.get((h, x), (-a, v)), (-a, v))
    assert sorted(map(tuple, speeds.segment_fastest_vehicle(df, 2).collect())) == sorted(
        (h, v, x, -na) for (h, x), (na, v) in best.items()
    )

    # Speeding lists: limit 50, 600 s windows, eastbound segments 1-3.
    per = defaultdict(list)
    for r in good:
        if r[5] == 0 and 1 <= r[6] <= 3:
            per[(ws(r[0], 600), r[1])].append(r)
    lists = defaultdict(list)
    for (w, v), g in per.items():
        if trunc(sum(r[2] for r in g), len(g)) > 50:
            t, x = min((r[0], r[3]) for r in g)
            lists[(w, x)].append((t, v))
    want = sorted(
        (w, min(t for t, _ in vs), x, len(vs), "[ " + " - ".join(str(v) for v in sorted(v for _, v in vs)) + " ]")
        for (w, x), vs in lists.items()
    )
    assert sorted(map(tuple, speeding.speeding_vehicles(df, 50, 600, 1, 3).collect())) == want

    # Late audit with delay 0.
    want = []
    for r in good:
        earlier = [q[0] for q in good if q[8] < r[8]]
        if earlier and ws(r[0]) + 3600 <= max(earlier):
            want.append(r + (ws(r[0]), max(earlier)))
    got = sorted(no_null(r) for r in audit.late_report_audit(df).collect())
    assert got == sorted(no_null(t) for t in want)

    # Reports and hours lost to lateness under several delays.
    slack = [(max(q[0] for q in good if q[8] < r[8]) - ws(r[0]) - 3600, ws(r[0])) for r in good if any(q[8] < r[8] for q in good)]
    want = [(d, sum(s >= d for s, _ in slack), len({h for s, h in slack if s >= d}), len(good)) for d in (0, 100, 4000)]
    assert sorted(map(tuple, audit.watermark_delay_choice(df, (4000, 0, 100)).collect())) == want

    # Trips with a gap of 200 s, for blocks of time shorter and longer than that.
    want = []
    for v in {r[1] for r in good}:
        own = sorted((r[0], r[3], r[6], r[2]) for r in good if r[1] == v)
        parts = [[own[0]]]
        for r in own[1:]:
            parts.append([r]) if r[0] - parts[-1][-1][0] > 200 else parts[-1].append(r)
        want += [(v, *p[0][:3], *p[-1][:3], len(p), trunc(sum(r[3] for r in p), len(p))) for p in parts]
    for block in (90, 7000):
        assert sorted(map(tuple, trips.vehicle_trips(df, 200, block).collect())) == sorted(want)

    # Runs of neighbouring slow segments: limit 60, 900 s windows.
    per = defaultdict(list)
    for r in good:
        per[(ws(r[0], 900), r[3], r[5], r[6])].append(r[2])
    slow = {k for k, g in per.items() if trunc(sum(g), len(g)) < 60}
    want = []
    for w, x, d, s in slow:
        if (w, x, d, s - 1) not in slow:
            end = s
            while (w, x, d, end + 1) in slow:
                end += 1
            g = [v for k in range(s, end + 1) for v in per[(w, x, d, k)]]
            want.append((w, x, d, s, end, len(g), trunc(sum(g), len(g))))
    assert sorted(map(tuple, congestion.slow_stretches(df, 900, 60).collect())) == sorted(want)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(reports)
def test_queries_match_rules(spark, rows):
    check(spark, rows)
