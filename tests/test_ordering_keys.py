"""Packed ordering keys agree with plain tuple ordering, including values at
the limits of their types and rows that do not fit the long layout."""

import random

from pyspark.sql import functions as F

from tollway.operators.counts import labelled_counts, labelled_distinct_vehicles
from tollway.operators.vehicles import fastest_per_xway, vehicle_speeds
from tollway.operators.windowing import Windowing

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
SCHEMA = "time bigint, vid bigint, speed int, xway int, lane int, dir int, seg int, pos int, recv_time bigint"


def _rows(seed, n=400, window=3600):
    rnd = random.Random(seed)
    vids = [0, 1, 7, 2**34, -(2**34), 2**40, LONG_MIN, LONG_MAX, LONG_MAX - 1, LONG_MIN + 1]
    xways = [0, 1, 2, -1, 2**15, -(2**15) - 1, INT_MIN, INT_MAX]
    out = []
    for _ in range(n):
        group = rnd.randrange(3)
        t = group * window + rnd.randrange(window)
        vid = rnd.choice(vids) if rnd.random() < 0.5 else rnd.randrange(-1000, 1000)
        xway = rnd.choice(xways) if rnd.random() < 0.3 else rnd.randrange(4)
        speed = rnd.choice([0, 1, 55, 100, INT_MAX, INT_MIN, -5])
        out.append((t, vid, speed, xway, 4, 0, 1, 0, t))
    return out


def test_first_report_label_matches_tuple_min(spark):
    for seed in range(3):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        got = {r["window_start"]: (r["time"], r["xway_label"]) for r in labelled_counts(df, Windowing(3600), []).collect()}
        want = {}
        for r in rows:
            ws = r[0] - r[0] % 3600
            key = (r[0], r[1], r[3])
            want[ws] = min(want.get(ws, key), key)
        assert got == {ws: (k[0], k[2]) for ws, k in want.items()}
        distinct = {r["window_start"]: (r["time"], r["xway_label"]) for r in labelled_distinct_vehicles(df, Windowing(3600), []).collect()}
        assert distinct == got


def test_first_report_label_long_windows(spark):
    rows = _rows(5, window=10**6)
    df = spark.createDataFrame(rows, SCHEMA)
    for seconds in (10**6, 2 * 10**7):
        w = Windowing(seconds)
        got = {r["window_start"]: (r["time"], r["xway_label"]) for r in labelled_counts(df, w, []).collect()}
        want = {}
        for r in rows:
            ws = r[0] - r[0] % seconds
            key = (r[0], r[1], r[3])
            want[ws] = min(want.get(ws, key), key)
        assert got == {ws: (k[0], k[2]) for ws, k in want.items()}


def test_first_and_last_xway_and_fastest(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, SCHEMA)
    w = Windowing(3600)
    last = {(r["window_start"], r["vid"]): (r["xway"], r["avg_speed"]) for r in vehicle_speeds(df, w, [], "last").collect()}
    first = {(r["window_start"], r["vid"]): r["xway"] for r in vehicle_speeds(df, w, [], "first").collect()}
    groups = {}
    for r in rows:
        groups.setdefault((r[0] - r[0] % 3600, r[1]), []).append(r)
    for key, rs in groups.items():
        assert first[key] == min((r[0], r[3]) for r in rs)[1]
        assert last[key][0] == max((r[0], r[3]) for r in rs)[1]
        total = sum(r[2] for r in rs)
        mean = abs(total) // len(rs) * (1 if total >= 0 else -1)
        assert last[key][1] == mean
    speeds = vehicle_speeds(df, w, [], "last")
    best = {(r["window_start"], r["xway"]): (r["vid"], r["avg_speed"]) for r in fastest_per_xway(speeds, w, []).collect()}
    want = {}
    for (ws, vid), (xway, avg) in last.items():
        cand = (-avg, vid)
        want[(ws, xway)] = min(want.get((ws, xway), cand), cand)
    assert best == {k: (v[1], -v[0]) for k, v in want.items()}
