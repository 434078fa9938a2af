"""Reports passed on once, and accident warnings. All rows are made up for the test."""

import glob
import os
import random
import shutil
from collections import defaultdict

import pytest

from tollway.operators.accidents import warnings
from tollway.plans.accidents import accident_warnings
from tollway.schema import POSITION_REPORT_SCHEMA
from tollway.sinks.store import Store
from tollway.streaming.accidents import AccidentWarnings


def land(spark, folder, number, rows):
    """Put the rows into the landing folder as its file ``number``."""
    written = f"{folder}/written-{number}"
    spark.createDataFrame(rows, POSITION_REPORT_SCHEMA).coalesce(1).write.parquet(written)
    os.makedirs(f"{folder}/landing", exist_ok=True)
    target = f"{folder}/landing/{number:04d}.parquet"
    shutil.copy(glob.glob(f"{written}/*.parquet")[0], target)
    os.utime(target, (10**9 + number, 10**9 + number))


def key(row):
    return tuple((v is not None, v) for v in row)


def plain_warnings(rows):
    """The warnings, worked out report by report."""
    rows = [r for r in rows if None not in r and r[8] - r[0] <= 60]
    seen = defaultdict(set)
    for time, vid, _, xway, _, way, seg, pos, _ in rows:
        seen[vid].add((time, xway, way, seg, pos))
    stopped = defaultdict(set)
    for vid, places in seen.items():
        places = sorted(places)
        for last in range(3, len(places)):
            four = places[last - 3 : last + 1]
            if len({p[1:] for p in four}) == 1 and four[3][0] - four[0][0] <= 120:
                stopped[four[3][1:], four[3][0] // 60].add(vid)
    accidents = {at for at, vids in stopped.items() if len(vids) > 1}
    found = {}
    for place, minute in accidents:
        start = minute
        while (place, start - 1) in accidents:
            start -= 1
        for time, vid, _, xway, _, way, seg, _, _ in rows:
            ahead = place[2] - seg if way == 0 else seg - place[2]
            if time // 60 == minute + 1 and (xway, way) == place[:2] and 1 <= ahead <= 4:
                of = (vid, *place, start * 60)
                found[of] = min(found.get(of, time), time)
    return sorted((*of, time) for of, time in found.items())


def standing_traffic(seed):
    """Vehicles that stop at few places for minutes, and others that pass by."""
    rng = random.Random(seed)
    rows = []
    for vid in range(30):
        time, place = rng.randrange(60), None
        while time < 1500:
            if place is None or rng.random() < 0.12:
                place = (rng.randrange(2), rng.randrange(2), rng.randrange(3, 9), rng.choice([0, 0, 0, 7]))
            xway, way, seg, pos = place
            pos = None if rng.random() < 0.02 else pos
            shown = 0 if vid > 26 else vid  # a shared id
            delay = rng.choice([0, 1, 3, 60, 61])
            rows.append((time, shown, 0, xway, 1, way, seg, pos, time + (delay if rng.random() < 0.1 else 1)))
            if rng.random() < 0.1:
                rows.append(rows[-1])
            time += rng.choice([30, 30, 30, 40, 41])
    return sorted(rows, key=lambda r: r[8])


@pytest.mark.parametrize("seed", range(4))
def test_warnings_of_past_reports(spark, seed):
    rows = standing_traffic(seed)
    want = plain_warnings(rows)
    assert len(want) > 10
    assert sorted(map(tuple, accident_warnings(spark.createDataFrame(rows, POSITION_REPORT_SCHEMA)).collect())) == want


def test_only_reports_near_an_accident_are_grouped(spark):
    reports = spark.createDataFrame(standing_traffic(1), POSITION_REPORT_SCHEMA)
    accidents = spark.createDataFrame([(0, 0, 5, 0, 60, 60)], "xway int, dir int, seg int, pos int, minute bigint, accident_start bigint")
    plan = warnings(accidents, reports)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join") and plan.count("Aggregate") == 1


def test_live_warnings_are_issued_once(spark, tmp_path, monkeypatch):
    rows = standing_traffic(9)
    job = lambda: AccidentWarnings(spark, f"{tmp_path}/landing", f"{tmp_path}/job")
    change = Store.change

    def stopped(self, *args, **kwargs):
        change(self, *args, **kwargs)
        raise RuntimeError("stopped before the micro-batch was done")

    size = len(rows) // 6 + 1
    for number in range(6):
        land(spark, tmp_path, number, rows[number * size : (number + 1) * size])
        if number in (2, 4):
            with monkeypatch.context() as patch:
                patch.setattr(Store, "change", stopped)
                with pytest.raises(Exception, match="stopped before"):
                    job().run()
        job().run()
    before = job().issued().count()
    last = job()
    last.finish()
    assert 0 < before <= last.issued().count()
    assert sorted(map(tuple, last.issued().collect())) == plain_warnings(rows)
    assert plain_warnings([]) == accident_warnings(spark.createDataFrame([], POSITION_REPORT_SCHEMA)).collect() == []
