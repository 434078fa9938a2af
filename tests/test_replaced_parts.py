"""Stores whose parts are replaced: landed files that come again, and hourly
traffic that late reports correct. All rows are made up for the test."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from test_streaming import Landing
from tollway.plans.report_store import load_landings, report_store
from tollway.sinks.store import Store
from tollway.streaming.corrected import CorrectedTraffic

LINES = "source_file string, line_no int, line string, landed_at timestamp"
START = datetime(2026, 3, 2, 5)


def _lines(spark, *landings):
    """Landings given as file, hour and lines."""
    rows = [(f, i, line, START + timedelta(hours=h)) for f, h, lines in landings for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES)


def _held(spark, folder):
    store = report_store(spark, folder)
    reports = sorted((r.source_file, r.time, r.line_no) for r in store.read("reports").collect())
    return reports, sorted((r.source_file, r.line, r.reason) for r in store.read("quarantine").collect())


GOOD, LATER = "1,2,3,0,4,0,5,6", "7,2,3,0,4,0,5,6"


def test_a_second_landing_replaces_the_first(spark, tmp_path):
    a, b, again = ("a", 0, [GOOD, "x", GOOD]), ("b", 0, [GOOD]), ("a", 5, [LATER])
    want = ([("a", 7, 1), ("b", 1, 1)], [])
    load_landings(_lines(spark, a, b, again), f"{tmp_path}/once")
    assert _held(spark, f"{tmp_path}/once") == want
    folder = f"{tmp_path}/runs"
    load_landings(_lines(spark, a, b), folder)
    assert _held(spark, folder) == ([("a", 1, 1), ("a", 1, 3), ("b", 1, 1)], [("a", "x", "too_few_fields")])
    load_landings(_lines(spark, again), folder)
    assert _held(spark, folder) == want
    load_landings(_lines(spark, a, again), folder)  # nothing new
    assert _held(spark, folder) == want
    load_landings(_lines(spark, ("b", 6, ["no report"])), folder)
    assert _held(spark, folder) == ([("a", 7, 1)], [("b", "no report", "too_few_fields")])


def test_a_load_that_fails_leaves_the_store_as_it_was(spark, tmp_path, monkeypatch):
    folder = f"{tmp_path}/store"
    load_landings(_lines(spark, ("a", 0, [GOOD])), folder)
    before, again = _held(spark, folder), _lines(spark, ("a", 1, [LATER, "x"]), ("c", 1, [GOOD]))
    change = Store.change

    def stopped(self, tables, replaced=(), note=None):
        """Write the new files, and stop before they are listed."""
        create = spark.createDataFrame
        with monkeypatch.context() as patch:
            patch.setattr(type(spark), "createDataFrame", lambda s, data, schema: 1 / 0 if "path" in str(schema) else create(data, schema))
            change(self, tables, replaced, note)

    with monkeypatch.context() as patch:
        patch.setattr(Store, "change", stopped)
        with pytest.raises(ZeroDivisionError):
            load_landings(again, folder)
    assert _held(spark, folder) == before
    load_landings(again, folder)
    assert _held(spark, folder) == ([("a", 7, 1), ("c", 1, 1)], [("a", "x", "too_few_fields")])


def test_late_reports_correct_published_hours_once(spark, monkeypatch):
    landing = Landing(spark)
    job = lambda: CorrectedTraffic(spark, landing.path, f"{landing.root}/job")
    rows = lambda: sorted(tuple(r) for r in job().published().collect())
    landing.add([10, 20])
    job().run()
    assert rows() == []  # the hour is still open
    landing.add([3600])
    job().run()
    assert rows() == [(0, 0, 2, 60)]
    landing.add([30, 7300])

    change = Store.change

    def half_written(self, *args, **kwargs):
        change(self, *args, **kwargs)
        raise RuntimeError("stopped after the correction, before the micro-batch was done")

    with monkeypatch.context() as patch:
        patch.setattr(Store, "change", half_written)
        with pytest.raises(Exception, match="stopped after"):
            job().run()
    job().run()
    assert rows() == [(0, 0, 3, 60), (3600, 0, 1, 60)]
    landing.add([5, 3700])
    job().finish()
    counts = defaultdict(int)
    for t in (10, 20, 3600, 30, 7300, 5, 3700):
        counts[t // 3600 * 3600] += 1
    assert rows() == [(h, 0, n, 60) for h, n in sorted(counts.items())]
