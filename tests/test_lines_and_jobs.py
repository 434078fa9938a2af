"""Report-line checks and the CSV jobs: malformed cases, quarantine reasons,
fail and drop modes, exact CSV text, and refusal to overwrite."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from tollway.plans import ingest, jobs

LANDED = dt.datetime(2026, 3, 2, 5, 0, 0)

# Lines made up for the test, one per case.
CASES = [
    ("0,1,60,0,4,0,10,5,99", None, None),  # extra field is ignored
    ("0,1,+60,0,4,0,10,5", None, None),  # explicit sign
    ("-0,+007,60,0,4,0,10,5", None, None),  # leading zeros and signs
    ("0,1,60,0,4,0,10", "too_few_fields", None),
    ("", "too_few_fields", None),
    ("0,1,,0,4,0,10,5", "not_an_integer", 3),
    ("0,1, 60,0,4,0,10,5", "not_an_integer", 3),
    ('0,1,"60",0,4,0,10,5', "not_an_integer", 3),
    ("0,1,60.5,0,4,0,10,5", "not_an_integer", 3),
    ("0,1,2147483648,0,4,0,10,5", "out_of_range", 3),
    ("0,9223372036854775808,60,0,4,0,10,5", "out_of_range", 2),
    ("0,1,60,0,4,0,10,x", "not_an_integer", 8),
    ("time,vid,speed,xway,lane,dir,seg,pos", "not_an_integer", 1),
    ("0,1,60,0,4,0,10,5\r", "not_an_integer", 8),
    ("0,1,60,0,4,0,10,5\t", "not_an_integer", 8),
    ("0;1;60;0;4;0;10;5", "too_few_fields", None),
    ("0,1,６０,0,4,0,10,5", "not_an_integer", 3),  # full-width digits
    ("0,1,NaN,0,4,0,10,5", "not_an_integer", 3),
    ("0,1,x,0,1,0,10,5", "not_an_integer", 3),
]


def lines_df(spark, texts, source="collector-0001/reports-000.csv"):
    rows = [(source, i + 1, t, LANDED) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string, landed_at timestamp")


def test_line_checks(spark):
    df = lines_df(spark, [c[0] for c in CASES])
    bad = {r["line_no"]: (r["reason"], r["field_index"]) for r in ingest.quarantine_malformed_lines(df).collect()}
    good = {r["line_no"]: r for r in ingest.ingest_report_lines(df).collect()}
    for i, (text, reason, index) in enumerate(CASES, start=1):
        if reason is None:
            assert i in good and i not in bad, text
        else:
            assert bad.get(i) == (reason, index), text
    assert good[3]["time"] == 0 and good[3]["vid"] == 7
    assert good[2]["speed"] == 60


def test_file_validation(spark):
    df = lines_df(spark, ["time,vid,speed,xway,lane,dir,seg,pos", "0,1,60,0,4,0,10,5", "0,1"])
    (row,) = ingest.report_file_validation(df).collect()
    assert (row["n_lines"], row["n_valid"], row["n_malformed"], row["has_header"], row["first_bad_line"]) == (
        3, 1, 2, True, 1,
    )


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="job-test-"), "out")


def test_fail_mode_writes_nothing(spark):
    df = lines_df(spark, ["0,1,60,0,4,0,10,5", "0,1,x,0,4,0,10,5"])
    out = _folder()
    with pytest.raises(jobs.MalformedInputError):
        jobs.exit_lane_counts_job(spark, df, out)
    assert not os.path.exists(out)


def _staged_folders(spark):
    from tollway.session import checkpoint_root

    root = checkpoint_root(spark).replace("file:", "")
    return sorted(glob.glob(os.path.join(root, "staged-report-lines-*")))


def test_drop_mode_quarantines_and_writes_exact_csv(spark):
    df = lines_df(spark, ["0,1,60,0,4,0,10,5", "0,1,x,0,4,0,10,5", "30,2,61,3,4,0,10,5"])
    out, quarantine = _folder(), _folder()
    before = _staged_folders(spark)
    jobs.exit_lane_counts_job(spark, df, out, on_malformed="drop", quarantine=quarantine)
    assert _staged_folders(spark) == before
    text = "".join(open(f).read() for f in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert text == "0,0,4,2\n"
    (bad,) = spark.read.parquet(quarantine).collect()
    assert (bad["line_no"], bad["reason"], bad["field_index"]) == (2, "not_an_integer", 3)


def test_refuses_to_overwrite(spark):
    df = lines_df(spark, ["0,1,60,0,4,0,10,5"])
    out = _folder()
    os.makedirs(out)
    with pytest.raises(FileExistsError):
        jobs.exit_lane_counts_job(spark, df, out)


def test_speeding_job_rejects_bad_window_before_reading(spark):
    with pytest.raises(ValueError):
        jobs.speeding_vehicles_job(spark, None, _folder(), window_seconds=0)


def test_segment_job_writes_both_outputs(spark):
    # Two made-up vehicles on segment 42 in one hour; vehicle 5 is faster.
    df = lines_df(spark, ["0,4,50,1,1,0,42,0", "10,5,70,1,1,0,42,0", "20,4,60,2,1,1,42,0", "30,6,99,1,1,0,41,0"])
    speeds_out, fastest_out = _folder(), _folder()
    speeds, fastest = jobs.segment_speed_job(spark, df, speeds_out, fastest_out)
    assert sorted(tuple(r) for r in speeds.collect()) == [(4, 2, 55), (5, 1, 70)]
    assert sorted(tuple(r) for r in fastest.collect()) == [(4, 2, 55), (5, 1, 70)]


def test_read_landed_files(spark):
    from tollway.sources.report_lines import read_landed_files

    root = tempfile.mkdtemp(prefix="landed-")
    os.makedirs(os.path.join(root, "collector-0001"))
    # Made-up collector files: one with a header and a carriage return.
    with open(os.path.join(root, "collector-0001", "reports-000.csv"), "w", newline="") as fh:
        fh.write("time,vid,speed,xway,lane,dir,seg,pos\n0,1,60,0,4,0,10,5\r\n\n30,2,61,0,4,0,10,5\n")
    with open(os.path.join(root, "collector-0001", "reports-001.csv"), "w", newline="") as fh:
        fh.write("60,3,70,0,4,0,10,5\n")
    lines = read_landed_files(spark, root)
    got = sorted((r["source_file"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [
        ("collector-0001/reports-000.csv", 1, "time,vid,speed,xway,lane,dir,seg,pos"),
        ("collector-0001/reports-000.csv", 2, "0,1,60,0,4,0,10,5"),
        ("collector-0001/reports-000.csv", 3, ""),
        ("collector-0001/reports-000.csv", 4, "30,2,61,0,4,0,10,5"),
        ("collector-0001/reports-001.csv", 1, "60,3,70,0,4,0,10,5"),
    ]
    validation = {r["source_file"]: r for r in ingest.report_file_validation(lines).collect()}
    assert validation["collector-0001/reports-000.csv"]["has_header"] is True
    assert validation["collector-0001/reports-000.csv"]["n_valid"] == 2


def test_parse_reports_fail_and_drop(spark):
    from pyspark.errors import PySparkException

    from tollway.sources.report_lines import parse_reports

    df = lines_df(spark, ["0,1,60,0,4,0,10,5", "0,1,x,0,4,0,10,5"])
    assert parse_reports(df, "drop").count() == 1
    with pytest.raises(PySparkException, match="malformed report line"):
        parse_reports(df).select("time").collect()


def test_read_landed_files_numbers_lines_across_splits(spark):
    from tollway.sources.report_lines import read_landed_files

    root = tempfile.mkdtemp(prefix="landed-big-")
    # One made-up file large enough to be read as several splits.
    lines = [f"{i},{i % 97},60,0,4,0,10,5" for i in range(60000)]
    with open(os.path.join(root, "reports-000.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_landed_files(spark, root)
        assert got.rdd.getNumPartitions() > 4
        rows = got.select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["line"]) for r in rows) == [(i + 1, t) for i, t in enumerate(lines)]


def test_all_programs_over_raw_files(spark, tmp_path):
    landing, output, quarantine = tmp_path / "landing", str(tmp_path / "output"), str(tmp_path / "quarantine")
    landing.mkdir()
    # Lines made up for the test: an exit, a speeder on the stretch, two vehicles on segment 42, a broken line.
    (landing / "a.csv").write_bytes(b"5,1,50,2,4,0,10,0\r\n10,2,80,1,1,0,31,0\n20,3,40,1,1,1,42,0\nbroken\n30,4,66,1,1,0,42,0\n")
    with pytest.raises(jobs.MalformedInputError, match="a.csv line 4"):
        jobs.all_programs_job(spark, str(landing), output, quarantine=quarantine)
    assert not os.path.exists(output) and not os.path.exists(quarantine)
    written = jobs.all_programs_job(spark, str(landing), output, on_malformed="drop", quarantine=quarantine)
    assert sorted(map(tuple, written.collect())) == [
        ("exit_lanes", "5,2,4,1"),
        ("segment_fastest", "4,1,66"),
        ("segment_speed", "3,1,40"),
        ("segment_speed", "4,1,66"),
        ("speeding", "10,1,2,[ 2 - 4 ]"),
    ]
    assert [r.line_no for r in spark.read.parquet(quarantine).collect()] == [4]
    with pytest.raises(FileExistsError):
        jobs.all_programs_job(spark, str(landing), output, on_malformed="drop")
    with pytest.raises(ValueError):
        jobs.all_programs_job(spark, str(landing), str(tmp_path / "other"), window_seconds=0)


def test_staged_lines_go_after_a_failed_write(spark, monkeypatch):
    folder = _folder()
    monkeypatch.setattr(jobs, "work_folder", lambda spark, name: folder)

    def fail(*_):
        assert os.path.exists(folder)
        raise OSError("disk full")

    monkeypatch.setattr(jobs, "write_headerless_csv", fail)
    with pytest.raises(OSError, match="disk full"):
        jobs.exit_lane_counts_job(spark, lines_df(spark, ["0,1,60,0,4,0,10,5"]), _folder())
    assert not os.path.exists(folder)
