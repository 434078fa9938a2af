"""The exit-lane job over a folder where raw CSV files land."""

from tollway.sinks.csv import read_headerless_csv
from tollway.streaming import jobs
from tollway.streaming.runner import CSV_FILES


def test_counts_and_quarantine_of_csv_files(spark, tmp_path):
    landing = tmp_path / "landing"
    (landing / "north").mkdir(parents=True)
    # Lines made up for the test: time, vid, speed, xway, lane, dir, seg, pos.
    (landing / "a.csv").write_bytes(b"10,7,50,2,4,0,1,1\r\n20,8,50,1,4,0,1,1\nbroken\n")
    (landing / "north" / "b.csv").write_bytes(b"3601,9,50,3,4,0,1,1\n\n3700,9,50,3,1,0,1,1\n30,7,x,2,4,0,1,1")
    output, quarantine = str(tmp_path / "output"), str(tmp_path / "quarantine")
    job = jobs.exit_lane_lines_job(spark, str(landing), str(tmp_path / "job"), output, quarantine,
                                   max_files_per_trigger=2, state_partitions=2, input_kind=CSV_FILES)
    job.finish()

    counts = read_headerless_csv(spark, output, "time bigint, xway int, lane int, n_reports bigint, window_start bigint")
    assert sorted(map(tuple, counts.collect())) == [(10, 2, 4, 2, 0), (3601, 3, 4, 1, 3600)]
    bad = spark.read.parquet(quarantine).select("source_file", "line_no", "line").collect()
    assert job.late_reports().count() == 0
    assert sorted(map(tuple, bad)) == [("a.csv", 3, "broken"), ("north/b.csv", 2, ""), ("north/b.csv", 4, "30,7,x,2,4,0,1,1")]
