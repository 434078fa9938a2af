"""Windowed analytics over vehicle position reports on Spark.

Hourly exit-lane counts, speeding vehicles on a stretch of road, per-vehicle
segment speeds and the fastest vehicle per expressway, in batch over Parquet
tables or landed CSV report files, and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
