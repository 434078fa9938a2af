"""Record layouts shared by every job.

A position report is eight integers, in this order, as collectors write them:
event time in seconds, vehicle id, speed in mph, expressway, lane (4 is the exit
lane, 0 the entry lane), direction (0 east, 1 west), one-mile segment and
position in feet. The typed feed adds the second at which the report was
received.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight report fields, in the order they appear on a line.
REPORT_FIELDS = ("time", "vid", "speed", "xway", "lane", "dir", "seg", "pos")

# Fields 1-2 are 64-bit, fields 3-8 are 32-bit.
REPORT_FIELD_TYPES = (
    T.LongType(),
    T.LongType(),
    T.IntegerType(),
    T.IntegerType(),
    T.IntegerType(),
    T.IntegerType(),
    T.IntegerType(),
    T.IntegerType(),
)

# Fields that must be present for a typed report to take part in any query.
REQUIRED_FIELDS = ("time", "vid", "speed", "xway", "lane", "dir", "seg")

REPORT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in zip(REPORT_FIELDS, REPORT_FIELD_TYPES)]
)

POSITION_REPORT_SCHEMA = T.StructType(
    REPORT_SCHEMA.fields + [T.StructField("recv_time", T.LongType(), True)]
)

REPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

# The header some collectors put on the first line of a file.
REPORT_HEADER = "time,vid,speed,xway,lane,dir,seg,pos"

EXIT_LANE = 4
HOUR_SECONDS = 3600
