"""How a query buckets reports into tumbling windows, batch or streaming.

Every aggregate in this package groups by ``Windowing.keys`` plus its own keys.
In batch the window is the integer ``window_start``. On a stream the group key
also holds Spark's ``window`` struct over the watermarked ``event_ts`` column,
which is what lets append mode close a window once the watermark passes its
end; ``window_start`` rides along as a functionally dependent key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.windows import check_window_seconds, window_start


@dataclass(frozen=True)
class Windowing:
    seconds: int
    streaming: bool = False

    def __post_init__(self):
        check_window_seconds(self.seconds)

    @property
    def keys(self) -> list[str]:
        return ["window", "window_start"] if self.streaming else ["window_start"]

    def bucket(self, reports: DataFrame) -> DataFrame:
        """Add ``window_start`` (and ``window`` on a stream) to each report."""
        out = reports.withColumn("window_start", window_start("time", self.seconds))
        if self.streaming:
            out = out.withColumn("window", F.window("event_ts", f"{int(self.seconds)} seconds"))
        return out

    def finish(self, result: DataFrame) -> DataFrame:
        """Drop the streaming window struct once no later stage needs it."""
        return result.drop("window") if self.streaming else result


HOURLY = Windowing(3600)
