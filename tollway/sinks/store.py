"""Tables on shared storage whose parts are replaced in one step.

A store is a folder with some named tables, each cut into numbered parts. A
change writes new files beside the old ones and then a list of all files that
hold from now on, as the next version. Readers follow the newest list, so they
see all of a change or none of it, whenever a run stops. Files that are no
longer listed stay for readers that still use them.

A ``Store`` sees the version that was newest when it was first used, and its own
changes. One writer at a time may change a store: of two that write the same
version, the second fails and changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part"
_LIST = "name string, part bigint, path string, note bigint"


class Store:
    """The tables ``schemas`` (by name, without the part) in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, str]):
        self.spark, self.folder = spark, folder
        self.schemas = {name: T.StructType.fromDDL(fields) for name, fields in schemas.items()}
        self._seen: tuple[int, list] | None = None

    def _newest(self) -> tuple[int, list]:
        """The version in use and its list: one row for each part's file folder."""
        if self._seen is None:
            self._seen = self._find_newest()
        return self._seen

    def _find_newest(self) -> tuple[int, list]:
        try:
            lists = self.spark.read.schema(f"{_LIST}, version bigint").parquet(os.path.join(self.folder, "versions"))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return 0, []
            raise
        newest = lists.agg(F.max("version")).first()[0]
        return newest or 0, lists.where(F.col("version") == newest).collect() if newest else []

    def note(self) -> int | None:
        """The number that the last change left."""
        return max((row.note for row in self._newest()[1] if row.note is not None), default=None)

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """A table with its ``part`` column, or only some of its parts."""
        listed = self._newest()[1]
        wanted = None if parts is None else set(parts)
        paths = [row.path for row in listed if row.name == name and (wanted is None or row.part in wanted)]
        schema = T.StructType([*self.schemas[name].fields, T.StructField(PART, T.LongType())])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[os.path.join(self.folder, path) for path in paths])

    def change(self, tables: dict[str, DataFrame], replaced: Iterable[int] = (), note: int | None = None) -> None:
        """Add the rows of ``tables``, which have a ``part`` column, and drop what
        the parts ``replaced`` held in every table until now."""
        version, listed = self._newest()
        replaced = set(replaced)
        change = f"{version + 1:09d}-{uuid.uuid4().hex[:12]}"
        held = [(row.name, row.part, row.path) for row in listed if row.name and row.part not in replaced]
        for name, rows in tables.items():
            folder = os.path.join(self.folder, name, change)
            names = self.schemas[name].names
            # Parts are held as a column as well, so that any of them can be read alone.
            rows.select(*names, PART, F.col(PART).alias("in_part")).write.partitionBy("in_part").parquet(folder)
            held += [(name, int(found.split("=")[1]), f"{name}/{change}/{found}") for found in self._subfolders(folder)]
        rows = [(*row, note) for row in held] or [(None, None, None, note)]
        new = self.spark.createDataFrame(rows, _LIST).coalesce(1)
        new.write.mode("errorifexists").parquet(os.path.join(self.folder, "versions", f"version={version + 1}"))
        self._seen = version + 1, new.collect()

    def _subfolders(self, folder: str) -> list[str]:
        """Names of the part folders that a write made."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(context._jsc.hadoopConfiguration())
        return sorted(found.getPath().getName() for found in files.listStatus(path) if "=" in found.getPath().getName())
