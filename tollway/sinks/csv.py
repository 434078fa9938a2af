"""Headerless CSV result folders that are never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class OutputExistsError(FileExistsError):
    """An output folder named for a job already exists."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def refuse_existing(spark: SparkSession, *paths: str | None) -> None:
    """Raise before any work when one of the output folders exists."""
    for p in paths:
        if p is not None and path_exists(spark, p):
            raise OutputExistsError(f"output folder already exists: {p}")


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV files in ``path``; fails if it exists."""
    df.write.mode("errorifexists").option("header", "false").csv(path)


def read_headerless_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", "false").csv(path)
