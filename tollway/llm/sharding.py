"""Dealing documents into shards of nearly equal size.

Equal texts form a group, which has a size in bytes, in words and in rows. Each
group goes to the shard where the dot product of its size with the room left is
highest, larger groups first; a group that is larger than a shard is cut into
pieces. The few groups that are large against a shard are placed first. The
others are dealt into lots by the hash of their text, and each lot is packed by
itself, into its part of the room that is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollway.llm.tables import read_table
from tollway.session import ship_package, work_folder

SHARDS = 16
#: Groups in a lot, and lots at most.
LOT_GROUPS, MOST_LOTS = 5000, 256
#: A group is placed first if it fills more than this part of a lot's share of a
#: shard, which at most 3 * SHARDS * MOST_LOTS / LARGE groups do.
LARGE = 1 / 8
#: Pieces of a group that is larger than a shard.
PIECES = 256
#: Parts of a shard whose rows are numbered side by side.
RUNS = 1024

SIZES = ("bytes", "words", "rows")
#: How much each counts in the dot product. Bytes come first where a large group
#: of short texts leaves a shard no way to be even in all three.
WEIGHTS = np.array([16.0, 1.0, 1.0])
#: A text's group: its length and two hashes.
GROUP = ("size", "text_crc32", "text_hash")


class Packer:
    """Room in each shard, and where the next group goes."""

    def __init__(self, room: np.ndarray, capacity: np.ndarray):
        self.room, self.scale = room / capacity, 1 / capacity

    def place(self, size: np.ndarray) -> int:
        part = size * self.scale
        shard = int((self.room @ (part * WEIGHTS)).argmax())
        self.room[shard] -= part
        return shard


def _pack_lots(groups: DataFrame, room: np.ndarray, capacity: np.ndarray) -> DataFrame:
    """``groups`` with their ``shard``; each lot comes in one run, larger groups first."""
    names = [*GROUP, "piece"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot, packer = None, None
        for batch in batches:
            sizes = np.column_stack([batch.column(n).to_numpy() for n in SIZES]).astype(float)
            shards = []
            for own, size in zip(batch.column("lot").to_pylist(), sizes, strict=True):
                if own != lot:
                    lot, packer = own, Packer(room, capacity)
                shards.append(packer.place(size))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(shards, pa.int32())], [*names, "shard"])

    return groups.mapInArrow(run, "size long, text_crc32 long, text_hash long, piece int, shard int")


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    ``size`` is the text's UTF-8 bytes plus 1, and ``slot`` numbers a shard's
    rows from 0 without gaps. Bytes, words and rows are balanced together. A
    null text counts as an empty one. Repeated rows each have a slot; keys may
    be null. The same table always gives the same shards.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_folder(spark, "shards")
    body = F.coalesce(F.col(text), F.lit(""))
    narrow = docs.select(
        F.col(key).alias("id"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("text_hash"),
        F.regexp_count(body, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    narrow.write.parquet(f"{folder}-rows")
    rows = spark.read.parquet(f"{folder}-rows")

    measures = [F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    whole = rows.groupBy(*GROUP).agg(*measures)
    whole.write.parquet(f"{folder}-groups")
    whole = spark.read.parquet(f"{folder}-groups")
    *total, n_groups = whole.agg(*(F.sum(n) for n in SIZES), F.count("*")).first()
    capacity = np.maximum(1.0, np.array([t or 0 for t in total], float) / shards)

    # At most three groups for each shard are larger than one.
    large = F.greatest(*(F.col(n) / float(c) for n, c in zip(SIZES, capacity, strict=True)))
    cut = whole.where(large > 1).select(*GROUP, F.lit(PIECES).alias("pieces"))
    piece = F.coalesce(F.pmod(F.xxhash64("id"), F.col("pieces")), F.lit(0)).cast("int")
    pieced = rows.join(F.broadcast(cut), [*GROUP], "left").withColumn("piece", piece).drop("pieces")
    parts = rows.join(F.broadcast(cut), [*GROUP]).withColumn("piece", piece).groupBy(*GROUP, "piece").agg(*measures)
    groups = whole.where(large <= 1).withColumn("piece", F.lit(0)).select(*parts.columns).union(parts)

    lots = int(np.clip(n_groups // LOT_GROUPS, 1, MOST_LOTS))
    first = groups.where(large * lots > LARGE).collect()
    first.sort(key=lambda g: (-max(np.array([g[n] for n in SIZES]) / capacity), *(g[n] for n in (*GROUP, "piece"))))
    packer = Packer(np.tile(capacity, (shards, 1)), capacity)
    placed = [(*(g[n] for n in (*GROUP, "piece")), packer.place(np.array([g[n] for n in SIZES], float))) for g in first]
    placed = spark.createDataFrame(placed, "size long, text_crc32 long, text_hash long, piece int, shard int")

    others = groups.where(large * lots <= LARGE).withColumn("lot", F.pmod(F.xxhash64("text_hash"), F.lit(lots)))
    others = others.repartition("lot").sortWithinPartitions("lot", large.desc(), *GROUP, "piece")
    _pack_lots(others, packer.room * capacity / lots, capacity / lots).write.parquet(f"{folder}-placed")

    on = [*GROUP, "piece"]
    dealt = pieced.join(F.broadcast(placed), on, "left")
    rest = dealt.where("shard is null").drop("shard").join(spark.read.parquet(f"{folder}-placed"), on)
    return _numbered(dealt.where("shard is not null").unionByName(rest), f"{folder}-dealt").withColumnRenamed("id", key)


def _numbered(rows: DataFrame, folder: str) -> DataFrame:
    """Number the rows of each shard: every part of it from where the one before ends."""
    rows.select("id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("id", "size", "text_crc32"), F.lit(RUNS)).alias("run")).write.parquet(folder)
    rows = rows.sparkSession.read.parquet(folder)
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col("count")
    starts = rows.groupBy("shard", "run").count().select("shard", "run", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "size", "text_crc32")) - 1
    numbered = rows.withColumn("place", place).join(F.broadcast(starts), ["shard", "run"])
    return numbered.select("id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16, with sizes in bytes near equal, and its slot there."""
    dealt = assign_shards(read_table(spark, tables_dir, "documents"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
