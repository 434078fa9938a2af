"""Removing every stretch of bytes that the corpus already has further ahead.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller id, or before in the same one. Each such string
is filed under the least hash of its short parts, so that equal strings meet
while neighbouring ones mostly share an entry and travel as one piece. Only
pieces whose entry occurs again are cut out of the texts.

Of equal pieces, all but the first repeat it as a whole. The different pieces of
an entry are put in order and compared string by string in one place. An entry
with very many of them, as at the edges of a passage that many documents share,
is cut into slices of about ``SLICE_PIECES``, and only the strings of such
entries are then compared across slices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from tollway.llm.batches import add_columns, utf8_bytes
from tollway.llm.shingles import mix
from tollway.llm.tables import are_few, join_some, read_table, rows_with_ids
from tollway.session import ship_package, work_folder

LENGTH = 100
#: Bytes of the short parts whose least hash files a string. Shorter ones make
#: fewer entries, but more of these are common by chance.
PART = 40
#: Different pieces of an entry that are compared in one place.
SLICE_PIECES = 20_000
#: Pieces that a task remembers, so as to send their bytes once.
KNOWN_PIECES = 200_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(13).integers(1, 2**63, 256, dtype=np.uint64)


def part_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes that start at each place."""
    run, size, total, done = _BYTES[text], 1, np.zeros(len(text) + 1, np.uint64), 0
    while True:
        if length & size:
            ends = run[done:]
            total = total[: len(ends)] * np.uint64(pow(_BASE, size, 2**64)) + ends
            done += size
        if done == length:
            return mix(total)
        run = run[:-size] * np.uint64(pow(_BASE, size, 2**64)) + run[size:]
        size *= 2


def entries(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one entry: first starts, entries, and whether
    an entry's part occurs again within its run. The last run ends with the
    last string."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    part = part_hashes(text, PART)
    least, width, whole = part, 1, LENGTH - PART + 1
    while width < whole:
        step = min(width, whole - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    same = least[1:] == least[:-1]
    first = np.flatnonzero(np.append(True, ~same))
    again = np.append((part[: len(least) - 1] == least[:-1]) & same, False)
    return first, least[first], np.logical_or.reduceat(again, first)


def _entry_rows(docs: DataFrame) -> DataFrame:
    """``entry``, ``id`` and ``again`` for the texts' entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                found = [entries(np.frombuffer(raw, np.uint8)) for raw in utf8_bytes(part.column("text"))]
                ids = part.column("id").take(pa.array(np.repeat(np.arange(len(part)), [len(f[0]) for f in found])))
                joined = [np.concatenate([f[i] for f in found]) for i in (1, 2)]
                yield pa.RecordBatch.from_arrays([pa.array(joined[0].view(np.int64)), ids, pa.array(joined[1])], ["entry", "id", "again"])

    return docs.mapInArrow(run, T.StructType([T.StructField("entry", T.LongType()), docs.schema["id"], T.StructField("again", T.BooleanType())]))


def _pieces(marked: DataFrame) -> DataFrame:
    """The pieces of the texts under the entries in ``marks``.

    ``marked`` comes sorted by id within each partition. A piece that the
    partition has just had comes without its bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        had = set()
        for batch in batches:
            for k in range(0, len(batch), 200):
                part = batch.slice(k, 200)
                rows, owner = [], []
                for i, raw in enumerate(utf8_bytes(part.column("text"))):
                    first, found, again = entries(np.frombuffer(raw, np.uint8))
                    ends = np.append(first[1:], len(raw) - LENGTH + 1) + LENGTH - 1
                    found = found.view(np.int64)
                    here = np.isin(found, part.column("marks")[i].values.to_numpy())
                    for entry, start, end, twice in zip(found[here].tolist(), first[here].tolist(), ends[here].tolist(), again[here].tolist(), strict=True):
                        piece = raw[start:end]
                        digest = hashlib.blake2b(piece, digest_size=16).digest()
                        rows.append((entry, digest, start, end, twice, None if digest in had else piece))
                        owner.append(i)
                        had.add(digest)
                    if len(had) > KNOWN_PIECES:
                        had.clear()
                made = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(types), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owner, pa.int64())), *made], ["id", *names])

    names = ("entry", "digest", "start", "end", "again", "text")
    types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
    fields = [T.StructField(n, from_arrow_type(t)) for n, t in zip(names, types, strict=True)]
    return marked.select("id", "text", "marks").mapInArrow(run, T.StructType([marked.schema["id"], *fields]))


def _compared(pieces: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The stretches that repeat an earlier piece as a whole, and the pieces whose
    strings are still open: the first of each of an entry's different ones. Their
    ``slice`` is 0 where the entry isn't cut."""
    spark = pieces.sparkSession
    place = F.struct("id", "start")
    different = pieces.groupBy("entry", "digest").agg(F.min(place).alias("first"), F.count("*").alias("n"), F.max("again").alias("again"))
    different.write.parquet(f"{folder}-different")
    different = spark.read.parquet(f"{folder}-different")
    unclear = different.groupBy("entry").agg(F.count("*").alias("pieces"), F.max("again").alias("again")).where("pieces > 1 or again")
    slices = unclear.select("entry", F.expr(f"1 + pieces div {SLICE_PIECES}").alias("slices"))
    judged = different.drop("again").join(slices, "entry", "left").withColumn("open", F.col("slices").isNotNull()).where("n > 1 or open")
    both = pieces.drop("again").join(judged, ["entry", "digest"]).withColumn("later", place != F.col("first"))
    part = F.when(F.col("slices") > 1, 1 + F.expr("pmod(xxhash64(id, start), slices)")).otherwise(0).alias("slice")
    both = both.where("later or open").select("entry", part, "id", "start", "end", "later", F.when(~F.col("later"), F.col("text")).alias("text"))
    both.write.partitionBy("later").parquet(f"{folder}-compared")
    both = spark.read.schema(T.StructType([*both.drop("later").schema.fields, T.StructField("later", T.BooleanType())])).parquet(f"{folder}-compared")
    return both.where("later").select("id", "start", "end"), both.where("not later").select("entry", "slice", "id", "start", "text")


def _seen_before(pieces: DataFrame) -> DataFrame:
    """Stretches whose strings an earlier piece of the same slice has.

    ``pieces`` come with whole slices together, sorted by where they start. Of
    entries that are cut, every different string of a slice comes as well, with a
    hash of it as ``string``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, before, seen, held = None, None, set(), []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found) if found else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (id_type, pa.int64(), pa.int64(), pa.binary()), strict=True)], ["id", "start", "end", "string"])

        def strings() -> Iterator[pa.RecordBatch]:
            done = set()
            for own, start, piece in held:
                found = []
                for k in range(len(piece) - LENGTH + 1):
                    string = piece[k : k + LENGTH]
                    if hash(string) not in done:
                        done.add(hash(string))
                        found.append((own, start + k, start + k + LENGTH, hashlib.blake2b(string, digest_size=16).digest()))
                yield rows(found)

        for batch in batches:
            id_type, found = batch.column("id").type, []
            for entry, slice_, *place, piece in zip(*(batch.column(n).to_pylist() for n in ("entry", "slice", "id", "start", "text")), strict=True):
                own = (entry, slice_)
                if (own, place) == before:
                    continue  # a row of the table that is there twice
                if own != group:
                    yield from strings()
                    group, seen, held = own, set(), []
                before, last = (own, place), None
                if slice_:
                    held.append((*place, piece))
                for k in range(len(piece) - LENGTH + 1):
                    string = hash(piece[k : k + LENGTH])
                    if string not in seen:
                        seen.add(string)
                        continue
                    at = place[1] + k
                    if last == at - 1:
                        found[-1] = (*found[-1][:2], at + LENGTH, None)
                    else:
                        found.append((place[0], at, at + LENGTH, None))
                    last = at
            yield rows(found)
        yield from strings()

    fields = [T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("string", T.BinaryType())]
    return pieces.mapInArrow(run, T.StructType([pieces.schema["id"], *fields]))


def _repeats(marked: DataFrame, folder: str) -> DataFrame:
    """``id``, ``start`` and ``end`` of what the texts have had before."""
    spark = marked.sparkSession
    _pieces(marked.sortWithinPartitions("id")).write.parquet(folder)
    whole, unclear = _compared(spark.read.parquet(folder), folder)
    parts = unclear.repartition(1 + unclear.count() // SLICE_PIECES, "entry", "slice")
    _seen_before(parts.sortWithinPartitions("entry", "slice", "id", "start")).write.parquet(f"{folder}-seen")
    seen = spark.read.parquet(f"{folder}-seen")
    across = seen.where("string is not null")
    place = F.struct("id", "start")
    first = across.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = across.join(first, "string").where(place != F.col("first"))
    columns = ["id", "start", "end"]
    return whole.union(seen.where("string is null").select(*columns)).union(later.select(*columns))


FIELDS = [
    T.StructField("n_bytes", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("n_spans", T.LongType()),
    T.StructField("kept_text", T.BinaryType()),
]


def without(text: bytes, stretches: list[dict]) -> tuple[int, int, int, bytes]:
    """Length, bytes removed, runs removed, and the bytes that are left."""
    kept, at, removed, runs = [], 0, 0, 0
    end = -1
    for start, stop in sorted((s["start"], min(s["end"], len(text))) for s in stretches):
        if start > end:
            runs += start < stop
            kept.append(text[at:start])
        removed += max(0, stop - max(start, end))
        end = at = max(end, stop)
    kept.append(text[at:])
    return len(text), removed, runs, b"".join(kept)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_text`` by row.

    A null text counts as empty. Keys order the documents and are expected to be
    unique; rows that repeat a key lose what is found in any of them. A row
    without a key keeps all its bytes, and others don't lose any to it. The
    bytes that are left may end within a character.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_folder(spark, "repeats")
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    known = rows.where("id is not null")

    # Of equal texts, all but the first go whole.
    texts = known.where(F.octet_length("text") >= LENGTH).select("id", F.xxhash64("text").alias("h"), F.crc32(F.col("text").cast("binary")).alias("c"), F.octet_length("text").alias("n"))
    first = texts.groupBy("h", "c", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    texts.join(first, ["h", "c", "n"]).where("id <> first").select("id").distinct().write.parquet(f"{folder}-copies")
    copies = spark.read.parquet(f"{folder}-copies")
    # Searching the copies too finds nothing else, but costs less than moving all texts.
    searched = known.join(F.broadcast(copies), "id", "left_anti") if are_few(copies) else known

    found = _entry_rows(searched)
    common = found.groupBy("entry").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again")
    marks = found.select("entry", "id").join(common.select("entry"), "entry").groupBy("id").agg(F.collect_set("entry").alias("marks"))
    marks.write.parquet(f"{folder}-marks")
    marks = spark.read.parquet(f"{folder}-marks")
    marked = rows_with_ids(searched, marks.select("id"), "id").join(marks, "id")

    whole = copies.select("id", F.lit(0).cast("bigint").alias("start"), F.lit(2**62).alias("end"))
    stretches = _repeats(marked, f"{folder}-pieces").union(whole)
    stretches.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("stretches")).write.parquet(f"{folder}-stretches")
    return _cut(join_some(rows, spark.read.parquet(f"{folder}-stretches"), "id"), key)


def _cut(rows: DataFrame, key: str) -> DataFrame:
    both = rows.select("id", F.struct(F.col("text").cast("binary").alias("text"), "stretches").alias("cut"))

    def make():
        def compute(column: pa.StructArray) -> list:
            texts, stretches = column.field("text").to_pylist(), column.field("stretches").to_pylist()
            return [list(c) for c in zip(*(without(t or b"", s or []) for t, s in zip(texts, stretches, strict=True)))] or [[]] * 4

        return compute

    return add_columns(both, "cut", make, FIELDS, drop_source=True).withColumnRenamed("id", key)


def run_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a hash of the rest."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
