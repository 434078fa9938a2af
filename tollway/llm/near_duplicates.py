"""Grouping documents whose sets of word shingles are nearly the same.

Texts with the same set are one class. MinHash bands propose pairs of classes;
the low bits of the minima, packed into a few numbers, estimate the similarity
of a pair by counting equal digits, corrected for digits that are equal by
chance. Parity bits of the sets rule out pairs that differ in too many shingles,
and full sets confirm what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollway.llm.batches import add_columns, utf8_bytes
from tollway.llm.components import connected_components
from tollway.llm.shingles import as_longs, mix, shingle_set
from tollway.llm.tables import read_table, rows_with_ids
from tollway.session import checkpoint_root, work_folder

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= SIMILARITY_PERCENT * union.
SIMILARITY_PERCENT = 80
#: Minima of BANDS * ROWS hash functions. Two sets that are 0.8 alike share no
#: band once in 300,000 pairs.
BANDS, ROWS = 24, 4
#: Bits kept of each minimum; sixteen such digits fill a number.
BITS = 4
#: How far an estimate may be below the similarity asked for, more than five times
#: its standard deviation at 0.8: it rejects fewer such pairs than share no band.
MARGIN = 0.22
#: Bits of a set's parity sketch: each says whether an odd number of the set's
#: shingles fall on it. Two sets differ in at least as many shingles as bits.
PARITY_BITS = 512

_N = BANDS * ROWS
_A, _B = np.random.default_rng(11).integers(1, 2**32, (2, _N, 1), dtype=np.uint32)
_A |= np.uint32(1)

FIELDS = [
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_a", T.LongType()),
    T.StructField("set_b", T.LongType()),
    T.StructField("signature", T.ArrayType(T.LongType())),
    T.StructField("parity", T.ArrayType(T.LongType())),
    T.StructField("bands", T.ArrayType(T.LongType())),
]


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that isn't empty."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.min([(_A * low[k : k + 4096] + _B).min(axis=1) for k in range(0, len(low), 4096)], axis=0)


def packed_digits(least: np.ndarray) -> np.ndarray:
    """The low bits of the mixed minima, sixteen digits to a number."""
    digits = mix(least.astype(np.uint64)) & np.uint64(2**BITS - 1)
    places = np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)
    return (digits.reshape(-1, 64 // BITS) << places).sum(axis=1, dtype=np.uint64)


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """The parity of the number of hashes that fall on each bit."""
    odd = np.bincount((hashes % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sign(docs: DataFrame, text: str, size: int) -> DataFrame:
    """``docs`` without their text, with set size, set hashes, digits, parity and bands."""

    def make():
        def compute(texts: pa.Array) -> list:
            n = len(texts)
            sizes, sums = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            signatures, parities, bands = [], [], []
            for i, raw in enumerate(utf8_bytes(texts)):
                hashes = shingle_set(raw, size)
                sizes[i] = len(hashes)
                if not len(hashes):
                    signatures.append([])
                    parities.append([])
                    bands.append([])
                    continue
                sums[:, i] = hashes.sum(dtype=np.uint64), mix(hashes ^ np.uint64(0x5555)).sum(dtype=np.uint64)
                least = minima(hashes)
                signatures.append(packed_digits(least).view(np.int64))
                parities.append(parity_sketch(hashes))
                keys = np.arange(1, BANDS + 1, dtype=np.uint64)
                for row in least.reshape(BANDS, ROWS).T.astype(np.uint64):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
                bands.append(keys.view(np.int64))
            return [pa.array(sizes), as_longs(sums[0]), as_longs(sums[1]), signatures, parities, bands]

        return compute

    return add_columns(docs, text, make, FIELDS, drop_source=True)


def estimate(a: Column, b: Column) -> Column:
    """The similarity of two sets from their packed digits.

    Counts the digits that differ by folding each one's bits into its lowest,
    and takes out the one in 2 ** BITS that is equal by chance.
    """
    ones = F.lit(int("1" * (64 // BITS), 16))

    def unequal(x: Column, y: Column) -> Column:
        z = x.bitwiseXOR(y)
        z = z.bitwiseOR(F.shiftright(z, 2))
        return F.bit_count(z.bitwiseOR(F.shiftright(z, 1)).bitwiseAND(ones))

    differ = sum((unequal(a[i], b[i]) for i in range(_N * BITS // 64)), F.lit(0))
    chance = 1 / 2**BITS
    return (1 - differ / _N - chance) / (1 - chance)


def may_be_alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two sketches, structs of ``n``, ``signature`` and ``parity``,
    leave it open that the sets are alike enough.

    Sets of sizes m and n are if they differ in at most
    (100 - percent) / (100 + percent) * (m + n) shingles.
    """
    bits = sum((F.bit_count(a["parity"][i].bitwiseXOR(b["parity"][i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    differ = F.greatest(bits, F.abs(a["n"] - b["n"]))
    return ((100 + percent) * differ <= (100 - percent) * (a["n"] + b["n"])) & (
        estimate(a["signature"], b["signature"]) >= percent / 100 - MARGIN
    )


def group_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Rows are linked if their sets of ``size``-word shingles are alike enough;
    ``component_id`` is the least key that links lead to, and the row with that
    key is kept. A text without words is linked with nothing, and neither is a
    row without a key; both are kept. ``key`` is a number; rows that repeat a
    key count as one document.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    folder = work_folder(spark, "minhash")
    sign(rows, "text", size).write.parquet(folder)
    signed = spark.read.parquet(folder)

    same_set = ["set_a", "set_b"]
    usable = signed.where("n_shingles > 0 and id is not null")
    sketch = F.struct(F.col("n_shingles").alias("n"), "signature", "parity")
    classes = usable.groupBy(*same_set).agg(F.min("id").alias("c"), F.first(sketch).alias("sketch"), F.first("bands").alias("bands"))
    classes = classes.checkpoint()
    found = _links(classes, rows, size, percent)
    components = connected_components(found).withColumnRenamed("id", "c")
    labelled = classes.select(*same_set, "c").join(components, "c", "left").select(*same_set, F.coalesce("component", "c").alias("component"))
    out = signed.select("id", "n_shingles", *same_set).join(labelled, same_set, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return out.select(
        F.col("id").alias(key),
        "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def _links(classes: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links that connect all classes that are alike.

    A bucket of classes with a common band first links each with the one that
    shares most bands with others, which is near the centre of a large group of
    copies. Most of a bucket is then one component. Only its other classes are
    compared one by one with those of different components, so that a group of
    copies isn't expanded into all its pairs.
    """
    members = classes.select("c", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(shared, "band").checkpoint()
    weight = members.groupBy("c").agg(F.sum("n").alias("weight"))
    centre = members.join(weight, "c").groupBy("band").agg(F.max_by("c", F.struct("weight", -F.col("c"))).alias("centre"))
    stars = members.join(centre, "band").where("c <> centre").select(F.col("centre").alias("a"), F.col("c").alias("b")).distinct()
    sides = classes.select("c", "sketch")
    known = stars.join(sides.toDF("a", "sketch_a"), "a").join(sides.toDF("b", "sketch_b"), "b")
    plausible = known.where(may_be_alike(F.col("sketch_a"), F.col("sketch_b"), percent)).select("a", "b")
    first = _confirmed(plausible, rows, size, percent).checkpoint()

    label = connected_components(first).withColumnRenamed("id", "c")
    parted = members.join(label, "c", "left").select("band", "c", F.coalesce("component", "c").alias("part"))
    parts = parted.groupBy("band", "part").count().groupBy("band")
    main = parts.agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    rest = parted.join(main.select("band", "main"), "band").join(sides, "c")
    single = rest.where("part <> main").select("band", *(F.col(n).alias(f"{n}_a") for n in ("c", "part", "sketch")))
    pairs = single.join(
        rest,
        (single["band"] == rest["band"]) & (F.col("part_a") != F.col("part"))
        & ((F.col("part") == F.col("main")) | (F.col("c_a") < F.col("c")))
        & may_be_alike(F.col("sketch_a"), F.col("sketch"), percent),
    )
    pairs = pairs.select(F.col("c_a").alias("a"), F.col("c").alias("b")).distinct()
    return first.union(_confirmed(pairs, rows, size, percent))


def _confirmed(pairs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets are alike enough."""
    pairs = pairs.checkpoint()
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id").checkpoint()

    def make():
        return lambda texts: [[shingle_set(raw, size).view(np.int64) for raw in utf8_bytes(texts)]]

    texts = rows_with_ids(rows, wanted, "id")
    sets = add_columns(texts, "text", make, [T.StructField("shingles", T.ArrayType(T.LongType()))], drop_source=True).checkpoint()
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    alike = 100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)
    return both.where(alike).select("a", "b").distinct()


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies by two-word shingles."""
    return group_documents(read_table(spark, tables_dir, "documents"), size=2)
