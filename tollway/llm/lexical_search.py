"""The documents that best match each item of a query set, by weighted terms.

A document is a sparse vector with a value for each term it shares with the
items, an item a vector of term weights, and the score their inner product.
Each task arranges its documents in ball trees: a node has the centre of its
documents and how far they lie from it, within groups of terms. That bounds the
score below the node, so a search opens the most promising nodes first and
leaves out those that can't reach the best documents found so far.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
only A-Z are lower-cased. Bounds are rounded up; scores are exact integers.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollway.llm.batches import add_columns, utf8_bytes
from tollway.llm.tables import read_table
from tollway.session import work_folder

BEST = 50
#: Query texts that are searched for together, in characters.
BLOCK_CHARS = 2_000_000
#: Bytes of a text whose terms are listed at a time.
TEXT_BYTES = 1_000_000
#: Values in the table of one tree's documents, and documents in a leaf.
TREE_VALUES, LEAF = 10_000_000, 64
#: Groups of terms in which a node's radius is measured.
TERM_GROUPS = 256

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

INDEX_FIELDS = [
    T.StructField("n_terms", T.LongType()),
    T.StructField("terms", T.ArrayType(T.IntegerType())),
    T.StructField("counts", T.ArrayType(T.LongType())),
]


def term_lists(raw: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, a bounded number at a time."""
    at = 0
    while at < len(raw):
        end = at + TEXT_BYTES
        while end < len(raw) and _FOLD[raw[end]] != 32:
            end += 1
        yield raw[at:end].translate(_FOLD).split()
        at = end


def index_documents(docs: DataFrame, text: str, vocabulary: list[bytes]) -> DataFrame:
    """``docs`` without their text, with their number of terms and, of the terms
    in ``vocabulary``, the numbers and counts."""
    known = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})

    def make():
        numbers = known.value

        def compute(texts: pa.Array) -> list:
            sizes, terms, counts = [], [], []
            for raw in utf8_bytes(texts):
                found, n = Counter(), 0
                for part in term_lists(raw):
                    n += len(part)
                    counted = Counter(part)
                    for term in counted.keys() & numbers.keys():
                        found[numbers[term]] += counted[term]
                sizes.append(n)
                terms.append(np.fromiter(found.keys(), np.int32, len(found)))
                counts.append(np.fromiter(found.values(), np.int64, len(found)))
            return [sizes, terms, counts]

        return compute

    return add_columns(docs, text, make, INDEX_FIELDS, drop_source=True)


class BallTree:
    """Documents as rows of ``values``, arranged so that each node has a run of them."""

    def __init__(self, values: np.ndarray, ids: np.ndarray, groups: np.ndarray):
        self.order = np.arange(len(values))
        self.runs, self.children = [], []
        centres, radii = [], []
        table = values.astype(np.float32)
        waiting = [(0, len(values), None)]
        while waiting:
            start, end, parent = waiting.pop()
            node = len(self.runs)
            if parent is not None:
                self.children[parent].append(node)
            self.runs.append((start, end))
            self.children.append([])
            rows = table[self.order[start:end]]
            centre = rows.mean(axis=0, dtype=np.float64)
            away = np.add.reduceat((rows - centre) ** 2, groups, axis=1)
            centres.append(centre)
            radii.append(np.sqrt(away.max(axis=0)))
            if end - start > LEAF:
                one = rows[away.sum(axis=1).argmax()]
                other = rows[((rows - one) ** 2).sum(axis=1).argmax()]
                half = (end - start) // 2
                self.order[start:end] = self.order[start:end][np.argpartition(rows @ (one - other), half)]
                waiting += [(start, start + half, node), (start + half, end, node)]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.values, self.ids = values[self.order], ids[self.order]

    def search(self, query: Query, best: list[tuple[int, int]], limit: int) -> None:
        """Put the tree's best documents into ``best``, a heap of ``limit``
        scores and negated ids."""
        bounds = self.centres[:, query.terms] @ query.weights + self.radii[:, query.groups] @ query.lengths
        bounds = bounds * (1 + 1e-6) + 1
        nodes = [(-bounds[0], 0)]
        while nodes:
            bound, node = heapq.heappop(nodes)
            if -bound < (best[0][0] if len(best) == limit else 1):
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(nodes, (-bounds[child], child))
                continue
            start, end = self.runs[node]
            scores = self.values[start:end, query.terms].astype(np.int64) @ query.weights
            least = best[0][0] if len(best) == limit else 1
            for i in np.flatnonzero(scores >= least).tolist():
                found = int(scores[i]), -int(self.ids[start + i])
                if len(best) < limit:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)


class Query:
    """An item's terms and weights, and the weights' length in each group of terms."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, groups: np.ndarray):
        self.terms, self.weights = terms, weights[terms]
        self.groups, place = np.unique(np.searchsorted(groups, terms, side="right") - 1, return_inverse=True)
        self.lengths = np.sqrt(np.bincount(place, self.weights.astype(float) ** 2, len(self.groups)))


def term_values(n_terms: np.ndarray, counts: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """What a term counts in a text of ``n_terms`` that has it ``counts`` times."""
    length = 50 + 50 * n_terms * n_docs // all_terms
    return 1_000_000_000 * counts // (1000 * counts + 20 * length)


def _trees(batches: Iterator[pa.RecordBatch], width: int, groups: np.ndarray, place: np.ndarray, n_docs: int, all_terms: int) -> Iterator[BallTree]:
    most = max(LEAF, TREE_VALUES // width)
    waiting = []

    def tree() -> BallTree:
        table = pa.Table.from_batches(waiting).combine_chunks()
        terms = table.column("terms").combine_chunks()
        sizes = np.diff(terms.offsets.to_numpy())
        row = np.repeat(np.arange(len(table)), sizes)
        counts = table.column("counts").combine_chunks().flatten().to_numpy()
        values = np.zeros((len(table), width), np.int32)
        n_terms = table.column("n_terms").to_numpy()[row]
        values[row, place[terms.flatten().to_numpy()]] = term_values(n_terms, counts, n_docs, all_terms)
        return BallTree(values, table.column("id").to_numpy(), groups)

    for batch in batches:
        while len(batch):
            room = most - sum(map(len, waiting))
            waiting.append(batch.slice(0, room))
            batch = batch.slice(room)
            if sum(map(len, waiting)) == most:
                yield tree()
                waiting = []
    if waiting:
        yield tree()


def _search(index: DataFrame, items: list[list[int]], frequency: np.ndarray, n_docs: int, all_terms: int, limit: int) -> DataFrame:
    """``item``, ``id`` and ``score`` of each task's best documents."""
    width = len(frequency)
    # Common terms come first, and mostly have a group of their own.
    order = np.argsort(-frequency, kind="stable")
    place = np.argsort(order)
    groups = np.unique(np.geomspace(1, width + 1, TERM_GROUPS + 1)[:-1].astype(int)) - 1
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequency[order] + 1))).astype(np.int64)
    shared = index.sparkSession.sparkContext.broadcast((items, weights, place, groups))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, place, groups = shared.value
        queries = [Query(place[np.array(terms, int)], weights, groups) for terms in items]
        best = [[] for _ in queries]
        for tree in _trees(batches, width, groups, place, n_docs, all_terms):
            for query, found in zip(queries, best, strict=True):
                tree.search(query, found, limit)
        rows = [(i, -own, score) for i, found in enumerate(best) for score, own in found]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "id", "score"])

    return index.select("id", "n_terms", "terms", "counts").mapInArrow(run, "item long, id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, the document's ``key`` and ``score``: for each row of
    ``items`` (``item_id`` and ``text``) its ``best`` documents.

    Equal scores go by ascending key, and only scores above 0 are listed. Every
    row with a term counts in the statistics; one without a key can't be
    listed. An item that is null or has no terms finds nothing; one whose id is
    null or repeated is ranked by itself. Keys are whole numbers. The items are
    searched for in blocks of bounded length, each of which reads the documents.
    """
    spark = docs.sparkSession
    queries = items.select("item_id", "text").where("text is not null")
    total = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = [
        _rank_block(rows, queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k), work_folder(spark, "terms"), best)
        for k in range(blocks)
    ]
    out = found[0]
    for other in found[1:]:
        out = out.union(other)
    return out.withColumnRenamed("id", key)


def _rank_block(rows: DataFrame, queries: DataFrame, folder: str, best: int) -> DataFrame:
    spark = rows.sparkSession
    texts = queries.collect()
    sets = [sorted({term for part in term_lists(row.text.encode()) for term in part}) for row in texts]
    vocabulary = sorted(set().union(*sets))
    numbers = {term: i for i, term in enumerate(vocabulary)}
    ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(texts)], T.StructType([T.StructField("item", T.LongType()), queries.schema["item_id"]]))

    index_documents(rows, "text", vocabulary).write.parquet(folder)
    index = spark.read.parquet(folder)
    n_docs, all_terms = index.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    frequency = np.zeros(max(1, len(vocabulary)))
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    found = _search(index.where("id is not null and size(terms) > 0"), [[numbers[t] for t in terms] for terms in sets], frequency, n_docs, all_terms or 1, best)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "id", "score")


def run_item_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
