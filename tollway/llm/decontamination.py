"""Finding benchmark passages in documents.

Every run of ``WINDOW_WORDS`` consecutive words of a benchmark item is a
pattern of an Aho-Corasick automaton, which reads each normalised document
once. Normalising lower-cases A-Z and keeps words of digits, letters and
non-ASCII characters; hits map back to word numbers and, as ``hit_spans``, to
character offsets of the text as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollway.llm.batches import add_columns, utf8_bytes
from tollway.llm.tables import read_table
from tollway.session import checkpoint_root

WINDOW_WORDS = 10
#: Text of benchmark items that one automaton may hold. Larger benchmarks are
#: matched by several automata, one after the other.
AUTOMATON_CHARS = 4_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_words", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
]


def normal_words(text: bytes) -> list[bytes]:
    """The words of a text in lower case."""
    return text.translate(_FOLD).split()


def windows(words: list[bytes], size: int) -> set[bytes]:
    """The item's runs of ``size`` words; a shorter item is one run."""
    if not words:
        return set()
    return {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def build_automaton(items: list[tuple[str, str | None]], size: int) -> ahocorasick.Automaton:
    """An automaton over the windows of all items, each with its items' ids."""
    owners = defaultdict(set)
    for item_id, text in items:
        for window in windows(normal_words((text or "").encode()), size):
            owners[window].add(str(item_id))
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        # One character per UTF-8 byte, with a space at each end as word border.
        automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, tuple(ids)))
    automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
    """Maximal hit runs as [first word, end word), and the ids of items found."""
    text = f" {b' '.join(words).decode('latin-1')} "
    runs: list[list[int]] = []
    items: set[str] = set()
    seen = word = 0
    for end, (length, ids) in automaton.iter(text):
        word += text.count(" ", seen, end)  # words that ended before this border
        seen = end
        start = word - length
        items.update(ids)
        while runs and runs[-1][1] >= start:
            start = min(start, runs.pop()[0])
        runs.append([start, word])
    return runs, items


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", size: int = WINDOW_WORDS, drop_text: bool = False) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds ``n_words``, ``hit_words`` and ``hit_spans`` (maximal runs of hit
    words, as word numbers and as character offsets, ends exclusive) and
    ``items`` (sorted ids). A null or wordless text has no words and no hits;
    null or wordless items are never found; items that share a passage are all
    listed. ``benchmark`` has ``item_id`` and ``text``; its rows are split by
    total length, so that each automaton sent to the tasks is of bounded size.
    """
    spark = docs.sparkSession
    sized = benchmark.select(F.col("item_id").cast("string"), F.col("text")).where("item_id is not null and text is not null")
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // AUTOMATON_CHARS
    if blocks == 1:
        return _scan_block(docs, sized, text, size, drop_text)
    checkpoint_root(spark)
    names = [f.name for f in FIELDS]
    out = docs
    for k in range(blocks):
        found = _scan_block(out, sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k), text, size, False, names if k else [])
        out = found.checkpoint()
    return out.drop(text) if drop_text else out


def _scan_block(docs: DataFrame, items: DataFrame, text: str, size: int, drop_text: bool, earlier: list[str] = ()) -> DataFrame:
    rows = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])

    def make():
        automaton = _automaton(rows, size)

        def compute(texts: pa.Array) -> list:
            n_words, hit_words, hit_spans, found = [], [], [], []
            for raw in utf8_bytes(texts):
                words = normal_words(raw)
                runs, ids = scan(automaton, words) if words and len(automaton) else ([], set())
                n_words.append(len(words))
                hit_words.append(runs)
                hit_spans.append(character_spans(raw.decode(), runs) if runs else [])
                found.append(sorted(ids))
            return [n_words, hit_words, hit_spans, found]

        return compute

    if not earlier:
        return add_columns(docs, text, make, FIELDS, drop_text)
    before = docs.withColumnsRenamed({n: f"_earlier_{n}" for n in earlier})
    both = add_columns(before, text, make, FIELDS)
    return both.withColumns(
        {n: merged_runs(n, f"_earlier_{n}") for n in ("hit_words", "hit_spans")}
        | {"items": F.array_sort(F.array_union("items", "_earlier_items"))}
    ).drop(*(f"_earlier_{n}" for n in earlier))


def merged_runs(a: str, b: str) -> F.Column:
    """The runs of two columns with overlapping or touching ones joined."""
    empty = F.array().cast("array<array<bigint>>")

    def add(done, run):
        last = F.element_at(done, -1)
        joined = F.array(last[0], F.greatest(last[1], run[1]))
        touches = (F.size(done) > 0) & (F.try_element_at(F.try_element_at(done, F.lit(-1)), F.lit(2)) >= run[0])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(F.array_sort(F.concat(a, b)), empty, add)


_BUILT: dict[tuple, ahocorasick.Automaton] = {}


def _automaton(rows, size: int) -> ahocorasick.Automaton:
    """The worker's automaton over broadcast items, kept for its next tasks."""
    items = rows.value
    key = (hashlib.sha256(repr(items).encode()).digest(), size)
    if key not in _BUILT:
        _BUILT.clear()
        _BUILT[key] = build_automaton(items, size)
    return _BUILT[key]


def character_spans(text: str, runs: list[list[int]]) -> list[list[int]]:
    """Character offsets of runs of words in the text as it was."""
    words = [m.span() for m in _WORD.finditer(text)]
    return [[words[first][0], words[end - 1][1]] for first, end in runs]


def run_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, tables_dir, "benchmark"), drop_text=True)
    n_hit = F.aggregate("hit_words", F.lit(0).cast("bigint"), lambda n, run: n + run[1] - run[0])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "hit_spans",
    )
