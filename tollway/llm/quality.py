"""Judging documents by rules that vote, weighed by how far each can be trusted.

Each rule votes good, bad or abstains. Expectation-maximisation over the counts
of vote patterns of all documents estimates how often each rule votes so on
good and on bad documents; a document's posterior probability of being good
then decides, so that no single rule has to pass.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollway.llm.batches import add_columns, utf8_bytes
from tollway.llm.tables import read_table
from tollway.session import work_folder

MIN_WORDS = 50
#: Share of words in repeated three-word windows, in percent, that fails a text.
MAX_REPEATED_PERCENT = 50
MIN_GOOD_PROBABILITY = 0.5
#: Rules are written so that they vote bad on at most this share of good
#: documents. Without the bound, one frequent kind of bad text can take the bad
#: class for itself and leave the others among the good.
MAX_FALSE_ALARMS = 0.01
ROUNDS = 200

_SYMBOLS = b"#*$%&|<>"
#: A word of letters, with at most one mark after it.
_PLAIN = re.compile(rb"(?<![^\x20\x09-\x0D])[A-Za-z\x80-\xFF]+[.,;:!?]?(?![^\x20\x09-\x0D])")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower", "n_exclamations", "n_distinct", "n_plain")
FIELDS = [T.StructField(name, T.LongType()) for name in COUNTS]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    all_windows = list(zip(words, words[1:], words[2:]))
    if len(set(all_windows)) == len(all_windows):
        return 0
    first: dict[tuple, int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(all_windows):
        j = first.setdefault(window, i)
        if j != i:
            covered[i : i + 3] = b"\1\1\1"
            covered[j : j + 3] = b"\1\1\1"
    return sum(covered)


def count_text(text: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text."""
    words = text.split()  # of bytes: at space and \x09-\x0D only
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    letters = len(joined) - len(joined.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    lower = len(joined) - len(joined.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    return (
        len(words),
        len(joined.decode()),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        letters,
        lower,
        text.count(b"!"),
        len(set(words)),
        len(_PLAIN.findall(text)),
    )


def count_texts(docs: DataFrame, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with the counts that the rules read; a null text counts as empty."""

    def make():
        def compute(texts: pa.Array) -> list:
            rows = np.array([count_text(raw) for raw in utf8_bytes(texts)], np.int64).reshape(-1, len(COUNTS))
            return [pa.array(column) for column in rows.T]

        return compute

    return add_columns(docs, text, make, FIELDS, drop_text)


def votes() -> dict[str, Column]:
    """Each rule's vote from the counts: 1 good, -1 bad, 0 neither."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    letters = F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1))

    def low(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)

    length = F.col("word_chars") / words
    return {
        "repeats": low(F.col("n_repeat_words") / words, 0.05, 0.4),
        "symbols": low(F.col("n_symbols") / words, 0.02, 0.1),
        "line_copies": low(F.col("n_dup_lines") / lines, 0.1, 0.5),
        "capitals": low(F.col("n_upper") / letters, 0.2, 0.5),
        "exclamations": low(F.col("n_exclamations") / words, 0.03, 0.2),
        "word_length": F.when(length.between(3, 10), 1).when((length < 2) | (length > 15), -1).otherwise(0),
        "plain_words": F.when(F.col("n_plain") >= 0.9 * words, 1).when(F.col("n_plain") <= 0.7 * words, -1).otherwise(0),
        "variety": F.when(F.col("n_distinct") >= 0.35 * words, 1).when(F.col("n_distinct") <= 0.15 * words, -1).otherwise(0),
    }


def estimate_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> tuple[float, np.ndarray]:
    """The share of good documents, and P(vote | class) by rule, class and vote.

    Starts from rules that are right more often than not, and alternates
    between each pattern's probability of being good and the rates that follow.
    """
    share = 0.8
    rates = np.tile(np.array([[0.3, 0.1, 0.6], [0.01, 0.09, 0.9]]), (patterns.shape[1], 1, 1))  # votes -1, 0, 1
    hit = np.stack([patterns == v for v in (-1, 0, 1)], axis=-1).astype(float)
    for _ in range(rounds):
        odds = np.einsum("prv,rcv->pc", hit, np.log(rates)) + np.log([1 - share, share])
        good = 1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -500, 500)))
        weight = np.stack([1 - good, good], axis=1) * counts[:, None]
        share = float(np.clip(weight[:, 1].sum() / weight.sum(), 1e-3, 1 - 1e-3))
        seen = np.einsum("prv,pc->rcv", hit, weight) + 0.5
        rates = seen / seen.sum(axis=2, keepdims=True)
        rates[:, 1, 0] = np.minimum(rates[:, 1, 0], MAX_FALSE_ALARMS)
    return share, rates


def judge(counted: DataFrame) -> DataFrame:
    """Counted documents with ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the posterior probability that the document is good.
    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words, and those
    mostly of repeated windows; they aren't kept whatever the votes say. Only
    the counts of vote patterns, at most 3 to the number of rules, reach the
    driver. An empty table gives an empty result.
    """
    rules = votes()
    grouped = counted.groupBy(*(vote.alias(name) for name, vote in rules.items())).count().collect()
    table = np.array([list(row) for row in grouped], np.int64).reshape(-1, len(rules) + 1)
    quality = F.lit(0.5)
    if len(table):
        share, rates = estimate_rules(table[:, :-1], table[:, -1].astype(float))
        odds = F.lit(float(np.log(share / (1 - share))))
        for (name, vote), rate in zip(rules.items(), rates, strict=True):
            bad, none, good = (float(x) for x in np.log(rate[1] / rate[0]))
            odds = odds + F.when(vote == 1, good).when(vote == -1, bad).otherwise(none)
        quality = 1 / (1 + F.exp(-odds))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumns({"quality": quality, "base_failed": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= MIN_GOOD_PROBABILITY)
    )


def judge_documents(docs: DataFrame, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with the rules' counts and verdict. Every text is read once: the
    counted rows are written to the shared working folder."""
    spark = docs.sparkSession
    folder = work_folder(spark, "text-counts")
    count_texts(docs, text, drop_text).write.parquet(folder)
    return judge(spark.read.parquet(folder))


def run_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, quality and whether it is kept."""
    judged = judge_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), drop_text=True)
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "quality")
