"""Telling the language of documents with a recurrent network over bytes.

The network labels every byte of a text; the mean of a text's probabilities
decides. Texts are read whole, cut into sequences that run side by side.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollway.llm import gru
from tollway.llm.batches import add_columns, utf8_bytes
from tollway.llm.tables import read_table

UNKNOWN = "und"
SEQUENCE_BYTES = 64
HIDDEN = 8
#: Labelled texts to learn from, shared out evenly among the languages, with one
#: passage of each; and the least share of a language.
TRAINING_DOCUMENTS = 4_000
LEAST_SHARE = 50
ROUNDS, BATCH = 200, 256
#: Bytes of text that run through the network at a time.
GROUP_BYTES = 500_000

_LETTER = re.compile(r"[^\W\d_]")


def sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts cut into padded sequences, as [time, sequence], and how many
    sequences each text has."""
    counts = np.array([-(-len(t) // SEQUENCE_BYTES) for t in texts])
    padded = b"".join(t.ljust(n * SEQUENCE_BYTES, b"\0") for t, n in zip(texts, counts.tolist(), strict=True))
    return np.ascontiguousarray(np.frombuffer(padded, np.uint8).reshape(-1, SEQUENCE_BYTES).T), counts


def sample(labelled: DataFrame, text: str, lang: str) -> list[Row]:
    """One row ``l, h, p`` for each text that is learned from: its language, its
    hash and a passage from a place that the hash gives.

    Every language has its share of the rows, or all of its distinct texts.
    """
    picked = F.xxhash64(text).bitwiseAND(F.lit(2**63 - 1))
    passage = F.substring(F.col(text), (F.pmod(picked, F.greatest(F.length(text) - SEQUENCE_BYTES, F.lit(1))) + 1).cast("int"), SEQUENCE_BYTES)
    usable = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    counts = usable.groupBy(F.col(lang).alias("l")).agg(F.approx_count_distinct(picked).alias("n")).collect()
    if not counts:
        return []
    share = max(LEAST_SHARE, TRAINING_DOCUMENTS // len(counts))
    # Hashes are spread evenly: below its limit, a language has about twice its share of texts.
    limits = [(row.l, int(min(1.0, 2 * share / max(1, row.n)) * (2**63 - 1024)) if row.n > 2 * share else 2**63 - 1) for row in counts]
    limits = labelled.sparkSession.createDataFrame(limits, "l string, most long")
    rows = usable.select(F.col(lang).alias("l"), picked.alias("h"), passage.alias("p")).join(F.broadcast(limits), "l").where("h <= most")
    kept, found = Counter(), []
    for row in sorted(rows.groupBy("l", "h").agg(F.min("p").alias("p")).collect(), key=lambda row: (row.h, row.l)):
        kept[row.l] += 1
        if kept[row.l] <= share:
            found.append(row)
    return found


def learn(labelled: DataFrame, text: str, lang: str) -> tuple[list[str], gru.Weights | None]:
    """The languages of all labelled texts, and weights from a sample of each."""
    rows = sample(labelled, text, lang)
    if not rows:
        return [], None
    langs = sorted({row.l for row in rows})
    steps, _ = sequences([row.p.encode()[:SEQUENCE_BYTES] for row in rows])
    labels = np.array([langs.index(row.l) for row in rows])
    return langs, gru.train(steps, labels, len(langs), HIDDEN, ROUNDS, BATCH)


def pooled(weights: gru.Weights, texts: list[bytes], classes: int) -> np.ndarray:
    """Mean probabilities over each text's bytes; zeros for an empty text."""
    steps, counts = sequences(texts)
    out = np.zeros((len(texts), classes))
    if steps.shape[1]:
        found = (gru.probabilities(weights, steps) * (steps != 0)[:, None, :]).sum(axis=0).T
        owner = np.repeat(np.arange(len(texts)), counts)
        np.add.at(out, owner, found)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-9)


def predict(docs: DataFrame, langs: list[str], weights: gru.Weights | None, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text where no language was learned. Of equal languages the first by
    name wins.
    """

    def group(texts: list[bytes]) -> tuple[list[str], list[float]]:
        if weights is None:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        found = pooled(weights, texts, len(langs))
        known = [bool(_LETTER.search(t.decode())) for t in texts]
        best = found.argmax(axis=1)
        return (
            [langs[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)],
            [float(min(1.0, p)) if k else 0.0 for p, k in zip(found.max(axis=1), known, strict=True)],
        )

    def make():
        def compute(column: pa.Array) -> list:
            names, scores, waiting, size = [], [], [], 0
            for raw in [*utf8_bytes(column), None]:
                if raw is not None:
                    waiting.append(raw)
                    size += len(raw)
                if waiting and (raw is None or size >= GROUP_BYTES):
                    a, b = group(waiting)
                    names, scores, waiting, size = names + a, scores + b, [], 0
            return [names, scores]

        return compute

    return add_columns(docs, text, make, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], drop_text)


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is in the fifth of rows that nothing is learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    langs, weights = learn(docs.where(~held_out()), "text", "lang")
    out = predict(docs.select("doc_id", "text"), langs, weights, drop_text=True)
    return out.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
