"""Encoding texts into the ids of a SentencePiece vocabulary, and back.

The search reads a text as a stream. For every position it keeps the last piece
of the best split so far as a back pointer, only from the last position where
all surviving paths met; the ids before that position are final.

For a unigram model the best split has the highest total score. A BPE model's
scores are the order of its merges, and its split is the one in which each two
neighbours come out as they are if only they are merged: no merge then crosses
a border, in any part of the text. So a border can be judged by the two pieces
beside it, and the ids are those that merging the whole text gives.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollway.llm.batches import add_columns, utf8_bytes
from tollway.llm.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Stands for a space mark in the text itself, which is encoded as bytes. No
#: valid text holds this character.
OWN_MARK = "\ud800"
#: Texts encoded or decoded at a time.
GROUP = 500
#: Words whose ids a task remembers.
KNOWN_WORDS = 600_000
#: Borders between pieces that a task remembers.
KNOWN_BORDERS = 2_000_000
#: A text that models with their own rules for characters or spaces change.
PROBE = "\ufb01  \u2460 e\u0301 "
#: Unknown characters score this much below the worst piece.
UNKNOWN_PENALTY = 10.0

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """Pieces and scores of a model file, with byte pieces for unknown characters."""

    def __init__(self, model: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(model.get_piece_size())
        self.ids = {
            model.id_to_piece(i): (i, model.get_score(i))
            for i in size
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.unknown_score = min(score for _, score in self.ids.values()) - UNKNOWN_PENALTY
        # Merges have scores 0, -1, -2 and so on; those of a unigram model are logarithms.
        self.merges = all(score == int(score) for _, score in self.ids.values())
        self.merge_scores = {piece: score for piece, (_, score) in self.ids.items()}
        self.borders: dict[int, bool] = {}
        self.pieces = {i: piece for piece, (i, _) in self.ids.items()} | {-1: ""}
        self.by_length = [self._hashed(length) for length in range(self.longest + 1)]
        if model.decode(model.encode(PROBE)) != PROBE:
            raise ValueError("the model changes texts before it splits them, which isn't supported")
        pieces = [b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in size]
        for b, i in enumerate(self.byte_ids):
            pieces[i] = bytes([b])
        self.piece_bytes = np.array([len(p) for p in pieces], np.int64)
        self.piece_start = np.cumsum(self.piece_bytes) - self.piece_bytes
        self.all_pieces = np.frombuffer(b"".join(pieces), np.uint8)
        # No piece has a space mark after another character, so that every
        # path has a border before a word, and words can be looked up whole.
        self.words_apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        # The same holds on both sides of a character that is in no piece.
        alone = "".join(c for c in "\n\t\r" if not any(c in piece for piece in self.ids))
        self.chunk = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone or SPACE}]")
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces that are left when the best merge is made again and again."""
        parts, get = list(text), self.merge_scores.get
        scores = [get(a + b, -np.inf) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > -np.inf:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            for k in (i - 1, i):
                if 0 <= k < len(scores):
                    scores[k] = get(parts[k] + parts[k + 1], -np.inf)
        return parts

    def _hashed(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of the first ``length`` characters of pieces, with the
        id of the piece that ends there, or -1."""
        parts = sorted({piece[:length] for piece in self.ids if len(piece) >= length})
        hashes = np.zeros(len(parts), np.uint64)
        for k in range(length):
            hashes = (hashes ^ np.array([ord(part[k]) for part in parts], np.uint64)) * _MIX
        order = np.argsort(hashes)
        found = np.array([self.ids.get(parts[i], (-1, 0))[0] for i in order], np.int64)
        return np.append(hashes[order], np.uint64(2**64 - 1)), np.append(found, -1)

    def _border(self, before: int, piece: int) -> bool:
        """Whether merging leaves the border between two pieces, and both whole.

        ``before`` is -1 at the start of a text and after an unknown character.
        """
        key = (before + 1 << 32) + piece
        known = self.borders.get(key)
        if known is None:
            a, b = self.pieces[before], self.pieces[piece]
            known = self.borders[key] = self.merged(a + b) == ([a, b] if a else [b])
        return known

    def best_ids(self, text: str) -> Iterator[list[int]]:
        """The ids of the best split, in groups, each as soon as it is final."""
        ids, longest, merges, border = self.ids, self.longest, self.merges, self._border
        score, back, piece = [0.0], [0], [None]  # by position from ``base``
        base, check = 0, 4 * longest
        for end in range(1, len(text) + 1):
            best, start_of_best, id_of_best = float("-inf"), end - 1, None
            for start in range(max(base, end - longest), end):
                found = ids.get(text[start:end])
                if found is None:
                    if start < end - 1:
                        continue
                    found = None, self.unknown_score
                elif merges:
                    before = piece[start - base]
                    if not border(-1 if before is None else before, found[0]):
                        continue
                    best, start_of_best, id_of_best = 0.0, start, found[0]
                    break
                total = score[start - base] + found[1]
                if total > best:
                    best, start_of_best, id_of_best = total, start, found[0]
            score.append(best)
            back.append(start_of_best)
            piece.append(id_of_best)
            if end - base >= check or end == len(text):
                live = {end} if end == len(text) else set(range(end - longest + 1, end + 1))
                while len(live) > 1:  # follow the paths back to where they meet
                    last = max(live)
                    live.remove(last)
                    live.add(back[last - base])
                met = live.pop()
                if met == base:
                    check += 4 * longest
                    continue
                out, at = [], met
                while at > base:
                    i, start = piece[at - base], back[at - base]
                    out.append([i] if i is not None else [self.byte_ids[b] for b in text[start:at].replace(OWN_MARK, SPACE).encode()])
                    at = start
                yield [i for group in reversed(out) for i in group]
                del score[: met - base], back[: met - base], piece[: met - base]
                score = [0.0] * len(score) if merges else [s - score[0] for s in score]
                base, check = met, 4 * longest

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        for length, group in by_length.items():
            if self.merges and length <= 4 * self.longest:
                group = self._learn_equal(group, length)
            for word in group:
                self.known[word] = array("i", (i for part in self.best_ids(word) for i in part)).tobytes()
        if len(self.borders) > KNOWN_BORDERS:
            self.borders.clear()

    def _learn_equal(self, words: list[str], length: int) -> list[str]:
        """``best_ids`` for words of one length together; returns those with
        characters that aren't pieces, which it leaves out."""
        codes = np.array(words, f"U{length}").view(np.uint32).reshape(-1, length).T.astype(np.uint64)
        back = np.zeros((length + 1, len(words)), np.int16)
        piece = np.full((length + 1, len(words)), -1, np.int64)
        for start in range(length):
            here = np.arange(len(words))  # words that still read like a piece
            hashed = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                hashed = (hashed ^ codes[end - 1][here]) * _MIX
                hashes, ids = self.by_length[end - start]
                at = np.searchsorted(hashes, hashed)
                begun = hashes[at] == hashed
                here, hashed, at = here[begun], hashed[begun], at[begun]
                if not len(here):
                    break
                open_ones = (ids[at] >= 0) & (piece[end][here] < 0)
                on, found = here[open_ones], ids[at[open_ones]]
                stays = np.fromiter(map(self._border, piece[start][on].tolist(), found.tolist()), bool, len(on))
                back[end][on[stays]] = start
                piece[end][on[stays]] = found[stays]
        path = np.zeros((length + 1, len(words)), bool)
        path[length] = True
        for end in range(length, 0, -1):
            on = np.flatnonzero(path[end])
            path[back[end][on], on] = True
        ends = np.cumsum(4 * path[1:].sum(axis=0)).tolist()
        packed = piece[1:].T[path[1:].T].astype(np.int32).tobytes()
        whole = (piece[1:] >= 0).all(axis=0).tolist()
        begin, rest = 0, []
        for word, end, found in zip(words, ends, whole, strict=True):
            if found:
                self.known[word] = packed[begin:end]
            else:
                rest.append(word)
            begin = end
        return rest

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as 32-bit integers."""
        split = [self._chunks(text) for text in texts]
        needed = set().union(*split)
        unseen = needed.difference(self.known)
        if len(self.known) + len(unseen) > KNOWN_WORDS:
            self.known.clear()
            unseen = needed
        self._learn(unseen)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _chunks(self, text: str) -> list[str]:
        """The text's words, each with the spaces before it as marks."""
        if not text:
            return []
        spaced = SPACE + text.replace(SPACE, OWN_MARK).replace(" ", SPACE)
        return self.chunk.findall(spaced) if self.words_apart else [spaced]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts whose ids end at ``ends``; the space before each goes."""
        lengths = self.piece_bytes[ids]
        after = np.concatenate([[0], np.cumsum(lengths)])
        shift = np.repeat(self.piece_start[ids] - after[:-1], lengths)
        text = self.all_pieces[shift + np.arange(after[-1])].tobytes()
        bounds = after[np.concatenate([[0], ends])].tolist()
        return [text[a + 1 : b].decode(errors="replace") for a, b in zip(bounds, bounds[1:])]


_LOADED: dict[str, Vocabulary] = {}


def _vocabulary(name: str) -> Vocabulary:
    """The worker's vocabulary from a file sent with the job."""
    if name not in _LOADED:
        with open(SparkFiles.get(name), "rb") as f:
            _LOADED[name] = Vocabulary(f.read())
    return _LOADED[name]


def _send(spark: SparkSession, model_file: str) -> str:
    spark.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each text's best split.

    A null text has null ids, an empty one none. The search holds back pointers
    only for the positions that are still open, however long the text is. The
    ids equal those of the SentencePiece library, except that a space mark in
    the text itself is encoded as bytes, so that every text can be decoded.
    """
    name = _send(docs.sparkSession, model_file)

    def make():
        vocabulary = _vocabulary(name)

        def compute(texts: pa.Array) -> list:
            packed = []
            for k in range(0, len(texts), GROUP):
                packed += vocabulary.encode([raw.decode() for raw in utf8_bytes(texts.slice(k, GROUP))])
            offsets, at = [0], 0
            for ids in packed:
                at += len(ids) // 4
                offsets.append(at)
            values = pa.Array.from_buffers(pa.int32(), at, [None, pa.py_buffer(b"".join(packed))])
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=texts.is_null())]

        return compute

    return add_columns(docs, text, make, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], drop_text)


def decode_ids(docs: DataFrame, model_file: str, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text of each row's ids; null ids give null."""
    name = _send(docs.sparkSession, model_file)

    def make():
        vocabulary = _vocabulary(name)

        def compute(column: pa.ListArray) -> list:
            texts = []
            for k in range(0, len(column), GROUP):
                part = column.slice(k, GROUP)
                ends = np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False))
                texts += vocabulary.decode(part.flatten().to_numpy(zero_copy_only=False), ends)
            return [pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))]

        return compute

    return add_columns(docs, ids, make, [T.StructField("decoded", T.StringType())])


def model_path(folder: str | None = None) -> str:
    """The model file in a folder of tokenizers, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def run_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, and whether they decode to the same text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, model_path()), model_path())
    return decoded.select(
        "doc_id",
        F.coalesce(F.size("token_ids"), F.lit(0)).cast("bigint").alias("n_tokens"),
        "token_ids",
        F.col("decoded").eqNullSafe(F.col("text")).alias("same_text"),
    )
