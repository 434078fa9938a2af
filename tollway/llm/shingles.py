"""Hashes of words and of runs of words, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: A random 64-bit number for each byte; white space has none. A-Z count as a-z.
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_POWERS = np.cumprod(np.full(4096, _BASE), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number with its bits spread over the whole."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of each white-space separated word of a text's bytes, in lower case."""
    inner = ~_SPACE[text]
    edges = np.flatnonzero(np.diff(inner, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    text, inner, ends, starts = text[starts[0] :], inner[starts[0] :], ends - starts[0], starts - starts[0]
    place = np.arange(len(text)) - np.repeat(starts, np.diff(np.append(starts, len(text))))
    turn = (place // len(_POWERS)).astype(np.uint64)
    values = (_BYTES[text] * _POWERS[place % len(_POWERS)] + turn) * inner
    return mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``size`` words.

    A text of fewer words has one, of all its words; one without words none.
    """
    words = word_hashes(np.frombuffer(text, np.uint8))
    n = len(words)
    if not n:
        return words
    width = min(size, n)
    total = np.zeros(n - width + 1, np.uint64)
    for k in range(width):
        total = mix(total * _BASE + words[k : n - width + 1 + k])
    return np.unique(total + np.uint64(width))


def as_longs(values: np.ndarray) -> pa.Array:
    """Unsigned numbers as Spark's signed ones, bit by bit."""
    return pa.array(values.view(np.int64))
