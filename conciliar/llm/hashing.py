"""Vectorised hashing of text for use inside Arrow batches.

Text is handled as UTF-8 bytes in pieces of about a megabyte, so memory does
not depend on the size of a batch, only on its longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

#: Marks ASCII white space.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    out = np.full(n, pow(int(_BASE), -1, 2**64) if inverse else _BASE, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def pieces(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, texts as bytes) for runs of about PIECE_BYTES; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    start, size, run = 0, 0, []
    for i, value in enumerate(texts.cast(pa.large_binary())):
        value = value.as_py() or b""
        if run and size + len(value) > PIECE_BYTES:
            yield start, run
            start, size, run = i, 0, []
        run.append(value)
        size += len(value)
    if run:
        yield start, run


class Words(NamedTuple):
    """All words of some texts in order; offsets count from the start of the joined texts."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray       # each text's first word, and the number of words at the end
    text_starts: np.ndarray  # each text's first byte, and the length at the end
    data: np.ndarray        # the joined texts, A-Z as a-z, a line feed after each


def words_of(texts: list[bytes], between: np.ndarray = SPACE) -> Words:
    """Split at the bytes that ``between`` marks and hash every word; A-Z counts as a-z."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    space = between[data]
    change = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        change = np.concatenate([[0], change])
    starts, ends = change[0::2], change[1::2]
    if not len(starts):
        return Words(starts, ends, np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), text_starts, data)
    length = ends - starts
    offset = np.cumsum(length) - length
    inside = np.arange(int(length.sum())) - np.repeat(offset, length)
    value = _BYTE_CODE[data[~space]] * powers(int(length.max()))[inside]
    return Words(starts, ends, mix(np.add.reduceat(value, offset)), np.searchsorted(starts, text_starts), text_starts, data)


def shingle_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``n`` consecutive words.

    A text with fewer words gives one hash of all its words, one without words
    an empty array.
    """
    split = words_of(texts)
    words, first = split.hashes, split.first
    runs = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        runs = mix(runs * np.uint64(3) + words[i:i + len(runs)])
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= n:
            out.append(np.unique(runs[a:b - n + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for i in range(a, b):
                whole = mix(whole * np.uint64(5) + words[i:i + 1])
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
