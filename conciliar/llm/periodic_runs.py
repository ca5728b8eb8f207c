"""Find stretches of text that repeat a few words over and over, and collapse them.

A run of period q is a longest stretch in which words q apart are equal, at least three
times as long as q.  Periods below ``SMALL`` are found by comparing the words directly.
All others come from synchronising positions: at each scale t (4, 8, 16, ...) a position
is selected when the smallest hash among the strings of t words that start within the
next t words stands at either end.  Equal surroundings select equal positions, so a run
of period 1.5 t to 3 t holds two of them q apart with the same 2 t words behind; every
such pair proposes its distance, and the run is measured from there.  Strings that lie in
runs of period up to t / 3, all known from smaller scales, are never selected: they would
select every position, and any larger run has a position outside them.

Words are compared by number, longer strings by 64-bit hashes of those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from conciliar.llm.hashing import mix, pieces

SMALL = 6
_NEVER = np.uint64(2**64 - 1)


def _strings(words: np.ndarray) -> list[np.ndarray]:
    """Hashes of all strings of 1, 2, 4, ... words, by their first word."""
    out = [mix(words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))]
    size = 1
    while 2 * size <= len(words):
        half = out[-1]
        out.append(mix(half[:-size] * np.uint64(3) + half[size:]))
        size *= 2
    return out


def _measure(strings: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretch around ``at`` whose words repeat after ``period``."""
    def equal(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        fits = (first >= 0) & (first + period < len(hashes))
        i = np.where(fits, first, 0)
        return fits & (hashes[i] == hashes[np.where(fits, first + period, 0)])

    sizes = [(hashes, 1 << k) for k, hashes in enumerate(strings)]
    left, right = at, at
    for hashes, size in sizes + sizes[::-1]:  # longer strings while they match, then shorter ones
        right = right + size * equal(hashes, right)
        left = left - size * equal(hashes, left - size)
    return left, right + period


def _direct(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all longest stretches of at least three periods."""
    same = np.concatenate([[False], words[period:] == words[:-period], [False]])
    edge = np.flatnonzero(same[1:] != same[:-1])
    start, end = edge[0::2], edge[1::2] + period
    long = end - start >= 3 * period
    return start[long], end[long]


def _selected(hashes: np.ndarray, size: int) -> np.ndarray:
    """Positions where the smallest of ``size`` + 1 hashes from there on stands first or last."""
    least, span = hashes, 1
    while span < size:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != _NEVER) & ((hashes[:len(least)] == least) | (hashes[size:] == least)))


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Rows (start, length, period) of all runs of three periods or more, by start, then period.

    ``words`` numbers the words; ``longest`` bounds the length of a run where known,
    as for several texts with unique numbers between them.
    """
    n, found = len(words), []
    for period in range(1, min(SMALL, n // 3 + 1)):
        start, end = _direct(words, period)
        found.append(np.stack([start, end, np.full(len(start), period)], 1))
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    strings = _strings(words) if n >= 3 * SMALL else []
    level, size = 2, 4
    while 9 * size <= 2 * min(n, longest or n):
        # Strings inside runs of a period up to a third of their length.
        inside = runs[(3 * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= size)]
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, inside[:, 0], 1)
        np.add.at(change, inside[:, 1] - size + 1, -1)
        hashes = np.where(np.cumsum(change)[:len(strings[level])] > 0, _NEVER, strings[level])
        at = _selected(hashes, size)
        at = at[at < len(strings[level + 1])]
        behind = strings[level + 1][at]
        order = np.lexsort((at, behind))
        at, behind = at[order], behind[order]
        pairs = []
        for apart in range(1, len(at)):
            distance = at[apart:] - at[:-apart]
            near = (behind[apart:] == behind[:-apart]) & (distance < 3 * size)
            if not near.any():
                break
            fits = near & (2 * distance >= 3 * size)
            pairs.append(np.stack([at[:-apart][fits], distance[fits]], 1))
        if pairs:
            start, period = np.concatenate(pairs).T
            left, right = _measure(strings, start, period)
            long = right - left >= 3 * period
            runs = np.concatenate([runs, np.unique(np.stack([left, right, period], 1)[long], axis=0)])
        level, size = level + 1, size * 2
    # A stretch found with several periods has the smallest; the others are its multiples.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[first]
    runs[:, 1] -= runs[:, 0]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Texts of similar length together, so that few share the scales of a long one.
            order = pc.sort_indices(pc.binary_length(batch.column(1)))
            batch = batch.take(order)
            for start, texts in pieces(batch.column(1)):
                split = [t.split() for t in texts]
                numbers: dict[bytes, int] = {}
                flat = []
                for i, words in enumerate(split):
                    flat.extend(numbers.setdefault(w, len(numbers)) for w in words)
                    flat.append(-1 - i)
                first = np.cumsum([0] + [len(w) + 1 for w in split])
                runs = find_runs(np.array(flat, np.int64), max(map(len, split)))
                runs = runs[runs[:, 1] >= shortest]
                gone = np.zeros(len(flat) + 1, np.int64)
                np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
                np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
                keep = np.cumsum(gone) == 0
                bounds = np.searchsorted(runs[:, 0], first)
                text = []
                for words, a, lo, hi in zip(split, first, bounds[:-1], bounds[1:]):
                    if lo < hi:
                        words = [w for w, k in zip(words, keep[a:a + len(words)]) if k]
                    text.append(b" ".join(words).decode())
                inside = runs[:, 0] - np.repeat(first[:-1], np.diff(bounds))
                fields = [pa.array(c, pa.int64()) for c in (inside, runs[:, 1], runs[:, 2])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                     pa.array(text, pa.string())], ["doc_id", "runs", "collapsed"])
    return run


def collapse_runs(docs: DataFrame, shortest: int = 24) -> DataFrame:
    """(doc_id, runs, collapsed) per row of ``docs`` (doc_id, text).

    ``runs`` lists (start, length, period) in words, counted from 0, for every run of at
    least ``shortest`` words; ``collapsed`` is the text with only the first period of each
    run, its words joined by one space.  Null and empty texts have no runs and collapse to
    an empty text.  Repeated rows each give a row; other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _collapse(shortest), f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
