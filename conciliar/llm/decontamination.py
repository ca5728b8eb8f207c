"""Find benchmark passages in documents, edits included.

Documents and items are sequences of words.  A random walk over a sequence (the
CGK embedding) copies its words and advances at random, but equally for equal
words; two sequences a few edits apart fall back into step, so their edit
distance turns into a small number of differing places.  Keys of sampled places
then find an item-sized window's items, repeated until the target recall is
reached, and an exact alignment confirms the distance.

A window within ``k`` edits of an item of ``n`` words keeps at least n - 1 - 2k of its word
pairs; windows with fewer are never embedded, which loses nothing.

Case and punctuation don't matter.  Items of fewer than ``LEAST_WORDS`` words allow no edit
and are looked up as they are.  Null and empty texts match nothing.  Repeated documents and
items each give rows of their own.  Extra columns are ignored, or stay where documents are filtered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conciliar.llm.hashing import Words, mix, pieces, words_of

EDITS = 0.2
LEAST_WORDS = 5
WALKS, SAMPLED, RECALL = 6, 3, 0.99
#: Share of places that agree at the largest distance allowed; decides the number of keys.
AGREEMENT = 0.4
LENGTH_STEP = 1.15
STRIDE = 3
BLOCK_BYTES = 16 << 20
_FILTER_BITS = 22

_BETWEEN = np.ones(256, bool)
_BETWEEN[48:58] = _BETWEEN[97:123] = _BETWEEN[128:] = False


def tables_needed(recall: float, agreement: float, sampled: int) -> int:
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement**sampled))


TABLES = math.ceil(tables_needed(RECALL, AGREEMENT, SAMPLED) / WALKS)
#: Sampled places of each walk's tables, as shares of the walk's length.
PLACES = np.random.default_rng(7).random((WALKS, TABLES, SAMPLED)) * 0.6


def walk_keys(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """LSH keys of the sequences words[start:start + length]: one row each, WALKS * TABLES columns.

    ``classes`` is the nominal length that fixes the sampled places; shorter
    sequences are padded.
    """
    n = len(starts)
    keys = np.zeros((n, WALKS, TABLES), np.uint64)
    keys += mix(classes.astype(np.uint64))[:, None, None]
    steps = 3 * int(classes.max())
    padded = np.append(words, np.uint64(0))
    for w in range(WALKS):
        at, copied = np.zeros(n, np.int64), np.empty((steps, n), np.uint64)
        for j in range(steps):
            word = padded[np.where(at < lengths, starts + at, len(words))]
            copied[j] = word
            at += (mix(word + np.uint64(j * 64 + w + 1)) & np.uint64(1)).astype(np.int64)
        for t in range(TABLES):
            for share in PLACES[w, t]:
                place = (share * 3 * classes).astype(np.int64)
                keys[:, w, t] = mix(keys[:, w, t] * np.uint64(3) + copied[place, np.arange(n)])
    keys += np.arange(WALKS * TABLES, dtype=np.uint64).reshape(WALKS, TABLES)
    return mix(keys).reshape(n, -1)


def best_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """(edits, end) of the part of ``text`` that is closest to ``item`` in word edits."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item):
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (text != word))
        new[0] = i + 1
        row = np.minimum.accumulate(new - place) + place
    end = int(row.argmin())
    return int(row[end]), end


@dataclass
class Items:
    """Benchmark items in word hashes, with the lookup tables that documents are searched with."""

    ids: list
    words: list[np.ndarray]
    pairs: np.ndarray             # bitmap over hashes of word pairs
    classes: list[tuple[int, int]]  # (longest item, least pairs kept) of each length class
    keys: np.ndarray
    owners: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: sorted hashes of short items, and their owners


def _pair_bits(words: np.ndarray) -> np.ndarray:
    return (mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each place on."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(3) + words[i:i + len(out)])
    return out


def index_items(ids: list, texts: list[str | None], edits: float = EDITS) -> Items:
    split = words_of([(t or "").encode() for t in texts], _BETWEEN)
    all_words = [split.hashes[a:b] for a, b in zip(split.first[:-1], split.first[1:])]
    kept = [i for i, w in enumerate(all_words) if len(w)]
    words = [all_words[i] for i in kept]
    bitmap = np.zeros(1 << _FILTER_BITS, bool)
    level = lambda n: round(math.log(n) / math.log(LENGTH_STEP))
    levels: dict[int, list[int]] = {}
    brief: dict[int, list[int]] = {}
    for i, w in enumerate(words):
        if len(w) < LEAST_WORDS:
            brief.setdefault(len(w), []).append(i)
            continue
        bitmap[_pair_bits(w)] = True
        levels.setdefault(level(len(w)), []).append(i)
    classes, keys, owners = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for members in levels.values():
        size = np.array([len(words[i]) for i in members])
        longest = int(size.max())
        classes.append((longest, int(min(n - 1 - 2 * int(edits * n) for n in size))))
        joined = np.concatenate([words[i] for i in members])
        found = walk_keys(joined, np.cumsum(size) - size, size, np.full(len(members), longest))
        keys.append(found.ravel())
        owners.append(np.repeat(members, found.shape[1]))
    every, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(every, kind="stable")
    short = {}
    for n, members in brief.items():
        value = np.concatenate([_runs(words[i], n) for i in members])
        short[n] = np.sort(value), np.array(members)[np.argsort(value, kind="stable")]
    return Items([ids[i] for i in kept], words, bitmap, classes, every[order], owner[order], short)


def _windows(words: np.ndarray, first: np.ndarray, items: Items, edits: float) -> tuple[np.ndarray, ...]:
    """(start, length, class) of item-sized windows that keep enough of the items' word pairs.

    Windows open where a run of the items' word pairs begins and every ``STRIDE`` words
    inside it, so one opens close to where a copy begins.
    """
    known = np.append(items.pairs[_pair_bits(words)], False)
    opens = known.copy()
    opens[1:] &= ~known[:-1]
    inner = first[(first > 0) & (first < len(words))]
    opens[inner] |= known[inner]
    begun = np.maximum.accumulate(np.where(opens, np.arange(len(words)), 0))
    starts = np.flatnonzero(known & ((np.arange(len(words)) - begun) % STRIDE == 0))
    hits = np.zeros(len(words) + 1, np.int32)
    np.cumsum(known, out=hits[1:])
    text_end = first[np.searchsorted(first, starts, "right")]
    found = []
    for longest, least in items.classes:
        end = np.minimum(starts + longest + int(edits * longest), text_end)
        enough = hits[end - 1] - hits[starts] >= max(1, least)
        found.append((starts[enough], np.minimum(longest, text_end[enough] - starts[enough]), np.full(int(enough.sum()), longest)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _find_short(split: Words, items: Items) -> list[tuple[int, int, int, int, int]]:
    """Like ``find_items`` for the short items, at their first place in each text."""
    out = []
    for n, (hashes, owners) in items.short.items():
        runs = _runs(split.hashes, n)
        at = np.flatnonzero(np.isin(runs, hashes))
        text = np.searchsorted(split.first, at, "right") - 1
        inside = at + n <= split.first[text + 1]
        at, text = at[inside], text[inside]
        first = np.unique(np.stack([text.astype(np.uint64), runs[at]]), axis=1, return_index=True)[1]
        for place, of in zip(at[first], text[first]):
            begin, end = split.starts[place] - split.text_starts[of], split.ends[place + n - 1] - split.text_starts[of]
            same = slice(*(np.searchsorted(hashes, runs[place], side) for side in ("left", "right")))
            out += [(int(of), int(owner), int(begin), int(end), 0) for owner in owners[same]]
    return out


def find_items(texts: list[bytes], items: Items, edits: float = EDITS) -> list[tuple[int, int, int, int, int]]:
    """(text, item, first byte, byte after, edits) of each item's best place in each text that holds it."""
    split = words_of(texts, _BETWEEN)
    words, out = split.hashes, _find_short(split, items)
    if len(words) < 2 or not items.classes:
        return out
    start, length, nominal = _windows(words, split.first, items, edits)
    if not len(start):
        return out
    keys = walk_keys(words, start, length, nominal)
    lo, hi = np.searchsorted(items.keys, keys, "left"), np.searchsorted(items.keys, keys, "right")
    text_of = np.searchsorted(split.first, start, "right") - 1
    near: dict[tuple[int, int], set[int]] = {}
    for row, column in zip(*np.nonzero(hi > lo)):
        for owner in items.owners[lo[row, column]:hi[row, column]]:
            near.setdefault((int(text_of[row]), int(owner)), set()).add(int(start[row]))
    for (text, owner), places in sorted(near.items()):
        item = items.words[owner]
        allowed, best, done = int(edits * len(item)), None, -1
        a, b = split.first[text], split.first[text + 1]
        for place in sorted(places):
            if place < done:
                continue
            lo_word, done = max(a, place - len(item)), place + len(item)
            distance, end = best_alignment(item, words[lo_word:min(b, place + 3 * len(item))])
            if distance <= allowed and (best is None or distance < best[0]):
                best = (distance, lo_word + end)
        if best:
            distance, end = best
            back, length_back = best_alignment(item[::-1], words[max(a, end - len(item) - allowed):end][::-1])
            begin = end - length_back
            offset = split.text_starts[text]
            out.append((text, owner, int(split.starts[begin] - offset), int(split.ends[end - 1] - offset), distance))
    return out


def _search(items: Items, edits: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in pieces(batch.column(1)):
                found = find_items(texts, items, edits)
                text, owner, begin, end, distance = zip(*found) if found else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.array(text, np.int64) + start)),
                     pa.array([items.ids[i] for i in owner], pa.int64()),
                     *[pa.array(x, pa.int64()) for x in (begin, end, distance)]],
                    ["doc_id", "item_id", "begin", "end", "edits"])
    return run


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list]]:
    """Items in blocks of BLOCK_BYTES at most, or of one item; any benchmark size is searched whole."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator():
        n = len(row.text or "")
        if ids and size + n > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += n
    if ids:
        yield ids, texts


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """(doc_id, item_id, begin, end, edits): each benchmark item that a document holds, at its best place.

    ``begin`` and ``end`` are UTF-8 bytes.  ``edits`` words at most, as a share of the
    item, may be inserted, left out or replaced.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, begin long, end long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, items in _blocks(benchmark):
        found = found.union(texts.mapInArrow(_search(index_items(ids, items, edits), edits), schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows with a null id stay."""
    return docs.join(find_leaks(docs, benchmark, edits).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
