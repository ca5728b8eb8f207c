"""Encode texts with a merge-type SentencePiece vocabulary, and decode them.

A text starts as single characters.  An agenda holds the neighbouring symbols that
form a piece together, the best score first and the leftmost among equals; the top
pair is merged and its new neighbours join the agenda, until none is left.  Pieces hold
the blank mark only at their start, so the parts of a text between blanks, and between
characters without a piece, are merged apart from each other, and a part met before is
not merged again.  New short parts are
merged side by side, each taking the top of its own agenda at every step.

Every new part is also encoded by the sentencepiece library, batch by batch, and
``agrees`` tells whether both give the same ids for all parts of a text.  A null text counts as empty.
Repeated rows each give a row; columns other than ``doc_id`` and ``text`` are left out.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from conciliar.llm.hashing import pieces

BLANK = "▁"
#: A character of private use: no piece holds it, so nothing merges with it.
APART = "\ue000"
#: Stands for the end of a text; no part is empty.
END = ""
#: Merged parts that a worker remembers before it starts anew, and the longest of them.
REMEMBERED = 500_000
SHORT = 40


class Merger(dict):
    """Ids of the parts of texts, kept once they are merged."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.library = library
        self.size = library.get_piece_size()
        ids = range(self.size)
        own = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.piece = {library.id_to_piece(i): i for i in own}
        self.cost = {library.id_to_piece(i): -library.get_score(i) for i in own}
        self.byte = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(library.is_byte, self.byte)) or any(map(library.is_unused, ids)):
            raise ValueError("the vocabulary needs a piece for every byte and no unused pieces")
        # A blank before a text, then the bytes of its first character.
        self.before = library.encode(APART)[:-len(APART.encode())] + [self.byte[b] for b in APART.encode()]
        if library.encode(APART) != self.before:
            raise ValueError(f"the vocabulary changes or holds {APART!r}")
        known = "".join(re.escape(p) for p in self.piece if len(p) == 1 and p != BLANK)
        inner_blank = any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.piece)
        self.parts = re.compile(f"[{known}{BLANK}]+|[^{known}{BLANK}]" if inner_blank else
                                f"{BLANK}*[{known}]+|{BLANK}+|[^{known}{BLANK}]").findall
        pairs = sorted((self.piece[p[:i]] * self.size + self.piece[p[i:]], self.cost[p], self.piece[p])
                       for p in self.piece for i in range(1, len(p)) if p[:i] in self.piece and p[i:] in self.piece)
        self.pairs, self.pair_cost, self.pair_piece = map(np.array, zip(*pairs))
        self.wrong: set[str] = set()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bool]]:
        """Ids of all texts, each followed by the end id; where they begin and end; and whether the library agrees."""
        if len(self) > REMEMBERED:
            self.clear()
        split = [self.parts(self.library.normalize(t)) for t in texts]
        fresh = list(set(chain.from_iterable(split)).difference(self))
        short = [p for p in fresh if len(p) <= SHORT and p[-1] in self.piece]
        self.update(zip(short, self._merge_short(short)))
        long = [p for p in fresh if p not in self]
        self.update(zip(long, map(self._merge_long, long)))
        theirs = self.library.encode([APART + p for p in fresh], num_threads=1)
        self.wrong.update(p for p, t in zip(fresh, theirs) if self.before + self[p] != t)
        agrees = [self.wrong.isdisjoint(parts) if self.wrong else True for parts in split]
        self[END] = [self.library.eos_id()]
        for parts in split:
            parts.append(END)
        ids = np.fromiter(chain.from_iterable(map(self.__getitem__, chain.from_iterable(split))), np.int32)
        for part in long:
            if len(part) > SHORT:
                del self[part]
        return ids, np.append(0, np.flatnonzero(ids == self.library.eos_id()) + 1).astype(np.int32), agrees

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost (infinite for none) and id of the piece that two neighbours form."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_cost[at], np.inf), self.pair_piece[at]

    def _merge_short(self, parts: list[str]) -> list[list[int]]:
        """Merge many parts at once; every character needs a piece of its own."""
        if not parts:
            return []
        symbol = np.fromiter(map(self.piece.__getitem__, "".join(parts)), np.int64)
        part = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        cost, piece = self._look_up(symbol, np.append(symbol[1:], 0))
        cost[np.append(part[1:] != part[:-1], True)] = np.inf
        done = []
        while len(symbol):
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            least = np.repeat(np.minimum.reduceat(cost, first), np.diff(first, append=len(part)))
            ended = least == np.inf
            top = np.flatnonzero((cost == least) & ~ended)
            top = top[np.append(True, part[top[1:]] != part[top[:-1]])[:len(top)]]  # the leftmost of each part
            done.append((part[ended], symbol[ended]))
            symbol[top] = piece[top]
            keep = ~ended
            keep[top + 1] = False
            at = (np.cumsum(keep) - 1)[top]
            symbol, part, cost, piece = symbol[keep], part[keep], cost[keep], piece[keep]
            # Pairs on both sides of a merged symbol change.
            last = np.append(part[1:] != part[:-1], True)[:len(part)]
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[~last[changed]]
            cost[last] = np.inf
            cost[changed], piece[changed] = self._look_up(symbol[changed], symbol[changed + 1])
        part, symbol = map(np.concatenate, zip(*done))
        flat = symbol[np.argsort(part, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(part, minlength=len(parts))).tolist()
        return [flat[a:b] for a, b in zip([0] + ends, ends)]

    def _merge_long(self, part: str) -> list[int]:
        """Merge one part of any length and characters, with its agenda in a heap."""
        cost, symbols = self.cost, list(part)
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(cost[a + b], i, i + 1, a + b) for i, (a, b) in enumerate(zip(part, part[1:])) if a + b in cost]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, merged = heapq.heappop(agenda)
            # A pair is out of date when either side has been merged since.
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(merged):
                continue
            symbols[left], symbols[right] = merged, ""
            following, previous = after[right], before[left]
            after[left] = following
            if following < end:
                before[following] = left
                if (pair := merged + symbols[following]) in cost:
                    heapq.heappush(agenda, (cost[pair], left, following, pair))
            if previous >= 0 and (pair := symbols[previous] + merged) in cost:
                heapq.heappush(agenda, (cost[pair], previous, left, pair))
        # Characters without a piece are spelled in bytes.
        return list(chain.from_iterable((self.piece[s],) if s in self.piece else map(self.byte.__getitem__, s.encode())
                                        for s in symbols if s))


@lru_cache(maxsize=1)
def merger_of(model: bytes) -> Merger:
    """One merger for all tasks that a worker process runs, so that later tasks find most parts merged."""
    return Merger(sentencepiece.SentencePieceProcessor(model_proto=model))


def _encode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_of(model)
        for batch in batches:
            for start, texts in pieces(batch.column(1)):
                ids, ends, agrees = merger.encode([t.decode() for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.ListArray.from_arrays(ends, ids), pa.array(agrees)],
                    ["doc_id", "ids", "agrees"])
    return run


def _decode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = merger_of(model).library
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            decoded = [library.decode(i.values.to_numpy().tolist()) if i.is_valid else "" for i in batch.column("ids")]
            yield pa.RecordBatch.from_pydict(columns | {"decoded": pa.array(decoded, pa.string())})
    return run


def read_model(path: str) -> bytes:
    """The vocabulary file, sent along with the tasks (about half a megabyte)."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, agrees) per row of ``docs`` (doc_id, text); ``ids`` ends with the end id."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_encode(model), f"doc_id {kind}, ids array<int>, agrees boolean")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the text that its ``ids`` stand for as ``decoded``; null ids give an empty text."""
    rest = encoded.drop("decoded")
    return rest.mapInArrow(_decode(model), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema) + ", decoded string")
