"""Mine hard negatives: vectors of other labels that come close to an anchor's positives.

Vectors are turned by a random rotation and described by one-bit codes: the signs of the
turned vector, then of what half, a quarter, ... of its largest component leave.  Their sum,
each code half as heavy as the one before, is the code vector; stored with it are its
alignment with the vector and the length of the remainder, which stands at a right angle
to it.  Bit counts between two vectors' codes give the product of their code vectors; by the
inequality of Cauchy and Schwarz the remainders bound the rest, so every product lies in a
known interval.  Only pairs whose interval reaches the wanted places are scored, in whole
numbers.

Anchors meet all vectors in blocks; only the best of a block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conciliar.llm.storage import stored

CODES = 6
BLOCK = 8192
_AT_ONCE = 1 << 16  # pairs compared at once


def _rotation(size: int) -> np.ndarray:
    """Orthonormal rows that turn ``size`` components into a multiple of 64."""
    bits = -(-size // 64) * 64
    return np.linalg.qr(np.random.default_rng(size).standard_normal((bits, bits)))[0][:size]


def describe(whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes (vector, code, word of 64 bits), alignment, and lengths of the aligned code vector and the remainder."""
    turned = whole @ _rotation(whole.shape[1])
    step = np.abs(turned).max(1, keepdims=True) / 2
    rest, codes, vector = turned, [], np.zeros_like(turned)
    for i in reversed(range(CODES)):
        positive = rest > 0
        codes.append(np.packbits(positive, axis=1).view(np.uint64))
        sign = np.where(positive, 1.0, -1.0)
        vector += 2**i * sign
        rest = rest - step * sign
        step = step / 2
    along = (turned * vector).sum(1) / (vector**2).sum(1)
    vector *= along[:, None]
    return np.stack(codes, 1), along, np.linalg.norm(vector, axis=1), np.linalg.norm(turned - vector, axis=1)


def _index(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = np.floor(scale * part.column("embedding").flatten().to_numpy().astype(float)).reshape(-1, size)
                if size * np.abs(x).max() ** 2 >= 2**63:
                    raise ValueError("products of these vectors exceed 64 bits")
                codes, *lengths = describe(x)
                lists = [pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * (a.size // len(x)), a.ravel())
                         for a in (x.astype(np.int64), codes.view(np.int64))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("vec_id", "label", "size")), *lists, *map(pa.array, lengths)],
                                                 ["vec_id", "label", "size", "whole", "codes", "along", "coded", "rest"])
    return run


class Side(NamedTuple):
    """The indexed vectors of one side of a block."""

    vec_id: np.ndarray
    label: np.ndarray
    whole: np.ndarray
    codes: np.ndarray
    along: np.ndarray
    coded: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Side:
        columns = {name: table.column(name).combine_chunks() for name in cls._fields}
        for name in ("whole", "codes"):
            columns[name] = columns[name].flatten()
        side = cls(**{name: column.to_numpy() for name, column in columns.items()})
        n = table.num_rows
        return side._replace(whole=side.whole.reshape(n, -1), codes=side.codes.view(np.uint64).reshape(n, CODES, -1))

    def part(self, rows: slice) -> Side:
        return Side(*(column[rows] for column in self))


def intervals(a: Side, x: Side) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the products of all ``a`` with all ``x``."""
    words = a.codes.shape[2]
    guess = np.full((len(a.vec_id), len(x.vec_id)), 64.0 * words * (2**CODES - 1) ** 2)
    for weight in range(2 * CODES - 1):  # pairs of codes of equal weight
        apart = np.zeros(guess.shape, np.uint32)
        for i in range(max(0, weight - CODES + 1), min(weight, CODES - 1) + 1):
            for w in range(words):
                apart += np.bitwise_count(a.codes[:, i, w, None] ^ x.codes[None, :, weight - i, w])
        guess -= 2.0 ** (2 * CODES - 1 - weight) * apart
    guess *= a.along[:, None]
    guess *= x.along
    error = a.coded[:, None] * x.rest + a.rest[:, None] * (x.coded + x.rest)
    error += 1e-9 * (a.coded + a.rest)[:, None] * (x.coded + x.rest) + 1e-9  # rounding
    return guess - error, guess + error


def _candidates(k: int, low: np.ndarray, high: np.ndarray, sure: np.ndarray, possible: np.ndarray) -> np.ndarray:
    """Pairs that may be among their row's ``k`` best wanted ones.

    ``sure`` marks pairs that are wanted by their interval, ``possible`` those that may be.
    """
    if low.shape[1] <= k:
        return possible
    certain = np.where(sure, low, -np.inf)
    return possible & (high >= np.partition(certain, -k, axis=1)[:, -k, None])


def _scores(a: Side, x: Side, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of the marked pairs, each row's best first, ties by smaller id."""
    row, col = np.nonzero(pairs)
    score = np.einsum("ij,ij->i", a.whole[row], x.whole[col])
    order = np.lexsort((x.vec_id[col], -score, row))
    return row[order], col[order], score[order]


def _first(k: int, row: np.ndarray) -> np.ndarray:
    """Marks the first ``k`` places of every value of the sorted ``row``."""
    return np.arange(len(row)) - np.searchsorted(row, row) < k


def _chunks(anchors: pa.Table, vectors: pa.Table):
    """Runs of anchors with the vectors and the bounds of their products."""
    if not anchors.num_rows or not vectors.num_rows:
        return
    a, x = Side.of(anchors), Side.of(vectors)
    step = max(1, _AT_ONCE // len(x.vec_id))
    for start in range(0, len(a.vec_id), step):
        part = a.part(slice(start, start + step))
        yield start, part, x, *intervals(part, x)


def _positives(k: int):
    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        for _, a, x, low, high in _chunks(anchors, vectors):
            same = (a.label[:, None] == x.label) & (a.vec_id[:, None] != x.vec_id)
            row, col, score = _scores(a, x, _candidates(k, low, high, same, same))
            best = _first(k, row)
            out.append((a.vec_id[row[best]], x.vec_id[col[best]], score[best]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*out)))))
    return run


def _negatives(k: int, least: int, most: int):
    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 5]
        for start, a, x, low, high in _chunks(anchors, vectors):
            positives = anchors.column("positives").slice(start, len(a.vec_id)).to_pylist()
            other = a.label[:, None] != x.label
            wanted, pairs = [], np.zeros(other.shape, bool)
            for place in range(max(map(len, positives))):
                # Anchors with fewer positives get a range that holds nothing.
                ids, scores = (np.array([p[place][f] if place < len(p) else -1 for p in positives]) for f in ("positive_id", "positive_score"))
                bottom, top = least * scores, most * scores
                under, over = bottom[:, None] / 100, top[:, None] / 100
                pairs |= _candidates(k, low, high, other & (low >= under) & (high <= over),
                                     other & (high >= under) & (low <= over) & (under <= over))
                wanted.append((ids, scores, bottom, top))
            row, col, score = _scores(a, x, pairs)
            for ids, scores, bottom, top in wanted:
                fits = np.flatnonzero((bottom[row] <= 100 * score) & (100 * score <= top[row]))
                fits = fits[_first(k, row[fits])]
                r = row[fits]
                out.append((a.vec_id[r], ids[r], x.vec_id[col[fits]], scores[r], score[fits]))
        names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*out)))))
    return run


def _meet(anchors: DataFrame, vectors: DataFrame, search, schema: str) -> DataFrame:
    """Apply ``search`` to every block of anchors with every block of vectors of the same size."""
    sides = []
    parts = [max(1, -(-side.count() // BLOCK)) for side in (anchors, vectors)]
    for side, own, name, other in ((anchors, parts[0], "row", parts[1]), (vectors, parts[1], "column", parts[0])):
        across = "column" if name == "row" else "row"
        sides.append(side.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(own)))
                     .withColumn(across, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))))
                     .groupBy("size", "row", "column"))
    return sides[0].cogroup(sides[1]).applyInArrow(search, schema)


def mine_negatives(vectors: DataFrame, anchors: F.Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label; ``anchors`` says, by vec_id or
    label, which of them are anchors.  Components become ``floor(scale * x)`` and a score is the product with the
    anchor.  Each anchor's ``positives`` best others of its label are its positives; for each,
    the ``negatives`` best of other labels with ``least`` to ``most`` per cent of its score are
    returned, ties to the smaller vec_id.

    Rows without id, label or vector, or with a null or non-finite component, take no part;
    vectors of different sizes never meet.  Of rows that share a vec_id the smallest
    by label and vector counts.  Other columns are left out.
    """
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", fine)
    rows = (vectors.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("v"))
            .select("vec_id", "v.*", F.size("v.embedding").alias("size")))
    indexed = stored(rows.mapInArrow(_index(scale), "vec_id long, label long, size int, whole array<long>, codes array<long>, "
                                     "along double, coded double, rest double"), "indexed-vectors")
    chosen = indexed.where(anchors).toDF(*indexed.columns)

    def first(found: DataFrame, k: int, name: str, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = stored(first(_meet(chosen, indexed, _positives(positives), "anchor_id long, positive_id long, positive_score long"),
                        positives, "positive", "anchor_id"), "positives")
    given = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    far = _meet(chosen.join(given, "vec_id"), indexed, _negatives(negatives, least, most),
                "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first(far, negatives, "negative", "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
