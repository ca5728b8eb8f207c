"""Groups of similar items from candidate buckets, without pairing everything.

Items that share a bucket may be similar.  Comparing all of them with each other
grows with the square of the bucket, so each bucket is compared as a star:
every item with one centre.  Where items of one bucket then still belong to different
groups, short sketches of them are compared in blocks of bounded size.  Only pairs
that may join two groups leave a block, first the nearest ones, then what is left.
Nothing that a bucket offers is lost, and a bucket of copies costs one comparison each.

A set's sketch holds, per hash value, whether an even or odd number of shingles have
it.  Two sets differ in at least as many shingles as their sketches in bits, so sketches
rule out most dissimilar pairs for certain; only the texts of the others are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conciliar.llm.hashing import mix, pieces
from conciliar.llm.storage import passing
from conciliar.session import cut_lineage

#: Nodes, 8 bytes each, whose list may be broadcast.
BROADCAST_NODES = 500_000
SKETCH_BITS = 1024
#: Members of a bucket that one side of a comparison block holds.
CHUNK = 1000


def components(links: DataFrame, most_links: int | None = None) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Distributed union-find by alternating stars: each node's larger neighbours
    are hung on its smallest neighbour, then its smaller ones, until every node
    has either one neighbour, its root, or only larger ones.  Only minima are gathered per node, so a node
    with very many links is no single task's work.  No step adds links, so their number, at
    first ``most_links`` at most, bounds the files that each step writes.
    """
    edges = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), most_links)
    n = edges.count()
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = cut_lineage(both.groupBy("a").agg(F.min("b").alias("lo"), F.max("b").alias("hi")), 2 * n)
        nearest = ends.select("a", F.least("a", "lo").alias("m"))
        if ends.where("lo < a and lo < hi").isEmpty():
            return nearest.toDF("node", "component")
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(_parents(large), n)


def _parents(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them; a > b in every row."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.max("b").alias("hi"))
    moved = (edges.join(least.where("m < hi").select("a", "m"), "a").where("b > m")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return least.select("a", F.col("m").alias("b")).union(moved).distinct()


def link_buckets(buckets: DataFrame, texts: Callable[[DataFrame], DataFrame],
                 sets: Callable[[list[bytes]], list[np.ndarray]], percent: int) -> DataFrame:
    """(node, component) of all nodes linked to another one.

    ``buckets`` has (key, node), both long.  ``texts`` gives (node, text), once each,
    for a frame of nodes; ``sets`` gives each text's sorted distinct shingles.  Nodes are
    linked when 100 * |common| >= percent * |all| shingles.
    """
    with passing(buckets.sparkSession) as stored:
        least = buckets.groupBy("key").agg(F.min("node").alias("centre"))
        stars = stored(buckets.join(least, "key").where("node <> centre").distinct(), "stars")
        nodes = stored(stars.select("node").union(stars.select("centre")).distinct(), "compared-nodes", 2 * stars.count())
        held = stored(texts(nodes).select("node", "text").mapInArrow(
            _sketches(sets), "node long, text string, n long, sketch array<long>"), "compared-texts")
        spokes = stars.select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
        likely = _likely(spokes, held, percent, stars.count())
        groups = components(_confirmed(likely, held, sets, percent), likely.count())
        for nearest in (True, False):
            pairs = cut_lineage(_across_groups(stars.select("key", "node"), groups, held, percent, nearest))
            if pairs.isEmpty():
                break
            known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = components(_confirmed(pairs, held, sets, percent).union(known), pairs.count() + known.count())
        return groups


def _likely(pairs: DataFrame, held: DataFrame, percent: int, most_pairs: int) -> DataFrame:
    """The ``pairs`` (a, b), ``most_pairs`` at most, that their sketches don't rule out."""
    left = held.select(F.col("node").alias("a"), F.col("n").alias("m"), F.col("sketch").alias("x"))
    right = held.select(F.col("node").alias("b"), "n", F.col("sketch").alias("y"))
    bits = sum((F.bit_count(F.col("x")[i].bitwiseXOR(F.col("y")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    differing = F.greatest(bits, F.abs(F.col("m") - F.col("n")))
    return cut_lineage(pairs.join(right, "b").join(left, "a")
                       .where(differing * (100 + percent) <= (F.col("m") + F.col("n")) * (100 - percent)).select("a", "b"), most_pairs)


def _confirmed(likely: DataFrame, held: DataFrame, sets: Callable[[list[bytes]], list[np.ndarray]],
               percent: int) -> DataFrame:
    """The materialised pairs ``likely`` whose full shingle sets are similar."""
    needed = held.select("node", "text")
    if likely.count() * 2 <= BROADCAST_NODES:
        wanted = likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct()
        needed = needed.join(F.broadcast(wanted), "node", "left_semi")
    return (likely.join(needed.select(F.col("node").alias("b"), F.col("text").alias("y")), "b")
            .join(needed.select(F.col("node").alias("a"), F.col("text").alias("x")), "a")
            .select("a", "b", "x", "y").mapInArrow(_similar(sets, percent), "a long, b long"))


def _across_groups(members: DataFrame, groups: DataFrame, held: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs (a, b) of one bucket and different groups that sketches don't rule out.

    Buckets are cut into chunks of about ``CHUNK`` members and compared chunk by chunk.
    The members of a large bucket's largest group have chunks of their own, which need
    no comparison with each other.  With ``nearest``, each member brings only its most
    similar partner per block.
    """
    labelled = members.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    buckets = (labelled.groupBy("key", "component").agg(F.count("*").alias("size"))
               .groupBy("key").agg(F.sum("size").alias("size"), F.max(F.struct("size", "component")).alias("main"))
               .where("main.size < size")
               .select("key", F.when(F.col("size") > CHUNK, F.col("main.component")).alias("main"),
                       F.when(F.col("size") > CHUNK, F.ceil((F.col("size") - F.col("main.size")) / CHUNK)).otherwise(1).alias("others"),
                       F.when(F.col("size") > CHUNK, F.ceil(F.col("main.size") / CHUNK)).otherwise(0).alias("mains")))
    spread = F.xxhash64("node")
    in_main = F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    chunk = F.when(in_main, F.col("others") + F.pmod(spread, F.greatest("mains", F.lit(1)))).otherwise(F.pmod(spread, "others"))
    last = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    low, high = F.least("chunk", "other"), F.greatest("chunk", "other")
    blocks = (labelled.join(buckets, "key").withColumn("chunk", chunk)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
              .select(F.xxhash64("key", low, high).alias("block"), "node", "component",
                      (F.col("chunk") == low).alias("left"), (F.col("chunk") == high).alias("right")))
    return (blocks.join(held.select("node", "n", "sketch"), "node").repartition("block").sortWithinPartitions("block")
            .select("block", "node", "component", "left", "right", "n", "sketch")
            .mapInArrow(_compared_blocks(percent, nearest), "a long, b long").distinct())


def _compared_blocks(percent: int, nearest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:  # sorted by block; the last block may go on in the next batch
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            block = rows.column("block").to_numpy()
            bounds = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1])
            yield _block_pairs(rows, bounds, percent, nearest)
            rest = rows.slice(bounds[-1])
        if rest is not None:
            yield _block_pairs(rest, np.array([0, len(rest)]), percent, nearest)
    return run


def _block_pairs(rows: pa.RecordBatch, bounds: np.ndarray, percent: int, nearest: bool) -> pa.RecordBatch:
    """The likely pairs inside each block of ``rows``; blocks lie between neighbouring ``bounds``."""
    node, component, n = (rows.column(c).to_numpy() for c in ("node", "component", "n"))
    sides = [rows.column(c).to_numpy(zero_copy_only=False) for c in ("left", "right")]
    sketch = rows.column("sketch").flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_BITS // 64)
    found = [np.zeros((2, 0), np.int64)]
    for start, end in zip(bounds[:-1], bounds[1:]):
        a, b = (start + np.flatnonzero(side[start:end]) for side in sides)
        if not len(a) or not len(b):
            continue
        bits = np.concatenate([np.bitwise_count(sketch[a[i:i + 64], None] ^ sketch[b]).sum(2, dtype=np.int64)
                               for i in range(0, len(a), 64)])
        differing, total = np.maximum(bits, np.abs(n[a][:, None] - n[b])), n[a][:, None] + n[b]
        likely = (differing * (100 + percent) <= total * (100 - percent)) & (component[a][:, None] != component[b])
        x, y = np.nonzero(likely)
        if nearest and len(x):
            share = np.where(likely, differing / total, np.inf)
            rows_with, columns_with = np.unique(x), np.unique(y)
            x, y = (np.concatenate([rows_with, share[:, columns_with].argmin(0)]),
                    np.concatenate([share[rows_with].argmin(1), columns_with]))
        found.append(np.stack([node[a[x]], node[b[y]]]))
    pairs = np.concatenate(found, 1)
    return pa.RecordBatch.from_arrays([pa.array(pairs.min(0)), pa.array(pairs.max(0))], ["a", "b"])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """SKETCH_BITS bits, each the parity of the number of distinct ``shingles`` hashed to it."""
    count = np.bincount((mix(shingles) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((count & 1).astype(bool)).view(np.int64)


def _sketches(sets: Callable[[list[bytes]], list[np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in pieces(batch.column(1)):
                found, rows = sets(texts), batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array([len(s) for s in found], pa.int64()),
                     pa.array([parity_sketch(s) for s in found], pa.list_(pa.int64()))], ["node", "text", "n", "sketch"])
    return run


def _similar(sets: Callable[[list[bytes]], list[np.ndarray]], percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, left in pieces(batch.column(2)):
                rows = batch.slice(start, len(left))
                right = [text for _, run in pieces(rows.column(3)) for text in run]
                linked = []
                for x, y in zip(sets(left), sets(right)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(common > 0 and common * 100 >= (len(x) + len(y) - common) * percent)
                yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run
