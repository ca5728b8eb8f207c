"""Remove every byte covered by a long string that also starts in an earlier document.

Texts are UTF-8 bytes.  Each string of ``length`` bytes is represented by its anchor,
the smallest hash among its inner pieces: equal strings have equal anchors, and
neighbouring strings mostly share one.  Such a run of strings is one row.  Runs are
brought together by anchor once; a run that an earlier document has too is covered
whole.  Runs that differ from others of their anchor, as at the ends of a repeated
passage, are compared again by anchors from longer pieces, because a common phrase often
stands in texts that share nothing more.  Only what then still differs is taken apart into
single strings.  Whole copies are found by their digest before.

A null text is empty.  Documents share a result when they share id and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conciliar.llm.hashing import mix, pieces, powers
from conciliar.llm.storage import listed, stored
from conciliar.session import cut_lineage

PIECE = 20
RUN = "node long, start int, strings int, anchor long, run long"


def string_hashes(texts: list[bytes], length: int, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, offset, anchor, hash) of every string of ``length`` bytes inside ``texts``."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * powers(n), out=total[1:])
    back = powers(n, inverse=True)
    anchor = mix((total[piece:] - total[:-piece]) * back[:n - piece + 1])
    window, span = length - piece + 1, 1
    while span * 2 <= window:
        anchor = np.minimum(anchor[:-span], anchor[span:])
        span *= 2
    if window > span:
        anchor = np.minimum(anchor[:span - window], anchor[window - span:])
    whole = mix((total[length:] - total[:-length]) * back[:n - length + 1])
    size = np.array([len(t) for t in texts])
    strings = np.maximum(0, size - length + 1)
    text = np.repeat(np.arange(len(texts)), strings)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings)
    at = (np.cumsum(size) - size)[text] + offset
    return text, offset, anchor[at], whole[at]


def _inside(runs: pa.ListArray, text: np.ndarray) -> np.ndarray:
    """Which strings lie in ``runs``, each text's list of (start, strings); ``text`` has every string's text."""
    bounds = np.searchsorted(text, np.arange(len(runs) + 1))
    of = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
    start, strings = (x.to_numpy() for x in runs.flatten().flatten())
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, np.minimum(bounds[of] + start, bounds[of + 1]), 1)
    np.add.at(change, np.minimum(bounds[of] + start + strings, bounds[of + 1]), -1)
    return np.cumsum(change[:-1]) > 0


def _runs(length: int, piece: int):
    """Runs of strings with one anchor; of texts that come with runs, only of the strings inside those."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in pieces(batch.column(1)):
                text, offset, anchor, whole = string_hashes(texts, length, piece)
                if batch.num_columns > 2:
                    inside = _inside(batch.column(2).slice(start, len(texts)), text)
                    text, offset, anchor, whole = (x[inside] for x in (text, offset, anchor, whole))
                if not len(text):
                    continue
                new = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1]) | (offset[1:] != offset[:-1] + 1)
                at = np.flatnonzero(np.concatenate([[True], new]))
                # Runs with equal sums hold the same strings.
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[at] + start)), pa.array(offset[at].astype(np.int32)),
                     pa.array(np.diff(at, append=len(text)).astype(np.int32)), pa.array(anchor[at].view(np.int64)),
                     pa.array(mix(np.add.reduceat(whole, at)).view(np.int64))], ["node", "start", "strings", "anchor", "run"])
    return run


def _strings(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in pieces(batch.column(1)):
                text, offset, _, whole = string_hashes(texts, length)
                keep = _inside(batch.column(2).slice(start, len(texts)), text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[keep] + start)), pa.array(offset[keep].astype(np.int32)),
                     pa.array(whole[keep].view(np.int64))], ["node", "start", "string"])
    return run


def _repeated(runs: DataFrame) -> DataFrame:
    """The ``runs`` that an earlier document has too (``again``), and those that differ from others of their anchor."""
    alike, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "run")
    again = F.col("node") > F.col("first")
    return (runs.withColumn("first", F.min("node").over(equal))
            .withColumn("varied", F.min("run").over(alike) < F.max("run").over(alike))
            .where(again | F.col("varied")).select("node", "start", "strings", again.alias("again")))


def _undecided(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """(doc_id, text, runs) of texts with runs that only differ from others of their anchor."""
    runs = (repeated.where("not again").groupBy(F.col("node").alias("doc_id"))
            .agg(F.collect_list(F.struct("start", "strings")).alias("runs")))
    return texts.join(runs, "doc_id").select("doc_id", "text", "runs")


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs, copy in zip(*(batch.column(c) for c in ("text", "runs", "copy"))):
                data = (text.as_py() or "").encode()
                covered = np.zeros(len(data) + 1, np.int32)
                if copy.as_py() and len(data) >= length:
                    covered[0] = 1
                elif runs.is_valid:
                    at, strings = (x.to_numpy() for x in runs.values.flatten())
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + strings - 1 + length, -1)
                gone = np.cumsum(covered[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            n_bytes, n_removed, n_spans, digest, kept = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)],
                 pa.array(digest, pa.string()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return run


def drop_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) per row of ``docs`` (doc_id, text).

    ``kept`` holds the remaining bytes, which may cut a character in two.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    same = stored(texts.where("doc_id is not null").select("doc_id", digest.alias("digest")), "byte-digests")
    firsts = same.groupBy("digest").agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last")).where("last > node")
    copies = cut_lineage(same.join(firsts, "digest").where("doc_id > node").select("doc_id").distinct())
    distinct = texts.where("doc_id is not null").join(listed(copies), "doc_id", "left_anti")
    coarse = stored(_repeated(distinct.mapInArrow(_runs(length, PIECE), RUN)), "repeated-runs")
    fine = stored(_repeated(_undecided(distinct, coarse).mapInArrow(_runs(length, (PIECE + length) // 2), RUN)), "finer-runs")
    strings = stored(_undecided(distinct, fine).mapInArrow(_strings(length), "node long, start int, string long"), "strings")
    first = strings.groupBy("string").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    single = strings.join(first, "string").where("node > first").select("node", "start", F.lit(1).alias("strings"))
    covered = (coarse.union(fine).where("again").select("node", "start", "strings").union(single)
               .groupBy(F.col("node").alias("doc_id")).agg(F.collect_list(F.struct("start", "strings")).alias("runs")))
    marked = (texts.join(covered, "doc_id", "left").join(copies.withColumn("copy", F.lit(True)), "doc_id", "left")
              .select("doc_id", "text", "runs", F.coalesce("copy", F.lit(False)).alias("copy")))
    return marked.mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
