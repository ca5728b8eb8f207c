"""Near-duplicate documents by one-permutation MinHash.

Equal texts are folded first.  Every distinct text hashes its word shingles
once; the hash range is cut into bins and each bin keeps its minimum.  An empty
bin borrows from a bin chosen by a fixed hash of its own number (optimal
densification), so short texts have full signatures too.  Bands of the signature
are bucket keys, buckets are compared as stars, and every link is confirmed on
the full shingle sets.

Nulls, empty texts and texts of white space have no shingles and are linked with
nothing.  Extra columns are ignored.  Repeated ids count as one document per
distinct text; documents with a null id are linked with nothing and kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conciliar.llm.hashing import mix, pieces, shingle_sets
from conciliar.llm.linking import link_buckets
from conciliar.llm.storage import listed, stored
from conciliar.session import cut_lineage

#: Texts of similarity 0.8 share a bucket with probability 1 - (1 - 0.8**6)**28 = 0.9998, of 0.5 with 0.36.
BANDS, ROWS = 28, 6


def densified_bins(shingles: np.ndarray, bins: int) -> np.ndarray:
    """One minimum per bin of the hash range; ``shingles`` is sorted, not empty, ``bins`` a power of two."""
    shift = np.uint64(64 - bins.bit_length() + 1)
    of = (shingles >> shift).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
    out = np.zeros(bins, np.uint64)
    full = np.zeros(bins, bool)
    out[of[first]] = shingles[first]
    full[of[first]] = True
    empty = np.flatnonzero(~full)
    donor, attempt = empty.copy(), 0
    while len(waiting := np.flatnonzero(~full[donor])):
        attempt += 1
        draw = mix(empty[waiting].astype(np.uint64) * np.uint64(0x10001) + np.uint64(attempt << 32))
        donor[waiting] = (draw >> shift).astype(np.int64)
    out[empty] = out[donor]
    return out


def band_keys(shingles: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One 64-bit bucket key per band; documents of similarity s share one with 1-(1-s^rows)^bands."""
    bins = 1 << (bands * rows - 1).bit_length()
    signature = densified_bins(shingles, bins)[:bands * rows].reshape(bands, rows)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature.T:
        key = mix(key * np.uint64(7) + column)
    return key.view(np.int64)


def _signatures(n: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for start, texts in pieces(batch.column(1)):
                sets = shingle_sets(texts, n)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(start, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([band_keys(s, bands, rows) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ], ["node", "n_shingles", "keys"])
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(id, n_shingles, component_id, kept): one row per document.

    Documents are linked when 100 * |common shingles| >= percent * |all shingles|.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks it.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    same = stored(texts.select("id", F.unhex(digest).alias("digest")), "text-digests")
    firsts = same.where("id is not null").groupBy("digest").agg(F.min("id").alias("node"), F.max("id").alias("last"))
    copies = firsts.where("last > node")
    later = cut_lineage(same.join(copies, "digest").where("id > node").select("id", "node"), same.count())
    distinct = texts.where("id is not null").join(listed(later.select("id")), "id", "left_anti").select("id", "text")
    signed = stored(distinct.mapInArrow(_signatures(words, bands, rows),
                                        "node long, n_shingles long, keys array<long>"), "signatures")

    def candidates(nodes: DataFrame) -> DataFrame:
        return distinct.withColumnRenamed("id", "node").join(listed(nodes), "node", "left_semi")

    groups = link_buckets(signed.select(F.explode("keys").alias("key"), "node"),
                          candidates, partial(shingle_sets, n=words), percent)
    labelled = (signed.select("node", "n_shingles").join(groups, "node", "left")
                .select("node", "n_shingles", F.coalesce("component", "node").alias("component")))
    copied = (later.join(labelled, "node")
              .select("id", "n_shingles",
                      F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component")))
    nameless = (texts.where("id is null").mapInArrow(_signatures(words, bands, rows), signed.schema)
                .select(F.col("node").alias("id"), "n_shingles", F.col("node").alias("component")))
    return (labelled.select(F.col("node").alias("id"), "n_shingles", "component").union(copied).union(nameless)
            .select(F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"),
                    F.col("id").eqNullSafe(F.col("component")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; rows with a null id stay."""
    gone = cut_lineage(near_duplicates(docs, words=words, percent=percent).where("not kept").select("doc_id"))
    return docs.join(listed(gone), "doc_id", "left_anti")
