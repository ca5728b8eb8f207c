"""Remove repeated lines across documents, near copies of a line included.

Each line's character shingles are hashed into a MinHash signature, bands of it
are bucket keys, and candidates are confirmed by their exact Jaccard similarity.
Distributed union-find joins similar lines into groups; of each group the first
line stays, by document id and place in the text.

Lines of white space only are never removed.  Lines shorter than a shingle are
compared whole.  A null text has no lines.  Equal lines are told by a 64-bit hash
of the line.  Documents with a null id keep their lines.  Repeated rows share their id and
places, so their lines don't repeat each other.  Extra columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conciliar.llm.hashing import mix, pieces
from conciliar.llm.linking import link_buckets
from conciliar.llm.storage import listed, passing, stored

#: Characters in a shingle: few, so that one changed character costs a short line little of its similarity.
SHINGLE = 5
#: Bits per character where shingles are packed; only those with characters from U+1000 on are hashed.
PACKED = 12
#: Lines of similarity 0.8 meet in a bucket with probability 1 - (1 - 0.8**6)**20 = 0.998 at least.  Six rows keep
#: lines apart that share only common syllables; the number of such pairs grows with the square of the corpus.
BANDS, ROWS, BINS = 20, 6, 128


def _shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A shingle for each character of the joined ``lines`` and each line's length; short lines are padded to one shingle.

    The last ``SHINGLE - 1`` of each line reach into the next one.
    """
    texts = [x.decode("utf-8", "replace").ljust(SHINGLE, "\0") for x in lines]
    code = np.frombuffer("".join([*texts, "\0" * (SHINGLE - 1)]).encode("utf-32-le"), "<u4").astype(np.uint64)
    parts = [code[i:len(code) - SHINGLE + 1 + i] for i in range(SHINGLE)]
    value = parts[0].copy()
    for i, part in enumerate(parts[1:], 1):
        value |= part << np.uint64(PACKED * i)
    if code.max() >> np.uint64(PACKED):
        wide = np.flatnonzero(np.logical_or.reduce([part >> np.uint64(PACKED) > 0 for part in parts]))
        hashed = np.zeros(len(wide), np.uint64)
        for part in parts:
            hashed = mix(hashed * np.uint64(3) + part[wide])
        value[wide] = hashed | np.uint64(1 << 63)  # packed ones have no such bit
    return value, np.array([len(x) for x in texts])


def line_keys(lines: list[bytes]) -> np.ndarray:
    """A row of bucket keys per line: one-permutation minima, empty bins filled from fixed donors."""
    shingles, size = _shingles(lines)
    value = mix(shingles)
    top = np.uint64(2**64 - 1)
    value[(np.cumsum(size)[:, None] - np.arange(1, SHINGLE)).ravel()] = top
    bins = (value >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    least = np.full(len(lines) * BINS, top, np.uint64)
    np.minimum.at(least, np.repeat(np.arange(len(lines)) * BINS, size) + bins, value)
    least = least.reshape(len(lines), BINS)
    full = least != top
    row, column = np.nonzero(~full)
    attempt = 0
    while len(row):
        attempt += 1
        donors = mix(np.arange(BINS, dtype=np.uint64) * np.uint64(0x10001) + np.uint64(attempt << 32)) % np.uint64(BINS)
        donor = donors.astype(np.int64)[column]
        done = full[row, donor]
        least[row[done], column[done]] = least[row[done], donor[done]]
        row, column = row[~done], column[~done]
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], len(lines), 0)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(7) + least[:, i * BANDS:(i + 1) * BANDS])
    return keys.view(np.int64)


def _bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, node) for each band of each line; a line that a batch repeats counts once."""
    for batch in batches:
        batch = batch.take(pa.array(np.unique(batch.column(0).to_numpy(), return_index=True)[1]))
        for start, lines in pieces(batch.column(1)):
            node = batch.column(0).slice(start, len(lines)).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(line_keys(lines).ravel()), pa.array(np.repeat(node, BANDS))], ["key", "node"])


def shared_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (key, node) rows in order of key, those whose key has several nodes; a row may repeat."""
    last, given = np.zeros((2, 0), np.int64), False  # the row before this batch, and whether it was given out
    for batch in batches:
        rows = np.concatenate([last, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]], 1)
        if not rows.shape[1]:
            continue
        rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(0)])]
        same = rows[0, 1:] == rows[0, :-1]
        shared = np.concatenate([[given], same]) | np.concatenate([same, [False]])
        new = shared.copy()
        new[0] &= not given
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows[:, new]], ["key", "node"])
        last, given = rows[:, -1:], bool(shared[-1])


def line_sets(lines: list[bytes]) -> list[np.ndarray]:
    """Each line's sorted distinct shingles."""
    shingles, size = _shingles(lines)
    out = []
    for end, n in zip(np.cumsum(size), size):
        found = np.sort(shingles[end - n:end - SHINGLE + 1])
        out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
    return out


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, line_no, group) of every line that repeats an earlier one; lines count from 0."""
    lines = (docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .where(F.col("line").rlike(r"\S")).withColumn("node", F.xxhash64("line")))

    def texts(nodes: DataFrame) -> DataFrame:
        return lines.select("node", "line").join(listed(nodes), "node", "left_semi").groupBy("node").agg(F.min("line").alias("text"))

    with passing(docs.sparkSession) as passed:
        keys = lines.select("node", "line").mapInArrow(_bucket_keys, "key long, node long")
        shared = passed(keys.repartition("key").sortWithinPartitions("key")
                        .mapInArrow(shared_buckets, "key long, node long"), "line-buckets")
        groups = link_buckets(shared, texts, line_sets, percent)
    placed = stored(lines.select("doc_id", "line_no", "node").join(groups, "node", "left")
                    .select("doc_id", "line_no", F.coalesce("component", "node").alias("group")), "line-groups")
    first = placed.groupBy("group").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
    return (placed.join(first.where("n > 1"), "group")
            .where(F.struct("doc_id", "line_no") > F.col("first")).select("doc_id", "line_no", "group"))


def line_counts(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_lines, n_removed, removed_lines) per document; removed lines by number."""
    gone = repeated_lines(docs, percent).groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("removed_lines"))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    none = F.array().cast("array<int>")
    return (docs.select("doc_id", n_lines.alias("n_lines")).join(gone, "doc_id", "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed"),
                    F.coalesce("removed_lines", none).alias("removed_lines")))


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without repeated lines.

    A document left with nothing but white space is dropped: all it said stands in
    earlier documents.  One that was empty before stays as it is.
    """
    gone = repeated_lines(docs, percent).groupBy("doc_id").agg(F.collect_set("line_no").alias("lines"))
    lines, text = F.col("gone.lines"), F.col("docs.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(lines, i)), "\n")
    columns = [F.when(lines.isNull(), text).otherwise(kept).alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns]
    return (docs.alias("docs").join(gone.alias("gone"), F.col("docs.doc_id") == F.col("gone.doc_id"), "left")
            .where(lines.isNull() | kept.rlike(r"\S")).select(*columns))
