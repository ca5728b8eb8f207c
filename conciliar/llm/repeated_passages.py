"""Remove passages that already stand in an earlier document or earlier in the same one.

A passage is a run of at least two sentences and ``LEAST_WORDS`` words, of ``ENOUGH_SENTENCES``
sentences of any length, or one sentence of ``LONE_WORDS`` words.  A window slides over the sentences of every text and hashes the shortest
passage that starts at each sentence and the shortest that ends there.  Together they cover
every sentence of any longer passage, and none reaches beyond it.  The hashes of all documents are joined;
wherever a passage is not the first of its kind, by document id and place, its
sentences are removed.

Sentences end at ``.``, ``!`` or ``?`` before white space, or at a line's end.  Case and
spacing don't matter.  A text shorter than a run is one run by itself, so short
copies are found too.  Null texts stay null; documents with a null id stay whole.  Repeated
rows share their id and places, so they don't repeat each other.  Extra columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conciliar.llm.hashing import mix, pieces, powers, words_of
from conciliar.llm.storage import stored

LEAST_SENTENCES = 2
LEAST_WORDS = 25
#: Sentences that make a passage however short they are.
ENOUGH_SENTENCES = 3
#: Words that make a single sentence a passage.
LONE_WORDS = 50

_END = np.zeros(256, bool)
_END[list(b".!?")] = True


def sentence_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text, first byte, byte after, hash) of every run of sentences in ``texts``."""
    words = words_of(texts)
    n = len(words.hashes)
    if not n:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    feeds = np.cumsum(words.data == ord("\n"))
    breaks = _END[words.data[words.ends - 1]]
    breaks[:-1] |= feeds[words.starts[1:]] > feeds[words.ends[:-1] - 1]
    breaks[-1] = True
    last = np.flatnonzero(breaks)  # each sentence's last word
    start = np.concatenate([[0], last[:-1] + 1])
    text = np.searchsorted(words.first, start, "right") - 1
    # The text of a sentence's first word; texts without words share the next one's start.
    of_text = np.searchsorted(text, np.arange(len(texts)), "right") - 1  # each text's last sentence
    place = np.arange(len(start))
    lone = last - start + 1 >= LONE_WORDS
    until = np.maximum(place + LEAST_SENTENCES - 1, np.searchsorted(last, start + LEAST_WORDS - 1))
    until = np.where(lone, place, np.minimum(until, place + ENOUGH_SENTENCES - 1))
    since = np.minimum(place - LEAST_SENTENCES + 1, np.searchsorted(start, last - LEAST_WORDS + 1, "right") - 1)
    since = np.where(lone, place, np.maximum(since, place - ENOUGH_SENTENCES + 1))
    opens = np.concatenate([[True], text[1:] != text[:-1]])
    final = of_text[text]
    onward = (until <= final) | opens
    back = (since >= np.flatnonzero(opens)[np.cumsum(opens) - 1]) & (until[since] != place)  # others are there already
    until = np.concatenate([np.minimum(until, final)[onward], place[back]])
    start, text = np.concatenate([start[onward], start[since[back]]]), np.concatenate([text[onward], text[back]])
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers(n), out=total[1:])
    end = last[until] + 1
    # Shifted back by its place, an equal run hashes equally wherever it stands.
    value = mix((total[end] - total[start]) * powers(n, inverse=True)[start]) + (end - start).astype(np.uint64)
    offset = words.text_starts[text]
    return text, words.starts[start] - offset, words.ends[end - 1] - offset, mix(value)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in pieces(batch.column(1)):
            text, begin, end, value = sentence_runs(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text + start)), pa.array(begin), pa.array(end), pa.array(value.view(np.int64))],
                ["doc_id", "begin", "end", "run"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, begin, end) in UTF-8 bytes of every run that has an earlier equal."""
    runs = stored(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
                  .mapInArrow(_runs, "doc_id long, begin long, end long, run long"), "sentence-runs")
    place = F.struct("doc_id", "begin")
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).where("n > 1")
    again = runs.join(first, "run")
    inside = (again.where("doc_id = first_doc").groupBy("run").agg(F.min("begin").alias("first_begin")))
    return (again.join(inside, "run").where(place > F.struct("first_doc", "first_begin")).select("doc_id", "begin", "end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text, spans = text.as_py(), spans.as_py()
            n = 0
            if text is not None and spans:
                data, kept, at = text.encode(), [], 0
                for span in spans:
                    kept.append(data[at:max(at, span["begin"])])
                    n += max(0, span["end"] - max(at, span["begin"]))
                    at = max(at, span["end"])
                text = b"".join([*kept, data[at:]]).decode()
            texts.append(text)
            removed.append(n)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                                         ["doc_id", "text", "n_removed"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_removed): every document without its repeated passages, and the bytes removed."""
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"))
    return (docs.select(F.col("doc_id").cast("long"), F.col("text")).join(spans, "doc_id", "left")
            .mapInArrow(_cut, "doc_id long, text string, n_removed long"))
