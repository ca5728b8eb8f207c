"""Score texts for toxicity after undoing disguised spelling.

Writers hide words behind look-alike characters, spaces between letters and
repeated letters.  Each such token is a noisy copy of a word: its possible
readings form a lattice, and the best path under a character language model of
the whole corpus is the restored word (Viterbi decoding).  Letters with spaces between
may hold several words; there the best path also chooses where words end, by how common
they are.  Restored and plain words are then looked up in word weights learned from
labelled documents.

Only the text enters a score.  Null and empty texts get the share of toxic rows
among the labelled ones.  Repeated rows score equally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conciliar.llm.hashing import pieces, words_of
from conciliar.llm.storage import stored

#: Letters that each character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Costs of reading a character as another, leaving out a look-alike or another symbol, and ending a repetition.
SUBSTITUTED, DROPPED, SEPARATED, COLLAPSED = 1.5, 6.0, 0.5, 0.3

#: Letters in a word at most where spaced-out letters are parted into words.
LONGEST = 24

#: A toxic word: share of toxic documents among those that have it, and log odds against chance.
LEAST_PURITY, LEAST_TIE = 0.65, 6.0

_CODE = np.zeros(256, np.int64)             # 0: between words, 1-26: letters, 27: a letter beyond ASCII
_CODE[97:123] = np.arange(1, 27)
_CODE[128:] = 27
_BETWEEN = _CODE == 0
_LOOKALIKE = np.zeros(256, bool)
_LOOKALIKE[[ord(c) for c in LOOKALIKES]] = True
_SPACER = np.zeros(256, bool)
_SPACER[list(b" .-_*,")] = True


@dataclass
class Model:
    """``letters``: -log P(third | first two) of characters; ``words``: sorted word hashes, with ``odds`` each.

    ``known``: sorted hashes of common and toxic words, with their ``costs``, -log of their share.
    """

    letters: np.ndarray
    words: np.ndarray
    odds: np.ndarray
    base: float
    known: np.ndarray
    costs: np.ndarray


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(28**3, np.int64)
    for batch in batches:
        for _, texts in pieces(batch.column(0)):
            code = _CODE[np.frombuffer(b"  " + b"  ".join(texts).lower() + b" ", np.uint8)]
            total += np.bincount(code[:-2] * 784 + code[1:-1] * 28 + code[2:], minlength=28**3)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["letters", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Smoothed trigram costs over every text of ``docs``; the table has 28**3 entries at any corpus size."""
    counts = docs.select("text").mapInArrow(_letter_counts, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n"))
    three = np.zeros(28**3)
    for row in counts.collect():
        three[row.letters] = row.n
    three = three.reshape(28, 28, 28)
    two = three.sum(0)
    one = two.sum(0) + 1.0
    p = np.broadcast_to(one / one.sum(), (28, 28))
    p = (two + 10 * p) / (two.sum(1, keepdims=True) + 10)
    return -np.log((three + 10 * p[None]) / (three.sum(2, keepdims=True) + 10))


def _paths(token: str, letters: np.ndarray) -> Iterator[dict[tuple[int, int], tuple[float, str, float]]]:
    """Before ``token`` and after each character: the best (cost, word, cost of misreading) by last two letters."""
    paths = {(0, 0): (0.0, "", 0.0)}
    yield paths
    previous = ""
    for char in token:
        code = int(_CODE[char.encode()[0]])
        readings = [(0.0, char, code)] if code else [(SUBSTITUTED, x, ord(x) - 96) for x in LOOKALIKES.get(char, "")]
        skip = COLLAPSED if char == previous else DROPPED if char in LOOKALIKES else SEPARATED
        after: dict[tuple[int, int], tuple[float, str, float]] = {}
        for (a, b), (cost, word, misread) in paths.items():
            options = [(cost + c + letters[a, b, k], word + x, misread + c, (b, k)) for c, x, k in readings]
            if not code or char == previous:
                options.append((cost + skip, word, misread + skip, (a, b)))
            for total, text, c, state in options:
                if state not in after or total < after[state][0]:
                    after[state] = (total, text, c)
        paths, previous = after, char
        yield paths


def _best(paths: dict[tuple[int, int], tuple[float, str, float]], letters: np.ndarray) -> tuple[float, str, float]:
    return min((cost + letters[a, b, 0], word, misread) for (a, b), (cost, word, misread) in paths.items())


def restore(token: str, letters: np.ndarray) -> str:
    """The likeliest word behind ``token``, which is in lower case."""
    for paths in _paths(token, letters):
        pass
    return _best(paths, letters)[1]


def part(run: str, letters: np.ndarray, known: np.ndarray, costs: np.ndarray) -> list[str]:
    """The likeliest words behind the letters ``run``, which had spaces between all of them."""
    found = [(i, i + n, *_best(paths, letters)) for i in range(len(run))
             for n, paths in enumerate(_paths(run[i:i + LONGEST], letters)) if n]
    split = words_of([word.encode() for _, _, _, word, _ in found], _BETWEEN)
    cost = np.array([total for _, _, total, _, _ in found])
    full = np.diff(split.first) > 0
    if len(known):
        at = np.minimum(np.searchsorted(known, split.hashes), len(known) - 1)
        as_known = np.where(known[at] == split.hashes, costs[at], np.inf)
        cost[full] = np.minimum(cost[full], as_known + np.array([misread for *_, misread in found])[full])
    best = [(0.0, 0, "")] + [(math.inf, 0, "")] * len(run)
    for (start, end, _, word, _), c in zip(found, cost.tolist()):  # by start, so best[start] is final
        best[end] = min(best[end], (best[start][0] + c, start, word))
    words, end = [], len(run)
    while end:
        _, end, word = best[end]
        words.append(word)
    return words[::-1]


def disguised(data: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) in ``data`` of tokens with look-alikes or repeated letters, and of spaced-out letters."""
    code = _CODE[data]
    letter = code > 0
    beside = np.zeros(len(data), bool)
    beside[1:] = letter[:-1]
    beside[:-1] |= letter[1:]
    odd = _LOOKALIKE[data] & beside
    odd[1:] |= letter[1:] & (code[1:] < 27) & (data[1:] == data[:-1])
    solid = letter | _LOOKALIKE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[0], solid.astype(np.int8), [0]])))
    starts, ends = edge[0::2], edge[1::2]
    marked = np.unique(np.searchsorted(starts, np.flatnonzero(odd), "right") - 1)
    found = [(int(starts[i]), int(ends[i])) for i in marked if letter[starts[i]:ends[i]].any()]
    single = ends - starts == 1
    near = np.zeros(len(starts), bool)
    if len(starts) > 1:
        near[1:] = single[1:] & single[:-1] & (starts[1:] - ends[:-1] == 1) & _SPACER[data[ends[:-1]]]
    run = np.flatnonzero(np.diff(np.concatenate([[0], near.astype(np.int8), [0]])))
    found += [(int(starts[a - 1]), int(ends[b - 1])) for a, b in zip(run[0::2], run[1::2]) if b - a >= 2]
    return found


def _features(texts: list[bytes], letters: np.ndarray, read) -> tuple[np.ndarray, np.ndarray]:
    """(text, word hash) of plain and restored words."""
    plain = words_of(texts, _BETWEEN)
    of = np.repeat(np.arange(len(texts)), np.diff(plain.first))
    hidden = disguised(plain.data)
    if not hidden:
        return of, plain.hashes
    whole = plain.data.tobytes()
    words = [read(whole[a:b]) for a, b in hidden]
    restored = words_of(words, _BETWEEN)
    at = np.searchsorted(plain.text_starts, [a for a, _ in hidden], "right") - 1
    return (np.concatenate([of, np.repeat(at, np.diff(restored.first))]), np.concatenate([plain.hashes, restored.hashes]))


def _reader(letters: np.ndarray, known: np.ndarray = np.zeros(0, np.uint64), costs: np.ndarray = np.zeros(0)):
    """Gives the words behind a token or run of spaced-out letters; a run is also read as one word."""
    @lru_cache(100_000)
    def read(token: bytes) -> bytes:
        solid = bytes(c for c in token if not _SPACER[c]).decode("utf-8", "replace")
        words = [restore(solid, letters)]
        if len(known) and _SPACER[token[1]] and any(_CODE[c] for c in token):
            words += part(solid, letters, known, costs)
        return " ".join(words).encode()
    return read


def _training_words(letters: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _reader(letters)
        for batch in batches:
            for start, texts in pieces(batch.column(1)):
                of, words = _features(texts, letters, read)
                order = np.lexsort((words, of))
                of, words = of[order], words[order]
                new = np.ones(len(of), bool)
                new[1:] = (of[1:] != of[:-1]) | (words[1:] != words[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(words[new].view(np.int64)),
                                                  batch.column(0).take(pa.array(of[new] + start))], ["word", "row"])
    return run


def fit(docs: DataFrame, labelled: DataFrame, most_rows: int = 40_000, most_words: int = 50_000) -> Model:
    """Learn from ``labelled`` (doc_id, toxic) and all texts of ``docs``.

    The language model counts every text.  Word weights come from at most
    ``most_rows`` labelled documents, chosen by a hash of their id, and from the
    ``most_words`` words found in most toxic ones; as many common words are known.
    """
    letters = character_model(docs)
    chosen = (labelled.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).cache())
    n, bad = chosen.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base = (bad + 1) / (n + 2)
    used = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select(F.struct("doc_id", "toxic").alias("row"), "text")
                  .mapInArrow(_training_words(letters), "word long, row struct<doc_id:long,toxic:int>")
                  .select("word", "row.*"), "training-words")
    chosen.unpersist()
    share = (F.col("bad") + 2 * base) / (F.col("n") + 2)
    seen = used.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    likely = seen.where(share >= LEAST_PURITY).orderBy(F.desc("bad"), "word").limit(most_words)
    rows = used.where("toxic = 1").join(likely, "word").select("doc_id", "word", "bad", "n").toPandas()
    words, odds = _explaining_words(rows, base)
    order = np.argsort(words)
    odds = odds[order]
    common = seen.orderBy(F.desc("n"), "word").limit(most_words).select("word", "n").toPandas()
    known = np.concatenate([common.word.to_numpy(np.int64).view(np.uint64), words])
    times = np.concatenate([common.n.to_numpy(float), np.full(len(words), common.n.min() if len(common) else 1.0)])
    known, first = np.unique(known, return_index=True)  # a toxic word that is common keeps its own number
    return Model(letters, words[order], odds, float(base), known, -np.log(times[first] / times.sum()))


def _explaining_words(rows: pd.DataFrame, base: float) -> tuple[np.ndarray, np.ndarray]:
    """Words that explain the toxic documents, and their odds.

    ``rows`` has the candidates (doc_id, word, bad, n) of toxic documents.  The word most
    tied to documents that no earlier word explains is taken, again and again.  So
    words that merely stand beside a toxic one, as in copies of one text, are not
    held against other texts.
    """
    doc, word = (pd.factorize(rows[c])[0] for c in ("doc_id", "word"))
    each = rows.drop_duplicates("word")
    clean = (each.n - each.bad).to_numpy(float)
    open_rows, taken, odds = np.ones(len(rows), bool), [], []
    while open_rows.any():
        bad = np.bincount(word[open_rows], minlength=len(each))
        share = (bad + 2 * base) / (bad + clean + 2)
        tie = bad * np.log(share / base) + clean * np.log((1 - share) / (1 - base))
        tie[(share < LEAST_PURITY) | (tie < LEAST_TIE)] = 0
        best = int(tie.argmax())
        if tie[best] <= 0:
            break
        taken.append(best)
        odds.append(math.log(share[best] / (1 - share[best])))
        open_rows &= ~np.isin(doc, doc[word == best])
    return each.word.to_numpy(np.int64)[taken].view(np.uint64), np.array(odds)


def _scores(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _reader(model.letters, model.known, model.costs)
        for batch in batches:
            for start, texts in pieces(batch.column(1)):
                of, words = _features(texts, model.letters, read)
                clean = np.zeros(len(texts))  # log of the chance that no word is toxic
                if len(model.words):
                    at = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
                    hit = model.words[at] == words
                    pair = np.unique(np.stack([of[hit], at[hit]]), axis=1)
                    np.add.at(clean, pair[0], -np.log1p(np.exp(model.odds[pair[1]])))
                score = np.where(clean < 0, 1 - np.exp(clean), model.base * 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(score)], ["doc_id", "score"])
    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; 0 to 1, higher for likelier toxic texts."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scores(model), "doc_id long, score double")


def held_out():
    """Documents never learned from: a third, by a checksum of the id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def drop_toxic(docs: DataFrame, labels: DataFrame, reject_from: float = 0.7) -> DataFrame:
    """``docs`` without those that score ``reject_from`` or more; rows with a null id stay."""
    model = fit(docs, labels.where(~held_out()))
    toxic = score(docs, model).where(F.col("score") >= reject_from).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)
