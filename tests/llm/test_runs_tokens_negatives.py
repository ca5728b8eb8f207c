"""Periodic runs, merged tokens and hard negatives against plain versions on made-up rows."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from conciliar.llm import hard_negatives
from conciliar.llm.hard_negatives import Side, describe, intervals, mine_negatives
from conciliar.llm.merge_tokens import decode, encode, read_model
from conciliar.llm.periodic_runs import collapse_runs, find_runs


def plain_runs(words):
    """(start, length, period) of every run of three periods, found by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= 3 * period:
                found.setdefault((i, j + period - i), period)
            i = max(j, i) + 1
    return sorted((*place, period) for place, period in found.items())


def repetitive_words(rng):
    """Made-up words: random ones, and units of up to 40 words repeated up to six times."""
    words = []
    for _ in range(rng.randint(1, 5)):
        kinds = rng.choice([1, 2, 3, 50])
        unit = [rng.randrange(kinds) for _ in range(rng.randint(1, 40))]
        if rng.random() < 0.3:  # a unit that repeats inside itself but for its last word
            unit = (unit[:rng.randint(1, 4)] * 40)[:len(unit)] + [77]
        words += (unit * 6)[:rng.randint(1, 5 * len(unit))]
    return words


def test_runs_equal_those_of_all_periods():
    rng = random.Random(5)
    fibonacci, longer = [0], [0, 1]
    while len(longer) < 400:
        fibonacci, longer = longer, longer + fibonacci
    for words in [[], [1], [1] * 500, longer, *(repetitive_words(rng) for _ in range(800))]:
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_collapse_keeps_the_first_period(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t ", "one", "la " * 23, "la " * 24, "x" * 100_000, "a b c d"]
    texts += [" ".join(f"w{w}" for w in repetitive_words(rng)) for _ in range(60)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(5, texts[5], "y", 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string, collapsed int").repartition(3)
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (texts[row.doc_id] or "").encode().split()
        runs = [r for r in plain_runs(words) if r[1] >= 24]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    assert collapse_runs(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_tokens_equal_the_library(spark, model):
    rng = random.Random(7)
    letters = " ▁ab\t\nthe<0x41>éñ漢\U0001f600\x00'.,  ́ABC012"
    texts = [None, "", " ", "▁", "</s>", "ha" * 40_000, " " * 5_000, "The same words, the same words."]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(7, texts[7], 0)], "doc_id long, text string, ids int")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = decode(encode(docs.repartition(3), model), model).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert (row.ids, row.decoded, row.agrees) == (ids, library.decode(ids), True)
    assert encode(docs.limit(0), model).count() == 0


def plain_negatives(rows, chosen, positives=5, negatives=10):
    ids = np.array([r[0] for r in rows])
    label = np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    out = set()
    for a in np.flatnonzero([chosen(i) for i in ids]):
        score = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if label[i] == label[a]][:positives]:
            fits = [i for i in order if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("size,block", [(16, 100), (64, 8192), (100, 70)])
def test_hard_negatives(spark, monkeypatch, size, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((12, size)) / np.sqrt(size)
    rows = []
    for i in range(400):  # a third of the rows are equal, so ties decide
        x = centres[0] if i % 3 == 0 else centres[i % 12] + rng.standard_normal(size) * 0.3 / np.sqrt(size)
        rows.append((i, x.tolist(), int(rng.integers(4))))
    rows.append((400, centres[3].tolist(), 9))  # the only one of its label
    odd = [(500, None, 1), (510, [float("nan")] * size, 1), (520, [None] * size, 1), (530, centres[0].tolist(), None),
           (540, [], 1), (None, centres[0].tolist(), 1), rows[20], rows[33]]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, rank string")
    got = [tuple(r) for r in mine_negatives(df.repartition(5), F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, lambda i: i % 10 == 0)
    assert mine_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_intervals_hold_the_product():
    rng = np.random.default_rng(1)
    whole = np.concatenate([rng.integers(-300, 300, (50, 70)), np.zeros((1, 70), np.int64), np.full((1, 70), 5)])
    side = Side(np.arange(52), np.zeros(52), whole, *describe(whole.astype(float)))
    low, high = intervals(side, side)
    product = whole @ whole.T
    assert (low <= product).all() and (product <= high).all()
    norm = np.linalg.norm(whole, axis=1)
    assert (high - low).mean() < 0.15 * (norm[:, None] * norm).mean()
