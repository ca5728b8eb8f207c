"""Duplicate operators against brute force on small rows with nulls, copies and ties."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from conciliar.llm import linking, near_duplicates as near, repeated_bytes, storage
from conciliar.llm.line_duplicates import drop_repeated_lines, line_counts, line_keys, shared_buckets
from conciliar.llm.linking import components, parity_sketch
from conciliar.llm.near_duplicates import drop_near_duplicates, near_duplicates
from conciliar.llm.repeated_bytes import drop_repeated_bytes
from conciliar.llm.repeated_passages import drop_repeated_passages
from conciliar.llm.vector_duplicates import near_vectors
from conciliar.session import checkpoint_dir


class Groups:
    def __init__(self, items):
        self.up = {i: i for i in items}

    def root(self, i):
        while self.up[i] != i:
            i = self.up[i]
        return i

    def join(self, a, b):
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)


def similar(x, y):
    return bool(x) and bool(y) and 100 * len(x & y) >= 80 * len(x | y)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: originals, exact and edited copies, shared passages and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    sentence = lambda: " ".join(word() for _ in range(rng.randint(4, 14))) + "."
    out = [None, "", " \n ", "One", "one", "Two words", "x" * 30_000]
    for _ in range(25):
        lines = ["\n".join(" ".join(sentence() for _ in range(3)) for _ in range(4))]
        out.append(lines[0])
        for _ in range(rng.randint(0, 3)):
            words = re.split(r"(\s+)", lines[0])
            for _ in range(rng.randint(0, 6)):
                words[2 * rng.randrange(len(words) // 2)] = word()
            out.append("".join(words))
    shared = " ".join(sentence() for _ in range(6))
    out += [f"{sentence()} {shared} {sentence()}" for _ in range(4)]
    rng.shuffle(out)
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "n") for i, t in texts.items()], "doc_id long, text string, node string").repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_near_duplicates(docs, texts, nothing):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    groups = Groups(sets)
    for a in sets:
        for b in sets:
            if a < b and similar(sets[a], sets[b]):
                groups.join(a, b)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=2).collect()}
    assert got == {i: (len(s), groups.root(i), groups.root(i) == i) for i, s in sets.items()}
    assert near_duplicates(nothing).count() == 0


def test_texts_are_not_shuffled_for_short_lists_of_ids(spark, docs, monkeypatch):
    plans, write = {}, near.stored

    def planned(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(near, "stored", planned)
    # As if tables were too large to be sent to executors by themselves.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        short = sorted(map(tuple, near_duplicates(docs, words=2).collect()))
        assert "hashpartitioning" not in plans["signatures"]
        monkeypatch.setattr(storage, "LISTED", 0)
        assert sorted(map(tuple, near_duplicates(docs, words=2).collect())) == short
        assert "hashpartitioning" in plans["signatures"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_tables_for_comparing_texts_are_removed(spark, docs):
    scratch = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(scratch))
    drop_near_duplicates(drop_repeated_lines(docs)).collect()
    left = {name.rpartition("-")[0] for name in set(os.listdir(scratch)) - before}
    assert "line-groups" in left and not left & {"stars", "compared-nodes", "compared-texts", "line-signatures"}


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    """Made-up near copies that share buckets but are not all similar to each other."""
    monkeypatch.setattr(linking, "CHUNK", 4)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(90):
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(60)] = f"x{rng.randrange(10_000)}"
        texts[i] = " ".join(words)
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in texts.items()}
    groups = Groups(sets)
    for a in sets:
        for b in range(a):
            if similar(sets[a], sets[b]):
                groups.join(a, b)
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: groups.root(i) for i in sets}
    assert len(set(groups.root(i) for i in sets)) > 1


def test_line_duplicates(docs, texts, nothing):
    lines = [(i, n, line) for i, t in sorted(texts.items()) for n, line in enumerate((t or "").split("\n")) if line.strip()]
    sets = {}
    for _, _, line in lines:
        data = line.ljust(5, "\0")
        sets[line] = {data[k:k + 5] for k in range(len(data) - 4)}
    groups = Groups(sets)
    for a in sets:
        for b in sets:
            if a < b and similar(sets[a], sets[b]):
                groups.join(a, b)
    seen, removed = set(), {i: [] for i in texts}
    for i, n, line in lines:
        if groups.root(line) in seen:
            removed[i].append(n)
        seen.add(groups.root(line))
    assert {r.doc_id: r.removed_lines for r in line_counts(docs).collect()} == removed
    kept = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    for i, t in texts.items():
        rest = None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in removed[i])
        if removed[i] and not rest.strip():
            assert i not in kept
        else:
            assert kept[i] == rest
    assert drop_repeated_lines(nothing).count() == 0


def test_short_lines_with_one_typo_are_linked(spark):
    # Made-up lines of 56 different characters, one changed in the middle.
    for first in (0x41, 0x410, 0x4E00):
        line = "".join(chr(first + i) for i in range(56))
        rows = [(1, line), (2, line[:28] + "?" + line[29:]), (3, line[::-1])]
        got = line_counts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.doc_id: r.n_removed for r in got} == {1: 0, 2: 1, 3: 0}


def test_lines_that_share_only_syllables_seldom_meet():
    # Made-up lines of common syllables; their similarity is about 0.1.
    rng = random.Random(7)
    syllables = ["".join(rng.choice("abcdefghij") for _ in range(3)) for _ in range(25)]
    lines = ["".join(rng.choice(syllables) for _ in range(150)).encode() for _ in range(1000)]
    pairs = sum(n * (n - 1) // 2 for n in np.unique(line_keys(lines), return_counts=True)[1])
    assert pairs < 1000 * 999 / 2 / 2000


def test_buckets_of_one_line_are_left_out_wherever_batches_end():
    rows = [(1, 5), (2, 3), (2, 3), (3, 1), (3, 2), (3, 2), (3, 4), (4, 1), (5, 8), (5, 7), (5, 8), (6, 6), (6, 6)]
    for size in range(1, len(rows) + 1):
        batches = [pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows[i:i + size])], ["key", "node"])
                   for i in range(0, len(rows), size)]
        got = [tuple(r.values()) for b in shared_buckets(iter([batches[0][:0], *batches])) for r in b.to_pylist()]
        assert sorted(got) == [(3, 1), (3, 2), (3, 4), (5, 7), (5, 8), (5, 8)]


def test_repeated_bytes(docs, texts, nothing):
    seen, want = {}, {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if seen.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        want[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in drop_repeated_bytes(docs).collect()}
    assert got == want
    assert drop_repeated_bytes(nothing).count() == 0


def test_common_phrases_are_not_taken_apart_into_strings(spark, monkeypatch):
    # Made-up texts that share a phrase of 25 bytes and nothing more.
    rng = random.Random(4)
    noise = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(200))
    docs = spark.createDataFrame([(i, f"{noise()} as everybody knows today {noise()}") for i in range(60)], "doc_id long, text string")
    rows, write = {}, repeated_bytes.stored

    def counted(df, name):
        out = write(df, name)
        rows[name] = out.count()
        return out

    monkeypatch.setattr(repeated_bytes, "stored", counted)
    assert all(r.n_removed == 0 for r in drop_repeated_bytes(docs).collect())
    assert rows["repeated-runs"] > 0 and rows["strings"] == 0


def test_repeated_passages(spark, nothing):
    # Invented sentences; the passage stands in three documents and twice in the last.
    passage = "The old mill by the river has stood empty since spring. Nobody in the village knows who will buy it, or when, or for what."
    rows = [(1, f"First words here. {passage} And more."), (2, f"Other start!\n{passage}"), (3, passage.upper() + " Then. " + passage),
            (4, None), (5, ""), (6, "Nothing shared in this one at all, not a single sentence.")]
    got = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "Other start!\n", 3: "  Then. ".replace("  ", " "), 4: None, 5: "", 6: rows[5][1]}
    assert drop_repeated_passages(nothing).count() == 0


def test_repeated_passages_go_whole(spark):
    # Invented sentences; each passage ends in short ones or is a single long one.
    rng = random.Random(6)
    sentence = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)) + "."
    for sizes in ([30, 12, 3, 1], [1, 2, 40, 2], [9, 9, 9, 2, 2], [60], [3, 55, 1], [24, 1]):
        passage = " ".join(map(sentence, sizes))
        around = [sentence(6) for _ in range(4)]
        rows = [(1, passage), (2, passage), (3, f"{around[0]} {passage} {around[1]}"), (4, f"{around[2]} {passage} {around[3]}")]
        got = {r.doc_id: r.text.split() for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got == {1: passage.split(), 2: [], 3: " ".join(around[:2]).split(), 4: " ".join(around[2:]).split()}, sizes


def test_short_sentences_in_longer_texts_are_a_passage(spark):
    # Invented sentences; 16 words are shared.
    shared = "He came home late. Nobody was there. The lamp was still on. He sat down again."
    rows = [(1, f"Something of its own. {shared} And one ending."), (2, f"Quite another start! {shared} Yet another end."), (2, None),
            (3, "He came home late. Nobody was there. But this goes on in a new way.")]
    got = sorted((r.doc_id, (r.text or "").split()) for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, rows[0][1].split()), (2, []), (2, "Quite another start! Yet another end.".split()), (3, rows[3][1].split())]


def test_near_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    rows = []
    for i in range(1500):
        of = 0 if i % 3 == 0 else int(rng.integers(40))
        rows.append((i, (centres[of] + rng.standard_normal(16) * 0.12 * (i % 2)).tolist(), int(of % 3)))
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] * 16, 1), (2004, centres[0].tolist(), None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    x, label = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    link = (x @ x.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(link, False)
    got = {r.vec_id: r for r in near_vectors(df).collect()}
    assert len(got) == 1505
    found = np.array([got[i].n_links for i in range(1500)])
    assert (found <= link.sum(1)).all() and found.sum() >= 0.999 * link.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(2000, 2005))
    assert got[3].component_id == 0


def test_repeated_vectors_count_once_each(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, [0.0, 1.0], 1), (3, [1.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, row string")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in near_vectors(df).collect())
    assert got == [(0, 0, None), (1, 3, 1), (1, 3, 1), (2, 3, 1), (3, 0, 1), (3, 3, 1)]
    assert near_vectors(df.limit(0)).count() == 0


def test_documents_without_id_stay_apart(spark):
    rows = [(None, "one two three"), (None, "one two three"), (1, "one two three"), (2, "One two three"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=2).collect()]
    assert sorted(got, key=str) == sorted([(None, 2, None, True)] * 2 + [(None, 0, None, True), (1, 2, 1, True), (2, 2, 1, False)], key=str)
    assert drop_near_duplicates(docs).count() == 4


def test_lines_of_documents_with_odd_columns(spark):
    rows = [(1, "same line here\nown", "a"), (2, "other\nsame line here", "b"), (2, "other\nsame line here", "b"), (None, "same line here", "c")]
    for name in ("_gone", "lines", "gone", "a.b"):
        docs = spark.createDataFrame(rows, f"doc_id long, text string, `{name}` string")
        got = drop_repeated_lines(docs)
        assert got.columns == docs.columns
        assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[0], (2, "other", "b"), (2, "other", "b"), rows[3]], key=str)


def test_components_of_random_and_long_graphs(spark):
    chance = random.Random(5)
    for links in ([(chance.randrange(200), chance.randrange(200)) for _ in range(150)], [(i, i + 1) for i in range(40)]):
        root = list(range(201))
        for _ in root:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        expected = {n: root[n] for a, b in links if a != b for n in (a, b)}
        found = components(spark.createDataFrame(links, "a long, b long")).collect()
        assert sorted(map(tuple, found)) == sorted(expected.items())


def test_steps_over_few_links_write_one_file_each(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    folder = checkpoint_dir(spark).removeprefix("file:")
    tables = lambda: {d: sum(f.startswith("part-") for f in files) for d, _, files in os.walk(folder) if "rdd-" in d}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before, merged = tables(), spark.conf.get(setting)
    spark.conf.set(setting, "false")  # else Spark merges partitions this small by itself
    try:
        components(links)
    finally:
        spark.conf.set(setting, merged)
    files = sorted(n for d, n in tables().items() if d not in before)
    assert len(files) > 3 and set(files[:-1]) == {1}  # the number of links is known once the first table is written


def test_sketches_never_differ_in_more_bits_than_sets():
    chance = np.random.default_rng(5)
    for size in (1, 50, 3000):
        x, y = (np.unique(chance.integers(0, 2 * size, size, dtype=np.uint64)) for _ in range(2))
        bits = int(np.unpackbits((parity_sketch(x) ^ parity_sketch(y)).view(np.uint8)).sum())
        assert bits <= len(np.setxor1d(x, y))
