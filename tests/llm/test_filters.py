"""Filters, surrogates and mixing on small made-up rows, odd ones included."""

import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from conciliar.llm.decontamination import best_alignment, drop_leaks, find_leaks
from conciliar.llm.mixing import mix_sources
from conciliar.llm.surrogates import assign_surrogates, replace_personal_data
from conciliar.llm.toxicity import character_model, drop_toxic, fit, held_out, restore, score
from conciliar.llm.url_templates import judge_urls

RULES = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("com", "/bad/", "block"), ("com", "/good/", "allow")]


def test_alignment_counts_word_edits():
    item, text = np.array([1, 2, 3, 4]), np.array([9, 1, 3, 4, 9, 9])
    assert best_alignment(item, text) == (1, 4)


def test_leaks_survive_edits(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(300)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    items = [prose(rng.randint(15, 60)) for _ in range(30)]
    rows, want = [], {}
    for i in range(90):
        copy = list(items[i % 30])
        for _ in range(i // 30 * len(copy) // 12):  # none, then up to a sixth of the words
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((i, " ".join(prose(40) + copy + prose(40)).capitalize()))
        want[i] = i % 30
    rows += [(100, " ".join(prose(400))), (101, None), (102, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(77, None), (78, "too short")],
                                      "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == set(want.items())
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {100, 101, 102}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_they_are(spark):
    rows = [(1, "It says: blue Whale, twice: blue whale."), (2, "a blue old whale"), (3, "x " * 50_000 + "one two three four"), (3, "four"),
            (4, "the whale"), (4, "blue"), (None, "blue whale")]
    docs = spark.createDataFrame([(*r, "n") for r in rows], "doc_id long, text string, item_id string")
    items = [(7, "Blue whale!"), (8, "two three four"), (9, "one two three four"), (9, "blue whale"), (10, "..."), (11, " ".join("abcdefgh"))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id or 0, r.item_id, r.begin, r.end, r.edits) for r in find_leaks(docs, benchmark).collect())
    assert got == [(0, 7, 0, 10, 0), (0, 9, 0, 10, 0), (1, 7, 9, 19, 0), (1, 9, 9, 19, 0), (3, 8, 100_004, 100_018, 0), (3, 9, 100_000, 100_018, 0)]
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 4, 4]


def test_mixture_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(1, 90)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    rows += [(600, None, "a"), (601, "", "empty"), (602, "one", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixture = mix_sources(docs, [3, 1, 2])
    got = {r.doc_id: r for r in mixture.documents.collect()}
    assert len(got) == 603
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for i, text, source in rows:
        assert got[i].size == len((text or "").split()) and got[i].taken <= 2 * got[i].size
        size[source] += got[i].size
        taken[source] += got[i].taken
        target[source] = got[i].target
    order = ["a", "b", "c", "empty", "tiny", None]
    weight = dict(zip(order, [3, 1, 2, 3, 1, 2]))
    level, left = {}, dict(weight)  # share again until no source is above its cap
    while True:
        rest = 1.5 * sum(size.values()) - sum(level.values())
        full = {s for s in left if rest * left[s] / sum(left.values()) > 2 * size[s]}
        if not full:
            break
        for s in full:
            level[s] = 2 * size[s]
            left.pop(s)
    level |= {s: rest * w / sum(left.values()) for s, w in left.items()}
    for s in order:
        assert abs(target[s] - level[s]) < 1e-6 * max(1, level[s]) and abs(taken[s] - target[s]) <= 1
    words = mixture.schedule.groupBy("source").sum("words").collect()
    assert {r[0]: r[1] for r in words} == {s: n for s, n in taken.items() if n}
    assert mix_sources(docs.limit(0), [3, 1, 2]).documents.count() == 0


def test_mixture_gives_texts_in_training_order(spark):
    rng = random.Random(3)
    gap = lambda: rng.choice([" ", "\n", " \t "])
    rows = [(i, gap().join(f"w{i}é{k}" for k in range(rng.randint(1, 40))) + rng.choice(["", gap()]), rng.choice("ab"), "x") for i in range(80)]
    rows += [(80, gap() + " ".join(f"long{k}" for k in range(5000)), "a", "x"), (None, "no id", None, "x"), (81, None, "b", "x"), (82, " ", "b", "x")]
    rows += [rows[3]] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string").repartition(4)
    mixture = mix_sources(docs, [1, 1], share=1.0, most_repeats=1.0, block_words=64)  # every word once
    got = mixture.texts(docs).collect()
    order = [(r.slot, r.part) for r in got]
    assert order == sorted(set(order)) and all(r.words == len(r.text.split()) for r in got)
    words = defaultdict(int)
    for r in got:
        words[r.slot] += r.words
    assert words == {r.slot: r.words for r in mixture.schedule.collect()}
    # Slots follow the schedule, so a document's parts are told by their first words.
    long = sorted((r.text for r in got if r.doc_id == 80), key=lambda t: int(t.split()[0][4:]))
    assert "".join(long) == rows[80][1]
    assert sorted(w for r in got for w in r.text.split()) == sorted(w for r in rows for w in (r[1] or "").split())
    assert {r.text for r in got if r.doc_id == 0 and r.words == len(rows[0][1].split())} <= {rows[0][1]}
    assert mix_sources(docs.limit(0), [1]).texts(docs).count() == 0


def test_url_rules_and_templates(spark):
    urls = ["http://A.org/x/1", "https://b.a.org/x/2?q", "http://z.org/", "http://z.org", None, "no scheme", "http://s.com/bad/1#t"]
    rows = list(enumerate(urls))
    rows += [(100 + i, f"http://shop.com/bad/{i}") for i in range(40)] + [(200 + i, f"http://shop.com/good/{i}") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert len(got) == len(rows)
    assert got[0] == ("a.org", "/x/1", "a.org/x/", "block") and got[1] == ("b.a.org", "/x/2", "a.org/x/", "block")
    assert got[2] == ("z.org", "/", "org/", "allow") and got[3][:3] == ("z.org", "", None)
    assert got[4][:3] == got[5][:3] == ("", "", None) and got[6] == ("s.com", "/bad/1", "com/bad/", "block")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_surrogates_are_consistent_and_distinct(spark):
    # Invented people, addresses and numbers.
    rows = [(1, "Mrs Anna Smith (anna@mail.test) met Mr John Smith."), (2, "Call Mrs Anna Smith on +1 (974) 555-3436 or +1 974 555 3436."),
            (3, None), (4, ""), (5, "Card 4111 1111 1111 1111 from 97.51.17.173")]
    rows += [(10 + i, f"user{i}@mail.test") for i in range(200)]
    got = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert got[3].text is None and got[4].text == ""
    name = " ".join(got[1].text.split()[:3])
    assert name.startswith("Mrs ") and name != "Mrs Anna Smith" and got[2].text.startswith(f"Call {name} on +1 (")
    numbers = ["".join(c for c in part if c.isdigit()) for part in got[2].text.split(" on ")[1].split(" or ")]
    assert numbers[0] == numbers[1] != "19745553436"
    assert len({got[10 + i].text for i in range(200)}) == 200
    assert got[5].n_replaced == 2 and "4111 1111" not in got[5].text and "97.51.17.173" not in got[5].text


def test_names_stay_with_their_people(spark):
    # Invented people and numbers.
    rows = [(1, "Mrs Anna Smith, Mrs. Anna Smith and Mrs Smith; Dr Paul Smith"), (2, "Ring 0171 555 0123 or 0171-555-0123, not 2017 100 200."),
            (2, "Г-жа Анна Петрова"), (3, None), (None, "Mr Smith"), (None, "Mr Smith")]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, shown string")
    got = replace_personal_data(docs, "k")
    assert got.columns == [*docs.columns, "n_replaced"]
    got = got.collect()
    text = {(r.doc_id, r.n_replaced): r.text for r in got}
    one, two, three, other = re.split(", | and |; ", text[1, 4])
    surname = three.split()[1]
    assert one.split()[0] == "Mrs" and two == one.replace("Mrs", "Mrs.") and one.split()[2] == surname != "Smith" and one.split()[1] != "Anna"
    assert other.split()[0] == "Dr" and other.split()[2] == surname and other.split()[1] != one.split()[1]
    numbers = re.fullmatch(r"Ring (0\d{3} \d{3} \d{4}) or (0\d{3}-\d{3}-\d{4}), not 2017 100 200\.", text[2, 2])
    assert numbers[1] == numbers[2].replace("-", " ") != "0171 555 0123"
    assert re.fullmatch(r"Г-жа \p{Cyrillic}+ \p{Cyrillic}+".replace(r"\p{Cyrillic}", "[а-яА-Я]"), text[2, 1]) and "Анна" not in text[2, 1]
    assert text[3, 0] is None and [r.text for r in got if r.doc_id is None] == [f"Mr {surname}"] * 2
    assert replace_personal_data(docs.limit(0), "k").count() == 0


def test_surrogates_end_when_numbers_run_out(spark):
    every = spark.range(100, 200).select(F.lit("number").alias("kind"), F.col("id").cast("string").alias("identity"))
    got = assign_surrogates(every, "k").collect()
    assert len({r.identity for r in got}) == len({r.surrogate for r in got}) == 100 and all(r.identity != r.surrogate for r in got)


def test_toxicity_sees_through_disguise(spark):
    # Invented sentences with mild insults.
    rng = random.Random(4)
    plain = "the river runs past old mills and quiet gardens where people walk in spring rain with bread".split()
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(30)]
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(30)] = rng.choice(["idiot", "moron"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    rows += [(900, "you are an 1diot and a m0ron"), (901, "what an i d i o t today"), (902, "moooooron said"), (903, None), (904, "")]
    hidden = ["you are a m o r o n", "t h e m o r o n w a l k s", "an i d i o t i n r a i n", "such an idio7", "an idioot said", "a morron said"]
    rows += [(910 + i, text) for i, text in enumerate(hidden)] + [(950, "t h e r i v e r r u n s p a s t o l d m i l l s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    letters = character_model(docs)
    assert [restore(w, letters) for w in ("1diot", "m0ron", "river", "the")] == ["idiot", "moron", "river", "the"]
    model = fit(docs, known.where(~held_out()))
    got = {r.doc_id: r.score for r in score(docs, model).collect()}
    assert all((got[i] >= 0.7) == bool(t) for i, t in labels)
    assert min(got[i] for i in (900, 901, 902)) >= 0.7 and 0 <= got[903] < 0.5
    assert [text for i, text in enumerate(hidden) if got[910 + i] < 0.7] == [] and got[950] < 0.5
    assert {903, 904} <= {r.doc_id for r in drop_toxic(docs, known).collect()}
