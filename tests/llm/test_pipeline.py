"""The whole pipeline on made-up documents with planted copies, leaks and insults."""

import random

import corpus_pipeline


def test_pipeline_removes_what_it_should_and_keeps_texts_in_order(spark, tmp_path):
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(3, 9))) for _ in range(3000)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    line = lambda: " ".join(prose(14))
    text = {i: "\n".join(line() for _ in range(8)) for i in range(200)}
    toxic = {i for i in text if i % 7 == 0}
    for i in toxic:  # mild insults stand for toxic speech
        text[i] = f"you {rng.choice(['idiot', 'moron'])} {text[i]}"
    items = [" ".join(prose(30)) for _ in range(3)]
    text |= {300 + i: f"{line()} {item} {line()}" for i, item in enumerate(items)}
    near = text[1].replace("\n", " ").split()
    near[50] = "changed"
    text |= {400: " ".join(near), 401: text[2], 402: f"{line()}\n{text[3].splitlines()[0]}"}
    rows = [(i, t, "ab"[i % 2], "x") for i, t in text.items()] + [(500, None, None, None), (501, "", "a", "x"), (None, line(), "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _gone string")
    tables = {"documents": docs, "labels": spark.createDataFrame([(i, int(i in toxic)) for i in range(200)], "doc_id long, toxic int"),
              "benchmark": spark.createDataFrame(list(enumerate(items)), "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    kept = {r.doc_id: r.text for r in kept.collect()}
    gone = toxic | {300, 301, 302, 400, 401}
    assert set(kept) == (set(text) | {500, 501, None}) - gone
    assert kept[402] == text[402].splitlines()[0] and kept[1] == text[1]

    got = corpus_pipeline.run(spark, str(tmp_path)).orderBy("slot", "part").collect()
    total = sum(len((t or "").split()) for t in kept.values())
    assert abs(sum(len(r.text.split()) for r in got) - 1.5 * total) <= 3
    assert all(r.text in kept[r.doc_id] for r in got)
    empty = {name: table.limit(0) for name, table in tables.items()}
    for name, table in empty.items():
        table.write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
