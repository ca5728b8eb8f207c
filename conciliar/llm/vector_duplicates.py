"""Near-duplicate vectors within a label, by cosine similarity.

Random hyperplanes cut the space into cells, several times over.  Vectors at the
threshold's angle share a cell at least once with probability ``RECALL``; inside a
cell all similarities are computed exactly, in blocks.  Only counts and one link
per vector leave a block, so a dense group costs no row per pair.

Vectors that are null, zero or hold a null or non-finite component, and those
without a label or id, are linked with nothing.  Repeated rows are vectors of their own that
link with each other; groups are told by ``vec_id``.  Extra columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conciliar.llm.linking import components
from conciliar.llm.storage import stored

RECALL = 0.9999
CELL = 500
BLOCK = 1000


def _plan(rows: int, threshold: float) -> tuple[int, int]:
    """(planes per table, tables): cells of about CELL vectors, and the target recall."""
    planes = max(1, math.ceil(math.log2(max(1, rows / CELL))))
    same = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - RECALL) / math.log(1 - same))


def _codes(planes: int, tables: int):
    @F.pandas_udf("array<long>")
    def codes(vectors: pd.Series) -> pd.Series:
        out = [None] * len(vectors)
        by_size: dict[int, list[int]] = {}
        for i, v in enumerate(vectors):
            by_size.setdefault(len(v), []).append(i)
        for size, places in by_size.items():
            normals = np.random.default_rng(size).standard_normal((size, tables * planes))
            side = np.stack([vectors.iloc[i] for i in places]).astype(float) @ normals > 0
            found = side.reshape(len(places), tables, planes) @ (1 << np.arange(planes, dtype=np.int64))
            for i, row in zip(places, found):
                out[i] = row
        return pd.Series(out)
    return codes


def _compare(threshold: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", ignore_index=True)
        table, left, right = (int(group[c].iloc[0]) for c in ("table", "left", "right"))
        parts = [group[group.chunk == c] for c in (left, right)]
        unit = [np.stack(p.embedding).astype(float) if len(p) else None for p in parts]
        if unit[0] is None or unit[1] is None:
            return pd.DataFrame({"vec_id": [], "n": [], "root": [], "row": []})
        unit = [u / np.abs(u).max(1, keepdims=True) for u in unit]
        unit = [u / np.linalg.norm(u, axis=1, keepdims=True) for u in unit]
        link = unit[0] @ unit[1].T >= threshold
        codes = [np.stack(p.codes) for p in parts]
        for t in range(table):  # pairs that met in an earlier table are counted there
            link &= codes[0][:, t][:, None] != codes[1][:, t][None, :]
        ids = [p.vec_id.to_numpy() for p in parts]
        if left == right:
            np.fill_diagonal(link, False)
        root, far = [i.copy() for i in ids], np.iinfo(np.int64).max
        while True:  # the smallest vec_id that each vector reaches inside the block
            before = [r.copy() for r in root]
            root[0] = np.minimum(root[0], np.where(link, root[1], far).min(1))
            root[1] = root[0] if left == right else np.minimum(root[1], np.where(link.T, root[0], far).min(1))
            if all((a == b).all() for a, b in zip(before, root)):
                break
        sides = (0,) if left == right else (0, 1)
        out = [pd.DataFrame({"vec_id": ids[i], "n": (link, link.T)[i].sum(1), "root": root[i]}) for i in sides]
        # Equal rows always share a block and have equal counts; one of them speaks for all.
        rows = [group.row.to_numpy()[group.chunk == c] for c in (left, right)]
        out = pd.concat([part.assign(row=rows[i]) for i, part in zip(sides, out)])
        return out.query("n > 0").drop_duplicates(["vec_id", "row"])
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors`` (vec_id, embedding, label)."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", fine)
              & F.exists("embedding", lambda x: x != 0))
    row = F.xxhash64("label", "embedding")
    ready = vectors.where(usable & F.col("vec_id").isNotNull()).select("vec_id", "label", "embedding", row.alias("row"))
    planes, tables = _plan(ready.count(), threshold)
    coded = stored(ready.withColumn("codes", _codes(planes, tables)("embedding")), "coded-vectors")
    cells = coded.select("*", F.posexplode("codes").alias("table", "cell")).withColumn("size", F.size("embedding"))
    key = ["label", "size", "table", "cell"]
    chunks = cells.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks"), F.count("*").alias("n")).where("n > 1")
    chunked = cells.join(chunks, key).withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int"))
    blocks = (chunked.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .withColumn("left", F.least("chunk", "with")).withColumn("right", F.greatest("chunk", "with")))
    met = stored(blocks.select(*key, "left", "right", "chunk", "vec_id", "row", "embedding", "codes")
                 .groupBy(*key, "left", "right").applyInPandas(_compare(threshold), "vec_id long, n long, root long, row long"), "vector-links")
    counts = met.groupBy("vec_id", "row").agg(F.sum("n").alias("n_links"))
    groups = components(met.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (vectors.select("vec_id", row.alias("row")).join(counts, ["vec_id", "row"], "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
