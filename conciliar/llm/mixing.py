"""Mix sources of text to target weights with a low-discrepancy schedule.

Each source's documents are put in a shuffled order on a line of words, and the
line is cut into blocks of equal size.  Training slots are dealt to sources by
golden-ratio points that fall into the sources' shares of the unit interval, so
any stretch of the schedule already has the right mixture.  A source's n-th slot
takes its n-th block; after the last block it starts over, until the source's
target is met to the word.

A null source is a source of its own; a null text has no words.  Repeated rows
are separate documents.  A source without words gets nothing.  Only built-in
functions are used, and the same input always gives the same mixture.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conciliar.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
AFTER_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
BLOCK_WORDS = 2048
LEAST_BLOCKS = 64
CHUNK = 4096
DOCS_PER_BUCKET = 20000

#: 2**32 divided by the golden ratio; its multiples modulo 2**32 spread evenly.
GOLDEN_STEP = 2654435769


@dataclass
class Mixture:
    """``documents``: words taken from each; ``schedule``: (slot, source, block, words) in training order.

    ``parts`` has the words from ``begin`` to ``end`` of a document's ``words`` that a slot takes.
    """

    documents: DataFrame
    schedule: DataFrame
    sources: DataFrame
    parts: DataFrame

    def texts(self, docs: DataFrame) -> DataFrame:
        """(slot, part, doc_id, source, words, text) in training order; ``docs`` are those that were mixed.

        A slot's text is that of its parts in turn.  A document taken whole keeps its text as it
        is, and where slots cut it, its parts joined give it back.
        """
        taken = self.parts.groupBy("row", "doc_id", "source", "start", "size").agg(
            F.collect_list(F.struct("slot", "part", "begin", "end")).alias("takes"))
        held = docs.select(_row().alias("row"), "text").dropDuplicates(["row"])
        word = F.split("text", AFTER_WORD)  # each with the white space before it, the last also with what follows
        length = F.when(F.col("take.end") == F.col("size"), F.size("split")).otherwise(F.col("take.end") - F.col("take.begin"))
        part = F.array_join(F.slice("split", (F.col("take.begin") + 1).cast("int"), length.cast("int")), "")
        return (taken.join(held, "row").withColumn("split", word).withColumn("take", F.explode("takes"))
                .select("take.slot", "take.part", "doc_id", "source", (F.col("take.end") - F.col("take.begin")).alias("words"), part.alias("text"))
                .orderBy("slot", "part"))


def _row() -> Column:
    """What tells a document's id and text from all others."""
    return F.struct(F.xxhash64("doc_id", "text"), F.xxhash64("text", "doc_id"))


def cycling_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """(source, weight): ``weights`` in turn over the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", values[F.pmod(place, F.lit(len(weights)))].alias("weight"))


def source_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight), one row per source.

    ``share`` times all words are divided by weight.  No source gives more than
    ``most_repeats`` times its size; what it can't give goes to the others by
    weight.  Sorted by cap per weight, the capped sources come first, so one pass
    of running sums finds the common level.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sources.withColumn("cap", cap).withColumn("level", F.col("cap") / F.col("weight"))
              .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share))
                          - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              .withColumn("weights", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("even", F.col("left") / F.col("weights")))
    common = F.min(F.when(F.col("even") <= F.col("level"), F.struct("level", "even"))).over(everything)["even"]
    return ranked.select("source", "source_size", "weight",
                         F.least(F.col("cap"), F.coalesce(common, F.col("level")) * F.col("weight")).alias("target"))


def _whole(a: Column | str, b: Column | str) -> Column:
    """a / b rounded down, for longs."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return ((a - F.pmod(a, b)) / b).cast("long")


def _schedule(sources: DataFrame, slots: int) -> DataFrame:
    """(slot, source_no, rank) for as many slots as each source needs."""
    order = Window.orderBy("source_no")
    share = sources.where("slots > 0").select(
        "source_no", "slots", (F.sum("slots").over(order) - F.col("slots")).alias("lo"), F.sum("slots").over(order).alias("hi"))
    cells = F.lit(float(LEAST_BLOCKS * LEAST_BLOCKS))
    cell = lambda x: F.floor(F.col(x) / F.lit(float(slots)) * cells).cast("long")
    ranges = share.select("source_no", "slots", "lo", "hi", F.explode(F.sequence(cell("lo"), cell("hi"))).alias("cell"))
    point = F.pmod(F.pmod("id", F.lit(1 << 31)) * F.lit(GOLDEN_STEP), F.lit(1 << 32)) / F.lit(float(1 << 32))
    dealt = (sources.sparkSession.range(slots).select("id", (point * F.lit(float(slots))).alias("at"))
             .withColumn("cell", cell("at")).join(ranges, "cell").where("at >= lo and at < hi")
             .select("id", "source_no", "slots", _whole("id", F.lit(CHUNK)).alias("chunk")))
    counts = dealt.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("id")) - 1
    ranked = (dealt.withColumn("inside", inside).join(counts.drop("n"), ["source_no", "chunk"])
              .select(F.col("id").alias("slot"), "source_no", (F.col("before") + F.col("inside")).alias("rank"), "slots")
              .where("rank < slots").drop("slots"))
    # The points miss a source's share by a few slots at most; these follow at the end.
    got = counts.groupBy("source_no").agg(F.sum("n").alias("got"))
    late = (share.join(got, "source_no", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < slots")
            .select("source_no", "lo", F.explode(F.sequence("got", F.col("slots") - 1)).alias("rank"))
            .select((F.lit(slots) + F.col("lo") + F.col("rank")).alias("slot"), "source_no", "rank"))
    return ranked.unionByName(late)


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most_repeats: float = 2.0,
                block_words: int = BLOCK_WORDS, seed: int = 0) -> Mixture:
    """Plan a mixture of ``docs`` (doc_id, text, source) of ``share`` times its words.

    The sources' ``weights`` repeat in code point order.  ``documents`` has doc_id,
    size, source_size, target and taken (words that the mixture takes, repeats
    counted), one row per input row.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("place"), _row().alias("row")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    same = F.col("w.source").eqNullSafe(F.col("s.source"))
    weighted = sizes.alias("s").join(cycling_weights(sizes, weights).alias("w"), same).select("s.source", "source_size", "weight")
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.ceil(F.col("source_size") / LEAST_BLOCKS))).cast("long")
    size, words = F.greatest("source_size", F.lit(1)), F.col("words")
    blocks = F.ceil(F.col("source_size") / F.col("block_words")).cast("long")
    sources = stored(
        source_targets(weighted, share, most_repeats)
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("words", F.floor("target").cast("long")).withColumn("block_words", block).withColumn("blocks", blocks)
        .withColumn("slots", _whole(words, size) * F.col("blocks")
                    + F.ceil(F.pmod(words, size) / F.col("block_words")).cast("long")), "sources")
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    buckets = 1 + sized.count() // DOCS_PER_BUCKET

    laid = (sized.alias("d").join(sources.select("source", "source_no", "block_words").alias("s"),
                                  F.col("d.source").eqNullSafe(F.col("s.source")))
            .where("size > 0").select("doc_id", "row", "size", "place", "source_no", "block_words",
                                      F.pmod("place", F.lit(buckets)).alias("bucket")))
    filled = laid.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.select("source_no", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("place", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    lines = (laid.withColumn("end", F.sum("size").over(inside)).join(filled, ["source_no", "bucket"])
             .select("doc_id", "row", "size", "source_no", "block_words", (F.col("before") + F.col("end")).alias("end"))
             .withColumn("start", F.col("end") - F.col("size")))
    parts = lines.withColumn("block", F.explode(F.sequence(_whole("start", "block_words"),
                                                           _whole(F.col("end") - 1, "block_words"))))

    at = F.col("block") * F.col("block_words")
    done = _whole("rank", "blocks") * F.col("source_size") + at
    schedule = stored(
        _schedule(sources, total).join(sources, "source_no").withColumn("block", F.pmod("rank", "blocks"))
        .select("slot", "source_no", "source", "block",
                F.least("block_words", F.col("source_size") - at, F.col("words") - done).alias("words")), "schedule")
    takes = schedule.groupBy("source_no", "block").agg(F.collect_list("words").alias("takes"))
    begin = F.greatest(F.col("start"), at)
    taken = F.aggregate("takes", F.lit(0).cast("long"),
                        lambda n, w: n + F.greatest(F.lit(0), F.least(F.col("end"), at + w) - begin))
    drawn = (parts.join(takes, ["source_no", "block"]).select("doc_id", "source_no", "start", taken.alias("taken"))
             .groupBy("doc_id", "source_no", "start").agg(F.sum("taken").alias("taken")))
    by_doc = lines.select("doc_id", "source_no", "start", "size").join(drawn, ["doc_id", "source_no", "start"], "left")
    empty = (sized.where("size = 0").alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
             .select("doc_id", F.col("source_no"), F.lit(0).cast("long").alias("start"), "size", F.lit(0).cast("long").alias("taken")))
    documents = (by_doc.unionByName(empty).join(sources.select("source_no", "source_size", "target"), "source_no")
                 .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
    until = F.least("end", at + F.col("words"))
    drawn_parts = (parts.join(schedule, ["source_no", "block"]).where(until > begin)
                   .select("row", "doc_id", "source", "start", "size", "slot", (begin - at).alias("part"),
                           (begin - F.col("start")).alias("begin"), (until - F.col("start")).alias("end")))
    return Mixture(documents, schedule.drop("source_no"), sources.select("source", "source_size", "weight", "target"), drawn_parts)
