"""Turn raw documents into a training mixture, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's documents.  ``folder`` holds
the tables ``documents``, ``labels`` and ``benchmark``.  The last stage gives the texts to train on:
(slot, part, doc_id, source, words, text), in order of slot and part.

All stages take null values in any column, repeated rows, empty tables and texts of any
length.  Documents with a null id or an empty text pass all filters; extra columns stay until
the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conciliar.llm.decontamination import drop_leaks
from conciliar.llm.line_duplicates import drop_repeated_lines
from conciliar.llm.mixing import mix_sources
from conciliar.llm.near_duplicates import drop_near_duplicates
from conciliar.llm.queries import SOURCE_WEIGHTS
from conciliar.llm.storage import stored
from conciliar.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_sources(docs, SOURCE_WEIGHTS).texts(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
