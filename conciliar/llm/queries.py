"""The corpus operators over a folder of tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conciliar.llm import (decontamination, line_duplicates, merge_tokens, mixing, near_duplicates as near,
                           repeated_bytes, repeated_passages, surrogates, toxicity, url_templates, vector_duplicates)

#: (host, path, verdict) of the sites' own rules.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
SURROGATE_KEY = "corpus-release-1"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with its place and the words edited."""
    return decontamination.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def passage_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that stand earlier in the corpus."""
    return repeated_passages.drop_repeated_passages(_read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by rule or by its path template."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_templates.judge_urls(_read(spark, folder, "pages"), rules)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates for personal data."""
    return (surrogates.replace_personal_data(_read(spark, folder, "documents"), SURROGATE_KEY)
            .select("doc_id", "text", "n_replaced"))


def line_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of every document repeat an earlier line, near copies included."""
    return line_duplicates.line_counts(_read(spark, folder, "documents"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of every vector."""
    return vector_duplicates.near_vectors(_read(spark, folder, "embeddings"), 0.98)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on pairs of words."""
    return near.near_duplicates(_read(spark, folder, "documents"), words=2, percent=80)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mixture takes from every document."""
    return mixing.mix_sources(_read(spark, folder, "documents"), SOURCE_WEIGHTS).documents


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    docs = _read(spark, folder, "documents")
    model = toxicity.fit(docs, _read(spark, folder, "labels").where(~toxicity.held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(toxicity.held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def byte_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that a 50-byte string of an earlier document covers."""
    return repeated_bytes.drop_repeated_bytes(_read(spark, folder, "documents"), 50).drop("kept")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    model = merge_tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokens = merge_tokens.decode(merge_tokens.encode(_read(spark, folder, "documents"), model), model)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")
