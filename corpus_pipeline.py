"""Preparing a corpus for training: from raw documents to digests of token ids.

Each stage gets the documents that the stage before it kept, written as
Parquet and read again, so a lost executor never costs more than one stage.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm import bpe, decontaminate, language, near_text
from riskflow.llm.queries import tokenizer_definition
from riskflow.session import land


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter.

    The language that the text is found to be in replaces the label it came with.
    """
    samples = language.language_samples(docs)
    found = language.identify_language(docs, samples, lang_out="_found", score_out="_score")
    known = found.filter(F.col("_found") != language.UNKNOWN)
    return known.withColumn("lang", F.col("_found")).select(*docs.columns)


def _by_text(docs: DataFrame) -> DataFrame:
    """Documents named by a hash of their text, since ids may be missing or repeated."""
    return docs.withColumn("_text", F.xxhash64("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near-duplicates.

    Of equal texts, the one with the smallest id stays.  Documents without an
    id, or with the id of another text, are judged by their text like all
    others; texts without words are no duplicates and stay.
    """
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    named = _by_text(docs.filter(has_words))
    groups = near_text.near_duplicates(named.select("_text", "text"), id_col="_text")
    kept = groups.filter("_text = component_id").select("_text").distinct()
    first = named.groupBy("_text").agg(F.min("doc_id").alias("_first")).join(kept, "_text", "left_semi")
    same = (named["_text"] == first["_text"]) & named["doc_id"].eqNullSafe(first["_first"])
    unique = named.join(first, same, "left_semi").dropDuplicates(["_text"])
    return unique.select(*docs.columns).unionByName(docs.filter(~has_words))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text holds a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    named = _by_text(docs)
    found = decontaminate.find_benchmark_passages(named.select("_text", "text"), benchmark, id_col="_text")
    return named.join(land(found.select("_text").distinct(), "leaked-texts"), "_text", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token counts and digests of ids and decoded text."""
    return bpe.encoding_digests(docs, tokenizer_definition())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, applied to the ``documents`` table."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
