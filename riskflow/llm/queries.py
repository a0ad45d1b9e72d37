"""Corpus jobs over a folder of tables: each runs one operator on its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm import bpe, collocations, decontaminate, filter_audit, katz, language, licenses, near_text, near_vectors, page_text, repeated_spans, sharding, token_files
from riskflow.llm.texts import fold, text_crc32
from riskflow.session import fresh_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """Content of the byte-level BPE file in a tokenizer folder, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_text.near_duplicates(_table(spark, root, "documents"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near equal size, equal texts together, with gapless slots."""
    docs = _table(spark, root, "documents")
    sharded = sharding.assign_shards(docs, 8).select(
        "doc_id", sharding.text_size(F.col("text")).alias("size"), text_crc32(F.col("text")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard")
    return sharding.number_slots(sharded).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate component of every embedding, within its label."""
    return near_vectors.near_duplicate_vectors(_table(spark, root, "embeddings"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from nine of ten folds."""
    docs = _table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 10) == 0
    path = fresh_path(spark, "katz-model")
    model = katz.fit_katz(docs.filter(~held_out), path)
    return katz.score_katz(docs, model, path, keep={"held_out": held_out}).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names or restates."""
    found = licenses.scan_licenses(_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents written to packed files, read back and summed up per document."""
    path = fresh_path(spark, "token-ids")
    token_files.write_token_files(_table(spark, root, "documents"), path, tokenizer_definition())
    return token_files.read_token_digests(spark, path)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = _table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    samples = language.language_samples(docs.filter(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, without its site's template."""
    return page_text.extract_main_text(_table(spark, root, "pages"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(_table(spark, root, "documents"), tokenizer_definition())


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the place and the item."""
    return decontaminate.find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that belong together most."""
    return collocations.collocations(_table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove at each step of each of their orders."""
    return filter_audit.audit_filters(spark, f"{root.rstrip('/')}/documents.parquet", _table(spark, root, "labels"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 400-byte strings that occur again, with the digest of what stays."""
    return repeated_spans.remove_repeated_spans(_table(spark, root, "documents"), shown=lambda kept: F.sha2(kept, 256)).withColumnRenamed("kept", "kept_sha256")
