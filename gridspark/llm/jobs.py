"""Jobs of ``(spark, tables_dir)`` that run each operator over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import (
    language_model, licenses, mixing, phrases, pieces, quality, quality_classifier, repeats, simhash, token_codes, token_counting,
    vectors,
)
from gridspark.llm.staging import staged
from gridspark.llm.words import count_words
from gridspark.session import output_dir


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, in order of first use."""
    sizes = _documents(spark, tables_dir).select("doc_id", "source", count_words(F.col("text")).alias("size"))
    placed = mixing.place_documents(staged(sizes, "sizes"), F.col("size"))
    m = F.col("__mix")
    return placed.select(
        "doc_id", "size", m["source_size"].alias("source_size"), m["target"].alias("target"),
        (F.col("size") * F.size(m["positions"])).alias("taken"), m["positions"].alias("positions"),
    ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.clean_documents(_documents(spark, tables_dir)).drop("clean_text")


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_documents(spark, tables_dir))
    return found.select("doc_id", F.format_string("%016x", "fp").alias("fingerprint"), "component_id")


def token_codes_roundtrip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as directly addressable token codes and read every document back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = output_dir(spark, "llm", "token_codes")
    token_codes.write_token_codes(_documents(spark, tables_dir), path, tokenizer, end_id=1)
    return token_codes.read_documents(spark, path)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License wording found in every document."""
    return licenses.scan_licenses(_documents(spark, tables_dir))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate groups of all vectors."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    return repeats.remove_repeats(_documents(spark, tables_dir))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model learned from the training documents."""
    return language_model.score_documents(_documents(spark, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Token counts of every document before and after contacts are hidden and repeated lines dropped."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = token_counting.count_tokens(_documents(spark, tables_dir), ranks)
    edited = token_counting.apply_edits(counted, ranks, token_counting.redactions)
    return edited.select("doc_id", "n_before", "n_edits", "n_encoded", F.get("tokens", F.lit(1)).cast("long").alias("n_tokens"))


def sentence_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.decode_documents(pieces.encode_documents(_documents(spark, tables_dir), model), model)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside the held-out third."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality_classifier.fit(docs, labels.where(~held_out), "quality")
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.collocations(_documents(spark, tables_dir))
