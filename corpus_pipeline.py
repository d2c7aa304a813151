"""From raw documents to token ids: clean, deduplicate, mix and encode a training corpus.

Every stage takes ``(spark, docs, tables_dir)``; its result is written as Parquet and read again as
the next stage's documents.  All stages but the last keep the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import mixing, pieces, quality, repeats, simhash
from gridspark.llm.staging import staged
from gridspark.llm.words import count_words


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop boilerplate lines, then documents that are too short, repetitive or mostly boilerplate."""
    return quality.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document has."""
    return repeats.keep_new_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks for them."""
    return mixing.training_order(mixing.place_documents(docs, count_words(F.col("text"))))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with its place in the training order."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    placed = mixing.with_stored_order(docs, "__place")
    return pieces.encode_documents(placed, model, "doc_id", "text", F.col("__place").alias("position"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is kept in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
