"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text's terms are its pairs of neighbouring bytes; pairs inside a word that repeats the word before
it count as terms of their own.  Term counts are hashed into a fixed number of columns, damped,
weighted by rarity and projected onto the leading directions of the labelled examples.  Every
document is then compared with every example, block by block, and the nearest ones vote with
their cosine as weight.

The examples are a sample of at most ``max_examples`` labelled documents, chosen by a hash of their
id, so the model that travels to the tasks has a fixed size.  Labels are 0 or 1; others and null
are left out, and of several labels for one id the lowest counts, as does the first of several texts in
string order.  Null text counts as empty; where no example is similar, the share of label 1 among the
examples is the score, or 0.5 without any examples.  Repeated rows are scored each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 5000
NEIGHBOURS = 15
TERM_BITS = 11
DIRECTIONS = 64
BLOCK_ROWS = 512
#: Longer texts are read in pieces of this many bytes; a repeated word across a cut is not noticed.
PIECE_BYTES = 1 << 20


def _count_pairs(data: bytes, kind: int) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    pairs = (np.uint32(kind << 16) | codes[:-1] << np.uint32(8) | codes[1:]) * np.uint32(2654435761)
    return np.bincount(pairs >> np.uint32(32 - TERM_BITS), minlength=1 << TERM_BITS)


def term_counts(text: str | None) -> np.ndarray:
    """Hashed term counts of a whole text, damped by their logarithm."""
    data = b" %b " % (text or "").encode("utf-8", "surrogatepass")
    counts = np.zeros(1 << TERM_BITS, np.int64)
    for start in range(0, len(data) - 1, PIECE_BYTES):
        piece = data[start : start + PIECE_BYTES + 1]
        counts += _count_pairs(piece, 0)
        words = piece.split()
        if repeated := [word for before, word in zip(words, words[1:]) if word == before]:
            counts += _count_pairs(b" %b " % b" ".join(repeated), 1)
    return np.log1p(counts).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    """Labelled examples as unit vectors, and what turns term counts into such vectors."""

    rarity: np.ndarray
    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vectors(self, terms: np.ndarray) -> np.ndarray:
        return _unit(_unit(terms * self.rarity) @ self.directions)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Mean label of each row's nearest examples, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        cosines = self.vectors(terms) @ self.examples.T
        nearest = min(NEIGHBOURS, len(self.labels))
        least = np.partition(cosines, -nearest, axis=1)[:, -nearest, None]
        votes = np.where(cosines >= np.maximum(least, 1e-6), cosines, 0).astype(np.float64)
        total = votes.sum(1)
        return np.where(total > 0, votes @ self.labels / np.where(total > 0, total, 1), self.labels.mean()).round(6)


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [term_counts(text.as_py()).astype(np.float16).tobytes() for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(terms, pa.binary())], ["label", "terms"])


def fit(docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES) -> NeighbourModel:
    """Learn from the documents that ``labels`` (doc_id and ``label_col``) marks 0 or 1."""
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = usable.groupBy("doc_id").agg(F.min(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_examples short rows
    found = found.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    rows = sorted(found.select("label", "text").mapInArrow(_terms_of, "label int, terms binary").collect())
    terms = np.array([np.frombuffer(row.terms, np.float16) for row in rows], np.float32).reshape(len(rows), 1 << TERM_BITS)
    rarity = (np.log((1 + len(rows)) / (1 + (terms > 0).sum(0))) + 0.1).astype(np.float32)
    weighted = _unit(terms * rarity)
    directions = np.linalg.eigh(weighted.T @ weighted)[1][:, -DIRECTIONS:].astype(np.float32)
    return NeighbourModel(rarity, directions, _unit(weighted @ directions), np.array([row.label for row in rows], np.float64))


def score(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """``(doc_id, score)`` of every document; a higher score means that label 1 is likelier."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                terms = np.stack([term_counts(text.as_py()) for text in block["text"]])
                yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(shared.value.scores(terms))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")
