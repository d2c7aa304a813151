"""Near-duplicate documents by SimHash, found with a covering family of bit masks.

A fingerprint has a bit set where more than half of the document's shingle hashes have it.  Two
fingerprints within ``radius`` bits agree under at least one of ``2^(radius+1) - 1`` masks: give
bit i a nonzero vector v(i) of radius+1 bits and let mask u keep the bits with odd ``u . v(i)``;
for any radius differing bits some u is orthogonal to all their vectors, so its mask hides them.
No pair within the radius is ever missed.

Only distinct fingerprints are compared, so exact copies cost nothing.  A mask bucket with up to
``CROWD`` fingerprints is compared pairwise; the fingerprints of fuller buckets (large families of
near copies) meet at midpoints instead: each visits all values within half the radius, and any two
that visit the same value are within the radius.  That costs a fixed number of rows per
fingerprint, not per pair, and finds the same links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.components import connected_components
from gridspark.llm.staging import staged
from gridspark.llm.words import lower_words

SHINGLE, RADIUS, CROWD, SEED = 4, 4, 64, 42
PIECE = 1 << 16


def fingerprint(words: list[bytes], shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a word sequence (0 without words)."""
    if not words:
        return 0
    joined, at = b" ".join(words), np.cumsum([0] + [len(w) + 1 for w in words])
    last = max(1, len(words) - shingle + 1)
    ends = at[min(shingle, len(words)):] - 1
    counts = np.zeros(64, np.int64)
    for i in range(0, last, PIECE):
        spans = zip(at[i : min(i + PIECE, last)].tolist(), ends[i : i + PIECE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, fp)`` per document; fp is the fingerprint as a signed long.  Null texts have no words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(lower_words(x.as_py()), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fp long")


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks of which at least one hides any ``radius`` differing bits."""
    top = 1 << (radius + 1)
    vectors = [1 + i % (top - 1) for i in range(64)]
    masks = (sum(1 << i for i, v in enumerate(vectors) if (u & v).bit_count() % 2) for u in range(1, top))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def links(fps: DataFrame, radius: int = RADIUS, crowd: int = CROWD) -> DataFrame:
    """Edges (a, b) between distinct fingerprints that connect exactly those within ``radius`` bits."""
    masks = F.lit(np.array(covering_masks(radius), np.int64))
    keyed = fps.select("fp", F.posexplode(masks).alias("mask", "bits"))
    keyed = keyed.select("fp", "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("key"))
    shared = keyed.withColumn("n", F.count("*").over(Window.partitionBy("mask", "key"))).where("n > 1")
    shared = staged(shared, "buckets")
    few = shared.where(F.col("n") <= crowd)
    pairs = few.select("mask", "key", F.col("fp").alias("a")).join(few.select("mask", "key", F.col("fp").alias("b")), ["mask", "key"])
    pairs = pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)).select("a", "b")
    # Midpoints: half the radius from one side, the rest from the other.
    near = [_signed(c) for k in range(radius // 2 + 1) for c in combinations(range(64), k)]
    far = near + [_signed(c) for c in combinations(range(64), radius // 2 + 1)] if radius % 2 else near
    crowded = shared.where(F.col("n") > crowd).select("fp").distinct()
    visits = crowded.select("fp", F.explode(F.lit(np.array(near, np.int64))).alias("flip"))
    visits = visits.select(F.col("fp").bitwiseXOR(F.col("flip")).alias("at"), F.col("fp").alias("a"))
    if far is near:
        hubs = visits.withColumn("b", F.min("a").over(Window.partitionBy("at")))
    else:
        reach = crowded.select(F.col("fp").alias("b"), F.explode(F.lit(np.array(far, np.int64))).alias("flip"))
        hubs = visits.join(reach.select(F.col("b").bitwiseXOR(F.col("flip")).alias("at"), "b"), "at")
    return pairs.unionByName(hubs.where("a <> b").select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fp, component_id)`` per document; component_id is the smallest doc_id reachable by links.

    Documents without words share fingerprint 0 and link like any other.  Rows without an id keep
    their fingerprint and get the component of the others; it is null when none has an id.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected_components(links(distinct.select("fp"), radius))
    of_root = distinct.join(roots.toDF("fp", "root"), "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"), "first_id")
    smallest = of_root.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = of_root.join(smallest, "root").select("fp", "component_id")
    return prints.join(found, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest doc_id of each near-duplicate group; rows equal in id and text stay once.

    Rows without an id cannot be named by another's group and stay, unless they are exact copies.
    """
    found = near_duplicates(docs)
    extra = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
