"""Documents dealt into blocks of bounded size, and arrays dealt into parts, for numpy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def into_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: Column) -> tuple[DataFrame, int]:
    """``(block, doc_id, text, *more)`` rows and the number of blocks, which follows the size of all texts."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(16, size // BLOCK_BYTES)
    block = F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")
    return docs.select(block.alias("block"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *more), blocks


def by_part(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of each part's elements, in their order."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return ((p, order[cuts[p] : cuts[p + 1]]) for p in range(parts) if cuts[p] < cuts[p + 1])


def pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending 64-bit keys as differences, one byte plane after another, so that leading zeros compress away."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)
