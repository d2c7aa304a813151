"""Near-duplicate vectors by an exact metric range join.

Cosine similarity s between unit vectors is the distance sqrt(2 - 2s), a metric, so triangle
inequalities hold.  Pivots split each label's vectors into cells (home: the nearest pivot).  If x
has home i and lies within r of a vector at home in cell j, then d(x, pj) <= d(x, pi) + 2r; x is
copied into exactly the cells where that holds, and every cell finds the partners of its own home
vectors alone.  Nothing within r is missed and every vector counts its partners once.

Cells are compared in blocks (home rows against member rows), so a task's memory does not depend on
how full a cell is.  A block reports counts and a spanning forest, never pairs; equal vectors are
compared once and weighted by their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.components import connected_components
from gridspark.llm.staging import staged

CELL_ROWS, MAX_PIVOTS, BLOCK_ROWS = 2048, 2048, 8192


def _matrix(column) -> np.ndarray:
    """Unit vectors in double precision from a list column of equal lengths."""
    flat = np.asarray(column.flatten(), np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps squares of tiny or huge values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _join_block(home: np.ndarray, members: np.ndarray, home_id, member_id, weight, threshold: float):
    """Weighted partner counts of the home rows, and (row id, root id) edges that span all links."""
    counts, ids = np.zeros(len(home), np.int64), np.concatenate([home_id, member_id])
    root = np.arange(len(ids))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for at in range(0, len(home), 512):
        close = home[at : at + 512] @ members.T >= threshold
        close &= home_id[at : at + 512, None] != member_id
        counts[at : at + 512] = close @ weight
        for i in np.flatnonzero(close.any(1)):
            partners = np.flatnonzero(close[i]) + len(home)
            tops = {find(int(j)) for j in np.unique(root[partners])} | {find(at + int(i))}
            root[list(tops)] = min(tops)
            root[partners] = min(tops)
    tops = np.array([find(i) for i in range(len(ids))]) if (root != np.arange(len(ids))).any() else root
    edges = tops != np.arange(len(ids))
    return counts, ids[edges], ids[tops[edges]]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label", cell_rows: int = CELL_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row.

    Rows link when their labels are equal and their cosine reaches ``threshold``.  Vectors that are
    null, zero, or hold null or non-finite components, and rows without a label, link with nothing;
    so do vectors of different lengths.  ids are taken to be unique.
    """
    v = F.col(vector_col).cast("array<double>")
    whole = v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(F.col(label_col).isNotNull() & F.coalesce(whole, F.lit(False)), v).alias("v"), F.col(label_col).alias("label"))
    usable = rows.where("v is not null and id is not null").withColumn("d", F.size("v"))
    classes = staged(usable.groupBy("label", "d", "v").agg(F.min("id").alias("id"), F.count("*").alias("weight")), "vectors")

    cell_rows = max(cell_rows, classes.count() // MAX_PIVOTS)
    large = classes.groupBy("label", "d").agg(F.ceil(F.count("*") / cell_rows).alias("cells")).where("cells > 1")
    # At most 2 * MAX_PIVOTS pivots whatever the input: each stands for cell_rows vectors or half as many.
    spread = classes.join(large, ["label", "d"]).withColumn("cell", F.pmod(F.xxhash64("id"), F.col("cells")))
    pivots: dict = {}
    for p in spread.groupBy("label", "d", "cell").agg(F.min_by("v", F.xxhash64("id", F.lit(1))).alias("v")).orderBy("label", "d", "cell").toLocalIterator():
        pivots.setdefault((p["label"], p["d"]), []).append(p["v"])
    pivots = {k: _matrix(pa.array(p)) for k, p in pivots.items()}
    reach = 2 * float(np.sqrt(2 - 2 * threshold)) + 1e-9
    label_type = dict(classes.dtypes)["label"]

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, sizes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            take, cells, homes = [], [], []
            keys = {}
            for i, key in enumerate(zip(labels, sizes)):
                keys.setdefault(key, []).append(i)
            for key, at in keys.items():
                at = np.array(at)
                if key not in pivots:
                    take.append(at), cells.append(np.zeros(len(at), int)), homes.append(np.ones(len(at), bool))
                    continue
                own = _matrix(batch.column(2).take(pa.array(at)))
                far = np.sqrt(np.maximum(2 - 2 * own @ pivots[key].T, 0))
                row, cell = np.nonzero(far <= far.min(1, keepdims=True) + reach)
                take.append(at[row]), cells.append(cell), homes.append(far.argmin(1)[row] == cell)
            out = batch.take(pa.array(np.concatenate(take)))
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(np.concatenate(cells), pa.int32()), pa.array(np.concatenate(homes))],
                ["label", "d", "v", "id", "weight", "cell", "home"])

    celled = staged(classes.select("label", "d", "v", "id", "weight").mapInArrow(
        to_cells, f"label {label_type}, d int, v array<double>, id long, weight long, cell int, home boolean"), "cells")
    sizes = celled.groupBy("label", "d", "cell").agg(
        F.ceil(F.count_if("home") / BLOCK_ROWS).cast("int").alias("home_blocks"), F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("member_blocks"))
    blocked = celled.join(sizes, ["label", "d", "cell"]).where("home_blocks > 0")
    part = F.xxhash64("id", F.lit(2))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    as_home = blocked.where("home").withColumn("i", F.pmod(part, F.col("home_blocks")).cast("int")).withColumn("j", F.explode(every("member_blocks")))
    as_member = blocked.withColumn("j", F.pmod(part, F.col("member_blocks")).cast("int")).withColumn("i", F.explode(every("home_blocks")))
    unit = ["label", "d", "cell", "i", "j"]
    work = as_home.select(*unit, "id", "weight", "v", F.lit(True).alias("asks")).unionByName(as_member.select(*unit, "id", "weight", "v", F.lit(False).alias("asks")))

    def compare(table: pa.Table) -> pa.Table:
        asks = np.asarray(table["asks"])
        matrix, ids, weight = _matrix(table["v"].combine_chunks()), np.asarray(table["id"]), np.asarray(table["weight"])
        counts, a, b = _join_block(matrix[asks], matrix[~asks], ids[asks], ids[~asks], weight[~asks], threshold)
        found = counts > 0
        return pa.table({
            "a": np.concatenate([ids[asks][found], a]), "b": pa.array(np.concatenate([np.zeros(found.sum(), np.int64), b]), mask=np.arange(found.sum() + len(b)) < found.sum()),
            "links": np.concatenate([counts[found], np.zeros(len(a), np.int64)]),
        })

    found = staged(work.groupBy(*unit).applyInArrow(compare, "a long, b long, links long"), "links")
    links = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("b is not null"))
    grouped = classes.join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    grouped = grouped.join(smallest, "root").select("label", "d", "v", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    linked = usable.join(grouped, ["label", "d", "v"]).select("id", "n_links", "component_id")
    alone = rows.where("v is null or id is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
