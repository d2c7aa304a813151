"""The vector range join against all pairs, with small cells and blocks so that every split is used."""

import math
import random

import pytest

from gridspark.llm import vectors
from tests.llm.helpers import components


@pytest.mark.parametrize("cell_rows, block_rows", [(2048, 8192), (25, 16)])
def test_links_and_groups(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    r, rows = random.Random(2), []
    for c in range(25):
        center = [r.gauss(0, 1) for _ in range(8)]
        rows += [(len(rows) + i, [x + r.gauss(0, 0.25) for x in center], c % 2) for i in range(r.randint(1, 12))]
    n = len(rows)
    rows += [(n + i, rows[5][1], rows[5][2]) for i in range(9)]
    rows += [(n + 9, None, 1), (n + 10, [0.0] * 8, 1), (n + 11, [math.nan] * 8, 1), (n + 12, [None] * 8, 1), (n + 13, rows[5][1], None), (n + 14, [math.inf] * 8, 1)]

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(x * x for x in b))

    usable = [i for i, v, label in rows[: n + 9]]
    pairs = [(a, b) for a in usable for b in usable if a != b and rows[a][2] == rows[b][2] and cosine(rows[a][1], rows[b][1]) >= 0.93]
    groups = components(len(rows), pairs, list(range(len(rows))))
    want = [(i, sum(a == i for a, _ in pairs), groups[i], groups[i] == i) for i in range(len(rows))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, vectors.near_duplicate_vectors(df, cell_rows=cell_rows).collect())) == want
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0
