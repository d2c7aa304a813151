"""Nearest-neighbour votes against a plain search, and accuracy on labels held out from learning."""

import numpy as np
from pyspark.sql import functions as F

from gridspark.llm import jobs, quality_classifier
from tests.llm.helpers import documents


def test_held_out_accuracy(spark, sf_dir):
    rows = jobs.quality_scores(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    n, right, low, found = rows.join(labels, "doc_id").where("held_out").agg(
        F.count("*"), F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.sum(1 - F.col("quality")),
        F.sum((1 - F.col("quality")) * (1 - F.col("predicted")))).first()
    assert n > 100 and right >= 0.97 and found >= 0.85 * low
    assert rows.count() == spark.read.parquet(f"{sf_dir}/documents.parquet").count()


def test_votes_equal_a_plain_search(spark):
    df, rows = documents(spark)
    labels = [(i, i % 2) for i in range(0, 90, 3)] + [(3, 0), (3, 1), (5, None), (6, 7), (None, 1), (9999, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, good int")
    model = quality_classifier.fit(df, labels, "good")
    assert len(model.labels) == 30 and model.labels.sum() == 14
    got = quality_classifier.score(df, model).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in rows)
    texts = dict(rows)
    for row in got:
        if row.doc_id is not None:
            vector = model.vectors(quality_classifier.term_counts(texts[row.doc_id])[None])[0]
            votes = sorted(((float(np.dot(vector, e)), y) for e, y in zip(model.examples, model.labels)), reverse=True)
            votes = [(c, y) for c, y in votes if c >= max(votes[14][0] - 1e-6, 1e-6)]
            # Without a similar example, the share of label 1 among the examples is the score.
            want = sum(c * y for c, y in votes) / sum(c for c, _ in votes) if votes else 14 / 30
            assert abs(row.score - want) < 1e-3


def test_no_examples_and_no_documents(spark):
    df, rows = documents(spark, n=20)
    nothing = spark.createDataFrame([], "doc_id long, good int")
    model = quality_classifier.fit(df, nothing, "good")
    assert {r.score for r in quality_classifier.score(df, model).collect()} == {0.5}
    assert quality_classifier.score(df.limit(0), model).count() == 0


def test_long_texts_are_read_whole(monkeypatch):
    text = "One two two three. " * 50
    whole = quality_classifier.term_counts(text)
    monkeypatch.setattr(quality_classifier, "PIECE_BYTES", 95)
    assert np.array_equal(whole > 0, quality_classifier.term_counts(text) > 0)
