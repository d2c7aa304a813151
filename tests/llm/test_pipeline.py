"""The corpus pipeline from documents to ids: what each stage keeps, and columns with clashing names."""

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages_keep_what_they_should(spark):
    r = random.Random(3)
    words = ["".join(r.choice("abcdefgh") for _ in range(r.randint(3, 8))) for _ in range(500)]
    texts = [". ".join(" ".join(r.choice(words) for _ in range(12)) for _ in range(8)) + "." for _ in range(30)]
    shared = " ".join(r.choice(words) for _ in range(70)) + "."
    texts[4], texts[9] = f"{texts[4]} {shared}", f"{texts[9]} {shared}"
    texts += [texts[0], texts[1], "too short."]
    rows = [(i, t, "en", f"s{i % 3}", len(t), 99, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, position int, block string")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, ""), name.replace(" ", "_"))
        seen[name] = docs
    good = {r.doc_id for r in seen["quality rules"].collect()}
    assert good == set(range(32))
    assert {r.doc_id for r in seen["near duplicates"].collect()} == set(range(30))
    kept = {r.doc_id: r.text for r in seen["repeated passages"].collect()}
    assert shared[5:-5] in kept[4] and shared[5:-5] not in kept[9] and all(kept[i] == texts[i] for i in range(30) if i != 9)
    mixed, ids = seen["mix sources"].collect(), docs.collect()
    assert docs.columns == ["doc_id", "ids", "position"]
    assert sorted(r.position for r in ids) == list(range(len(mixed)))
    assert sorted(r.doc_id for r in ids) == sorted(r.doc_id for r in mixed)


def test_empty_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
