"""Phrase counts, scores and ranks against plain Python on made-up texts."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.llm import phrases
from tests.llm.helpers import lower


def brute_force(rows, least, cover_percent, best):
    f, n = collections.Counter(), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            f.update((lang or "und", *w[i:j]) for i in range(len(w)) for j in range(i + 1, min(len(w), i + 5) + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    covered = {}
    for (lang, *p), a in found.items():
        for i in range(len(p)):
            for j in range(i + 1, len(p) + 1):
                if j - i < len(p):
                    covered[lang, *p[i:j]] = max(a, covered.get((lang, *p[i:j]), 0))
    out = collections.defaultdict(list)
    for (lang, *p), a in found.items():
        if 100 * covered.get((lang, *p), 0) >= cover_percent * a:
            continue
        cuts = [(f[lang, *p[:k]], f[lang, *p[k:]]) for k in range(1, len(p))]
        score, _, left, right = min((1000 * a * n[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        out[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return sorted(
        (lang, rank, p.decode(), -a, left, right, n[lang], -score)
        for lang, rows in out.items() for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:best], 1))


@pytest.mark.parametrize("block, part, best, cover", [(1 << 20, 1 << 20, 2000, 100), (300, 200, 25, 60)])
def test_collocations(spark, monkeypatch, block, part, best, cover):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "PART_SUFFIXES", part)
    monkeypatch.setattr(phrases, "SLICE_BYTES", block)
    r = random.Random(5)
    common = ["The", "of", "é", "new", "york", "City", "\x1c", "a"]
    rows = []
    for i in range(300):
        words = [r.choice(common) if r.random() < 0.8 else f"w{r.randrange(400)}" for _ in range(r.randrange(60))]
        words = " ".join(words).replace("new", "New York", 2).replace("of a", "of a.\t ").replace("é é", "é,é\x0b")
        rows.append((r.choice(["en", "en", "fr", None]), words))
    rows += [("en", None), ("en", ""), ("xx", "rare words only"), ("en", " .. "), ("fr", "the same again " * 500)]
    df = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, a int, phrase string").repartition(4)
    got = phrases.collocations(df, least=12, cover_percent=cover, best=best).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 12, cover, best)
    assert phrases.collocations(df.limit(0)).collect() == []


def test_quicksort_finds_every_heavy_prefix():
    r = np.random.default_rng(3)
    words = [r.integers(1, 6, 3000) for _ in range(2)]
    words.append(np.where(words[1] > 2, r.integers(0, 9, 3000), 0))
    weight = r.integers(1, 5, 3000)
    want = collections.Counter()
    for *row, n in zip(*words, weight):
        for depth in (2, 3):
            if all(row[:depth]):
                want[tuple(map(int, row[:depth]))] += int(n)
    assert dict(phrases.heavy_prefixes(words, weight, 90)) == {p: n for p, n in want.items() if n >= 90}


def test_few_phrases_of_a_language_are_ranked_together(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARES", 4)
    rows = [(lang, [i, i + 1], i * 7919 % 3001) for lang, n in (("en", 3000), ("fr", 6)) for i in range(n)]
    df = spark.createDataFrame(rows, "lang string, phrase array<int>, score long")
    got = [(r.lang, r.phrase, r.score) for r in phrases.shortlist(df, 10, F.desc("score")).collect()]
    assert len([r for r in got if r[0] == "en"]) == 40
    for lang in ("en", "fr"):
        best = sorted((r for r in rows if r[0] == lang), key=lambda r: -r[2])[:10]
        assert sorted((r for r in got if r[0] == lang), key=lambda r: -r[2])[:10] == best


def test_ties_at_the_last_rank_go_by_spelling(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARES", 3)
    rows = [("en", f"left{i} right{i}.") for i in range(200) for _ in range(5)]
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=5, best=20).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 5, 100, 20)
