"""Each document operator against a brute-force version on small made-up documents."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from gridspark.llm import jobs, language_model, licenses, mixing, pieces, quality, repeats, simhash, token_codes, token_counting
from gridspark.llm.words import count_words
from tests.llm.helpers import DOCS, components, documents, lower, words


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=str)


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_quality_measures_and_verdicts(spark):
    df, rows = documents(spark)

    def measures(text):
        w = words(text)
        grams = collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if grams[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    got = quality.clean_documents(df).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert ordered(got.collect()) == ordered((i, *measures(t)) for i, t in rows)
    prose = "The river rose in the night and the bridge was closed. "
    long = prose + "It opened again on Monday, when most of the water had gone down and the repairs were finished."
    cases = [long, long + "\nHome | About | News | Contact | Login", "word!! " * 40, "a | b | c | d | e | f | g | h | i | j | k", "short text."]
    cases = spark.createDataFrame([(i, t, "en", "s", len(t), 1, "x") for i, t in enumerate(cases)], DOCS)
    kept = {r.doc_id: r for r in quality.keep_good_documents(cases).collect()}
    assert set(kept) == {0, 1} and kept[0].text == kept[1].text == long and kept[1].n_chars == len(long)


def test_long_lines_need_a_sentence_mark_of_any_script(spark):
    marks = ".,…。！？।؟۔،։።፣။។"
    lines = [("word " * 35 + m, False) for m in marks] + [("well-known word's " * 20 + m, True) for m in ("", "•", "§", "-", "(x)", "»")]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(lines)], "i long, line string")
    got = {r.i: r.fails for r in df.select("i", quality.line_fails(F.col("line")).alias("fails")).collect()}
    assert got == {i: fails for i, (_, fails) in enumerate(lines)}


def test_simhash_groups(spark):
    df, rows = documents(spark)

    def fingerprint(text):
        w = words(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    fps = [fingerprint(t) for _, t in rows]
    near = [(a, b) for a in range(len(fps)) for b in range(a) if (fps[a] ^ fps[b]).bit_count() <= 4]
    groups = components(len(fps), near, [i for i, _ in rows])
    want = ordered((i, f - (1 << 64) if f >> 63 else f, g) for (i, _), f, g in zip(rows, fps, groups))
    assert ordered(simhash.near_duplicates(df).collect()) == want
    distinct = spark.createDataFrame([(f,) for f in {w[1] for w in want}], "fp long")
    for crowd in (64, 1):  # pairwise buckets and midpoints give the same components
        links = [(r.a, r.b) for r in simhash.links(distinct, crowd=crowd).collect()]
        assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)
        at = [w[1] for w in want]
        assert components(len(at), [(at.index(a), at.index(b)) for a, b in links] + [(i, at.index(f)) for i, f in enumerate(at)], [w[0] for w in want]) == [w[2] for w in want]


def test_covering_masks_hide_every_small_difference():
    masks = simhash.covering_masks(3)
    assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a in range(64) for b in range(a) for c in range(b))


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_repeated_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    df, rows = documents(spark)
    first = {}
    texts = [(math.inf if i is None else i, (t or "").encode()) for i, t in rows]
    for i, b in sorted(texts, key=lambda x: x[0]):
        for j in range(len(b) - 49):
            first.setdefault(b[j : j + 50], i)
    want = []
    for i, b in texts:
        gone = bytearray(len(b))
        for j in range(len(b) - 49):
            if first[b[j : j + 50]] < i:
                gone[j : j + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(b, gone) if not g)
        want.append((None if i == math.inf else i, len(b), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    assert ordered(repeats.remove_repeats(df).collect()) == ordered(want)


@pytest.mark.parametrize("shared", [True, False])
def test_common_passage_does_not_crowd_one_mark(spark, monkeypatch, shared):
    monkeypatch.setattr(repeats, "CROWD", 1 << 13)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    r = random.Random(1)
    around = lambda: "".join(r.choice("abcdefgh ") for _ in range(80))
    passage = around()
    texts = [around() + (passage if shared else "on and on " * (i % 50 + 10)) + around() for i in range(1500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    block = repeats.Block(df.toArrow())

    def most(crowded):
        """The largest number of strings in distinct segments under one mark."""
        mark, start, count, _ = block.segments(crowded)
        found = {(m, block.text[s : s + n + repeats.LENGTH - 1]): n for m, s, n in zip(mark.tolist(), start.tolist(), count.tolist())}
        strings = collections.Counter()
        for (m, _), n in found.items():
            strings[m] += n
        return max(strings.values())

    assert most(None) >= repeats.CROWD > most(repeats.crowded_marks(df))


def test_mixing_targets_and_reruns(spark):
    df, _ = documents(spark)
    placed = mixing.place_documents(df, count_words(F.col("text")))
    rows = placed.select("doc_id", "source", "__mix.*").collect()
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * len(r.positions)
        target[r.source] = r.target
        assert len(r.positions) <= 3 and list(r.positions) == sorted(r.positions) and all(0 <= p <= 1 for p in r.positions)
    assert math.isclose(sum(target.values()), sum(sizes.values()))
    largest = max(r["size"] for r in rows)
    assert all(target[s] <= 3 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= largest for s in sizes)
    assert ordered(placed.select("doc_id", "__mix").collect()) == ordered(placed.select("doc_id", "__mix").collect())
    assert mixing.training_order(placed).columns == df.columns


def test_training_order_outlives_several_files(spark, scratch):
    """Later files are the larger ones, which Spark reads first."""
    import corpus_pipeline

    tokenizer("piece_bpe_32k.model")
    rows = [(i, f"{i} " * 40, "en", f"s{i % 3}", 1, 1, "x") for i in range(400)]
    placed = mixing.place_documents(spark.createDataFrame(rows, DOCS), count_words(F.col("text")))
    want = [i for _, i in sorted((p, r.doc_id) for r in placed.select("doc_id", "__mix.positions").collect() for p in r.positions)]
    ordered_docs = mixing.training_order(placed).toPandas()
    assert ordered_docs.doc_id.tolist() == want
    cuts = [0, 5, 20, 60, 150, len(want)]
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        ordered_docs[a:b].to_parquet(f"{scratch}/part-{n:05d}-made.parquet")
    got = corpus_pipeline.encode(spark, spark.read.parquet(scratch), "").collect()
    assert [r.doc_id for r in sorted(got, key=lambda r: r.position)] == want
    assert sorted(r.position for r in got) == list(range(len(want)))


def test_mixing_reshares_what_capped_sources_leave(spark):
    sizes = {"a": 10, "b": 1000, "c": 20, "d": 0}
    totals = spark.createDataFrame(list(sizes.items()), f"{mixing.SOURCE} string, source_size long")
    got = {r[0]: r.target for r in mixing.source_targets(mixing.rising_and_falling_weights(totals)).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(940.0), "c": 60.0, "d": 0.0}


def test_language_model_matches_counts(spark):
    df, rows = documents(spark)
    texts = [(i, [*words(lower(t)), "\n"]) for i, t in rows]
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    one, two, context = collections.Counter(), collections.Counter(), collections.Counter()
    for i, w in texts:
        if not held[i]:
            one.update(w), two.update(zip(["\r", *w], w)), context.update(["\r", *w[:-1]])
    n, total, k = sum(one.values()), sum(one.values()) + len(one) + 1, language_model.STRENGTH
    got = {r.doc_id: r for r in language_model.score_documents(df).collect()}
    for i, w in texts:
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(w), sum(one[x] > 0 for x in w), n)
        assert math.isclose(r.base_score, sum(math.log10((one[x] + 1) / total) for x in w))
        assert math.isclose(r.score, sum(math.log10((two[p, x] + k * (one[x] + 1) / total) / (context[p] + k)) for p, x in zip(["\r", *w], w)))


def test_license_phrases_and_templates(spark):
    texts = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0", "CC BY-NC", "the mit press under license", None,
             "Licensed under the GNU General Public License, either version 3 of the License, or (at your option) any later version", "under the mit license under the mit license"]
    df = spark.createDataFrame([(i, t, "", "", 0, 1, "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) for r in licenses.scan_licenses(df).collect()}
    assert got == {0: (1, 1, 1, "mit", "mit", 0.75), 1: (1, 3, 3, "apache-2", "apache-2", 0.75), 2: (1, 0, 0, "cc-by-nc", "cc-by-nc", 0.5), 3: (0, None, None, "", "", 0.0),
                   4: (0, None, None, "", "", 0.0), 5: (0, None, None, "", "gpl-3", 0.75), 6: (2, 0, 4, "mit", "mit", 0.5)}
    a = licenses.Automaton("one [two <2>] three")
    assert a.matches(b"x one two y z three".split()) and a.matches(b"one three".split()) and not a.matches(b"one two a b c three".split())


def test_only_whole_licenses_are_certain(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    long = {name.removesuffix(".txt"): open(os.path.join(folder, name), encoding="utf-8").read() for name in os.listdir(folder)}
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the “Software”), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
        to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software. THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    cases = [("mit", mit, 1.0), ("mit", mit.replace("all copies", "all free copies"), 0.5), *((label, text, 1.0) for label, text in long.items())]
    cases.append(("agpl-3", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3", 0.75))
    df = spark.createDataFrame([(i, t) for i, (_, t, _) in enumerate(cases)], "doc_id long, text string")
    for r in licenses.scan_licenses(df).collect():
        assert cases[r.doc_id][0] in r.labels.split(",") and r.score == cases[r.doc_id][2]


def test_token_codes_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    path, (df, rows) = tokenizer("word_bpe_49k.json"), documents(spark)
    plain, at, want = Tokenizer.from_file(path), 0, []
    for i, t in sorted(rows, key=lambda x: (-1 if x[0] is None else x[0], x[1] or "")):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 1]
        want.append((i, at, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))))
        at += len(ids)
    token_codes.write_token_codes(df, f"{scratch}/codes", path, end_id=1)
    assert ordered(token_codes.read_documents(spark, f"{scratch}/codes").collect()) == ordered(want)


def test_words_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    r = random.Random(4)
    letters = [c for c in map(chr, [*range(0x80, 0x400), *range(0x1E00, 0x1F00)]) if c.isalpha()]
    # Made-up words: letters of many alphabets, some of which gain or join a combining mark, before all kinds of marks.
    words = ["Alİ.", "İ", "aİb,", "h\u0331", "H\u0331.", "e\u0301", "ΟΔΟΣ.", "it's", "'s", "x1.", "(a)", "--", "\u212a.", "日本.", "\x1c"]
    words += ["".join(r.choices(letters, k=r.randrange(1, 6))) + r.choice(["", ".", ",\"", "a", "'"]) for _ in range(3000)]
    texts = [None, "", " ", *words, " ".join(words), "\t" + "\u00a0 ".join(words) + "\n"]
    want = [found.ids for found in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoder = token_codes.WordEncoder(path)
    assert encoder.plain_below == "\u0300"
    for start in (0, 1):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string())[start:])] == want[start:]


def test_words_of_western_alphabets_take_the_short_way(monkeypatch):
    encoder = token_codes.WordEncoder(tokenizer("word_bpe_49k.json"))
    monkeypatch.setattr(encoder, "_whole", lambda words: pytest.fail(f"whole course for {words}"))
    assert all(len(ids) for ids in encoder.encode(pa.array(["Équation größer", "señor Ärger word"])))


def test_token_counts_follow_edits(spark):
    path, (df, rows) = tokenizer("byte_bpe_50k.tiktoken"), documents(spark)
    count = lambda t: len(token_counting.load_encoding(path).encode_ordinary(t or ""))
    encode = token_counting.load_encoding(path).encode_ordinary
    counted = token_counting.count_tokens(df, path)
    assert ordered((r.doc_id, r.tokens[1]) for r in counted.collect()) == ordered((i, len(encode(t or ""))) for i, t in rows)
    for r in token_counting.apply_edits(counted, path, token_counting.redactions).collect():
        assert r.tokens[1] == len(encode(r.text)) and r.chars[1] == len(r.text)
    assert count("") == 0


def test_edits_of_shared_leaves_are_encoded_once():
    """Random edits, many to a leaf, against counting the edited text afresh; edited counts can be edited again."""
    encode = token_counting.load_encoding(tokenizer("byte_bpe_50k.tiktoken")).encode_ordinary
    count, r = lambda t: len(encode(t)), random.Random(4)
    for _ in range(150):
        text = "".join(r.choice(["word ", "it's", "\n", "  ", "x.", " 12", "é,", "-"]) for _ in range(r.randrange(3000)))
        parts = token_counting.leaves(text, 40)
        chars, tokens = token_counting.build(list(map(len, parts))), token_counting.build(list(map(count, parts)))
        for _ in range(2):
            cuts = sorted(r.randint(0, len(text)) for _ in range(2 * r.choice([0, 1, 3, 60])))
            edits = [{"start": a, "end": b, "text": r.choice(["", "", " ", "new", "\n a"])} for a, b in zip(cuts[::2], cuts[1::2])]
            want = text
            for e in reversed(edits):
                want = want[: e["start"]] + e["text"] + want[e["end"] :]
            text, encoded = token_counting.edit(text, chars, tokens, edits, count)
            assert (text, chars[1], tokens[1]) == (want, len(want), count(want)) and encoded <= len(want)


def test_sentence_pieces_match_the_library(spark):
    import sentencepiece

    path, (df, rows) = tokenizer("piece_bpe_32k.model"), documents(spark, 20)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = pieces.decode_documents(pieces.encode_documents(df, path), path).collect()
    assert ordered((r.doc_id, r.ids, r.decoded) for r in got) == ordered((i, library.encode(t or ""), t or "") for i, t in rows)


def test_long_words_match_the_library():
    """Text without spaces, made up for the test."""
    import sentencepiece

    path, r = tokenizer("piece_bpe_32k.model"), random.Random(3)
    library, table = sentencepiece.SentencePieceProcessor(model_file=path), pieces.read_pieces(path)
    alphabets = ["ACGT", "abcdefghijklmnopqrstuvwxyz", "的一是不了人我在有他这为之大来以个中上们", "のをにはがでとアイウエオ。、", "=", "a", "theandingion/.-_%20", "กขคงจฉชซ"]
    words = [" " + "".join(r.choice(a) for _ in range(n)) for a in alphabets for n in (65, 300, 5000)] + [" " + "ACGT" * 20000, "   " + "x" * 90]
    for word, found in zip(words, table.encode_long(words)):
        assert np.frombuffer(found, "<i4").tolist() == library.encode(word[1:])


def test_piece_job_returns_decoded_text(spark, scratch):
    path, (df, rows) = tokenizer("piece_bpe_32k.model"), documents(spark, 20)
    df.write.parquet(f"{scratch}/documents.parquet")
    got = jobs.sentence_pieces(spark, scratch, path).select("doc_id", "decoded").collect()
    assert ordered(got) == ordered((i, t or "") for i, t in rows)


def test_best_path_of_unigram_pieces():
    """Against every way to cut a word, with a small piece table made up for the test."""
    scores = {" ": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, " a": -3.3, "ba": -4.0, "aba": -4.7, " ab": -6.0, "bb": -5.5}
    ids = {p: 300 + i for i, p in enumerate(scores)}
    table = pieces.PieceTable([(p, ids[p], s) for p, s in scores.items()], 3, merges=False)
    unknown = min(scores.values()) - 10

    def cuts(word):
        yield from ([[word[:n], *rest] for n in range(1, len(word) + 1) for rest in cuts(word[n:])] if word else [[]])

    tried = [" " + "".join(w) for n in range(6) for w in itertools.product("abé", repeat=n)]
    for word, found in zip(tried, table.encode(tried)):
        total = lambda path: sum(scores.get(p, unknown if len(p) == 1 else -math.inf) for p in path)
        best = max(map(total, cuts(word)))
        good = [[i for p in path for i in ([ids[p]] if p in ids else [3 + b for b in p.encode()])] for path in cuts(word) if math.isclose(total(path), best)]
        assert np.frombuffer(found, "<i4").tolist() in good


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    results = [quality.clean_documents(empty), simhash.near_duplicates(empty), repeats.remove_repeats(empty),
               mixing.place_documents(empty, count_words(F.col("text"))), language_model.score_documents(empty), licenses.scan_licenses(empty)]
    assert [r.count() for r in results] == [0] * len(results)
    assert pieces.encode_documents(empty, tokenizer("piece_bpe_32k.model")).count() == 0
