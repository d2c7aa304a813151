"""Collocations: phrases whose words stand together more often than chance, with exact counts.

Texts are split into pieces at sentence marks, and pieces into words.  The steps:

1. Tasks number the words of blocks of text and keep the blocks as these numbers.
2. Word totals are summed over all blocks.  Words below the least count cannot be part of a phrase, so
   they end the suffixes that lead up to them; the others get a number for the whole corpus.
3. Every position gives a suffix of up to five numbers.  Equal suffixes of a block become one row
   with a weight.  Rows are routed by range of their leading words.
4. A task sorts pointers to its suffixes by multikey three-way quicksort: at each depth the rows are
   parted into less, equal and greater.  The weight of an equal part is the count of its phrase, and parts
   lighter than the least count are abandoned.  Only phrases at either end of a task's range can go on in
   the next one; those are reported whatever their weight and summed afterwards.
5. Each phrase meets the counts of its parts, once per place where it can be cut.
6. Shares of a language rank their phrases first, and only the best of every share are ranked together.

A hot leading word or pair spreads over several ranges like any other, and no task holds more than its
range.  Null text has no words, null language is ``und``, and repeated rows count again.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.staging import staged

LONGEST = 5
BLOCK_WORDS = 1 << 20
PART_SUFFIXES = 2 << 20
SLICE_BYTES = 1 << 22
SHARES = 32
#: Lower-cases A-Z, ends a piece at each of ``.,;:!?`` and line feed to carriage return, and makes a tab a space.
_MARKS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")

BLOCKS = "block long, lang string, words array<binary>, counts array<long>, codes binary"
SUFFIXES = "w12 long, w34 long, w5 int, weight long"


class _Numbers(dict):
    """Numbers words in the order they come up; the end of a piece, a byte that no text has, is 0."""

    def __init__(self):
        self[b"\xff"] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts of one language: their distinct words, how often each occurs, and the texts as word numbers."""
    schema = pa.schema([
        ("block", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64())), ("codes", pa.binary()),
    ])
    blocks, filling = itertools.count(TaskContext.get().partitionId() << 32), {}

    def close(lang: str) -> pa.RecordBatch:
        numbers, parts, _ = filling.pop(lang)
        codes = np.concatenate(parts)
        counts = np.bincount(codes, minlength=len(numbers))[1:]
        row = [[next(blocks)], [lang], [list(numbers)[1:]], [counts], [codes.tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(row, schema)], schema=schema)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data, start = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(_MARKS), 0
            while start < len(data):
                stop = data.find(b"\n", start + SLICE_BYTES) + 1 or len(data)
                words = filter(None, data[start:stop].replace(b"\n", b" \xff ").split(b" "))
                block = filling.setdefault(lang, [_Numbers(), [], 0])
                codes = np.fromiter(map(block[0].__getitem__, words), np.int32)
                block[1] += codes, np.zeros(1, np.int32)
                block[2] += len(codes)
                if block[2] >= BLOCK_WORDS:
                    yield close(lang)
                start = stop
    for lang in list(filling):
        yield close(lang)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct suffixes of each block that have at least two words, with their weights."""
    for batch in batches:
        for codes, known in zip(*(batch.column(i) for i in range(2))):
            codes = np.frombuffer(codes.as_buffer(), np.int32)
            number = np.zeros(int(codes.max()) + 1, np.int64)
            number[known.values.field(0).to_numpy() + 1] = known.values.field(1).to_numpy()
            word = np.concatenate([number[codes], np.zeros(LONGEST, np.int64)])
            at = np.flatnonzero((word[:-1] > 0) & (word[1:] > 0))
            words = [word[at], word[at + 1]]
            for depth in range(2, LONGEST):
                words.append(np.where(words[-1] > 0, word[at + depth], 0))
            keys = words[0] << 32 | words[1], words[2] << 32 | words[3], words[4]
            order = np.lexsort(keys[::-1])
            keys = [k[order] for k in keys]
            new = np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])])) if len(at) else at
            weight = np.diff(new, append=len(at))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(k[new]) for k in keys[:2]), pa.array(keys[2][new].astype(np.int32)), pa.array(weight)],
                ["w12", "w34", "w5", "weight"])


def heavy_prefixes(words: list[np.ndarray], weight: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Prefixes of two words or more that weigh at least ``least``, by multikey three-way quicksort of row pointers.

    ``words`` has one column per depth; 0 ends a row.
    """
    parts = [(np.arange(len(weight)), ())]
    while parts:
        rows, prefix = parts.pop()
        keys = words[len(prefix)][rows]
        pivot = keys[len(keys) // 2]
        for side in (rows[keys < pivot], rows[keys > pivot]):
            if weight[side].sum() >= least:
                parts.append((side, prefix))
        equal = rows[keys == pivot]
        if pivot and (total := int(weight[equal].sum())) >= least:
            found = (*prefix, int(pivot))
            if len(found) > 1:
                yield found, total
            if len(found) < len(words):
                parts.append((equal, found))


def _end_prefixes(words: list[np.ndarray], weight: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Prefixes of the first and the last suffix, whose other occurrences may lie in the neighbouring ranges."""
    for end in (np.min, np.max):
        rows, prefix = np.arange(len(weight)), ()
        for column in words:
            keys = column[rows]
            if not (word := int(end(keys))):
                break
            rows, prefix = rows[keys == word], (*prefix, word)
            if len(prefix) > 1:
                yield prefix, int(weight[rows].sum())


def _phrase_counter(least: int):
    """Counts the phrases of one range of suffixes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*([c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows))]
        if columns:
            w12, w34, w5, weight = columns
            words = [x.astype(np.int32) for x in (w12 >> 32, w12 & 0xFFFFFFFF, w34 >> 32, w34 & 0xFFFFFFFF, w5)]
            found = dict(heavy_prefixes(words, weight, least)) | dict(_end_prefixes(words, weight))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.list_(pa.int32())), pa.array(list(found.values()), pa.int64())], ["phrase", "a"])

    return counted


def shortlist(phrases: DataFrame, best: int, *order: Column) -> DataFrame:
    """The ``best`` phrases of each of the ``SHARES`` shares of a language, with all that tie with the last.

    The best phrases of the whole language are among them.
    """
    share = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(SHARES))).orderBy(*order)
    return phrases.withColumn("rank", F.rank().over(share)).where(F.col("rank") <= best).drop("rank")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100, cover_percent: int = 100,
                 best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to five words of each language.

    A phrase needs ``least`` occurrences ``a``.  Cut in two, its parts occur ``l`` and ``r`` times among ``n``
    words, and the cut scores ``floor(1000 * a * n / (l * r))``; the worst cut counts, the earliest of
    equals.  Phrases inside a longer one that has ``cover_percent`` of their occurrences are left out.
    Ranks go by score, then occurrences, then the phrase itself in byte order.
    """
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    blocks = staged(rows.mapInArrow(_number_words, BLOCKS), "phrase_blocks")
    in_block = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = staged(blocks.groupBy("lang").agg(F.sum(in_block).alias("n")), "phrase_sizes")

    # Frequent words of the whole corpus, numbered densely over the partitions that hold them.
    each = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "word"))
    each = each.select("block", "lang", "at", F.col("word.words").alias("word"), F.col("word.counts").alias("n"))
    frequent = each.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    frequent = staged(frequent.withColumn("row", F.monotonically_increasing_id()), "frequent_words")
    last, total = frequent.agg(F.max(F.shiftright("row", 33)), F.sum("f")).first()
    number = F.col("row").bitwiseAND((1 << 33) - 1) * ((last or 0) + 1) + F.shiftright("row", 33) + 1
    frequent = frequent.select("lang", "word", "f", number.cast("int").alias("number"))

    # Each block learns the numbers of its words and deals out its suffixes.
    known = each.join(frequent, ["lang", "word"]).groupBy("block").agg(F.collect_list(F.struct("at", "number")).alias("known"))
    suffixes = blocks.select("block", "codes").join(known, "block").select("codes", "known").mapInArrow(_suffixes, SUFFIXES)
    parts = max(1, (total or 0) // PART_SUFFIXES)
    counted = suffixes.repartitionByRange(parts, "w12", "w34", "w5").mapInArrow(_phrase_counter(least), "phrase array<int>, a long")
    phrases = staged(counted.groupBy("phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least), "phrase_counts")

    # Every phrase meets the counts of both parts of each cut; its first word tells its language.
    single = frequent.select(F.array("number").alias("phrase"), F.col("f").alias("a"), "lang")
    counts = phrases.withColumn("lang", F.lit(None).cast("string")).unionByName(single)
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.slice("phrase", F.lit(1), F.col("k"))).withColumn("rest", F.slice("phrase", F.col("k") + 1, F.lit(LONGEST)))
    cuts = cuts.join(counts.toDF("first", "l", "lang"), "first").join(counts.drop("lang").toDF("rest", "r"), "rest")
    scored = cuts.groupBy("phrase", "a").agg(F.max("lang").alias("lang"), F.collect_list(F.struct("k", "l", "r")).alias("cuts"))
    scored = scored.join(sizes, "lang")
    exact = "1000BD * CAST(a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(18, 0)) DIV (CAST(c.l AS DECIMAL(18, 0)) * CAST(c.r AS DECIMAL(18, 0)))"
    worst = F.expr(f"array_min(transform(cuts, c -> struct({exact} AS score, c.k, c.l, c.r)))")
    scored = scored.select("phrase", "lang", "a", "n", worst.alias("cut")).select("phrase", "lang", "a", "n", "cut.l", "cut.r", "cut.score")

    # A longer phrase covers the two that lack its first or last word; these cover shorter ones at least as well.
    longer = phrases.where(F.size("phrase") > 2)
    inner = F.array(F.slice("phrase", F.lit(1), F.size("phrase") - 1), F.slice("phrase", F.lit(2), F.size("phrase") - 1))
    covered = longer.select(F.explode(inner).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    free = scored.join(covered, "phrase", "left").where(F.coalesce(100 * F.col("longer") < cover_percent * F.col("a"), F.lit(True)))

    # Only phrases that can reach the ranks asked for are spelled out.
    order = [F.desc("score"), F.desc("a")]
    top = staged(shortlist(free.drop("longer"), best, *order), "best_phrases")
    spelled = top.select("phrase", F.posexplode("phrase").alias("at", "number")).join(frequent.select("number", "word"), "number")
    spelled = spelled.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("words"))
    spelled = spelled.select("phrase", F.array_join("words.word", " ").alias("spelled"))
    order.append(F.asc("spelled"))
    by_lang = Window.partitionBy("lang").orderBy(*order)
    ranked = shortlist(top.join(spelled, "phrase"), best, *order).withColumn("rank", F.row_number().over(by_lang)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), F.col("spelled").alias("phrase"), "a", "l", "r", "n", "score")
