"""Line-first cleaning: judge each line, drop the bad ones, then judge what is left of the document.

A line fails when it looks like something other than prose:

* punctuation: symbols in place of words, one exclamation after another, or a long line without
  any sentence mark;
* navigation: a menu of short items between bars;
* boilerplate: notices that sites repeat on every page.

Lines without a word are layout and never fail.  A document is rejected when its failed lines held
more than ``max_lost`` of its words, or when it is too short or repeats itself (the base checks).

Everything is a Spark expression over one row, so a document never leaves its task and no row
depends on another: no shuffle, no skew.  Null texts count as empty; they fail the length check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.words import WORD, count_words, select_once, words_of

#: Notices without content of their own, matched in any case.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of service", "terms of use",
    "enable javascript", "javascript is disabled", "subscribe to our newsletter", "click here",
    "sign up now", "skip to content", "back to top", "lorem ipsum",
)
SYMBOLS = r"[#*$%&|<>]"
#: Marks that end or divide sentences: the ASCII ones, and in other scripts all punctuation but brackets, quotes, dashes,
#: bullets and reference signs.  Hyphens and apostrophes stand inside words and tell nothing.
SENTENCE_MARKS = r"[.!?;:,[\p{Po}&&[^\x00-\x7F§¶·•‣†‡‰‱′″‴‵‶‷※⁂＃％＆＊＠／＼＂＇]]]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5


def line_fails(line: Column) -> Column:
    """Whether one line with words breaks the punctuation, navigation or boilerplate rule."""
    words = count_words(line)

    def count(pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern))

    # Each rule first looks for its mark, so clean prose is scanned but never counted.
    symbols = line.rlike(SYMBOLS) & (count(SYMBOLS) * 5 > words * 2)
    shouts = line.rlike("!!") & (count("!!") * 5 > words * 2)
    unpunctuated = ~line.rlike(SENTENCE_MARKS) & (words >= 30)
    menu = line.rlike(r"[|»•]") & (count(r"[|»•]") * 5 >= words)
    notice = (F.length(line) <= 100) & line.rlike("(?i)" + "|".join(BOILERPLATE))
    return symbols | shouts | unpunctuated | menu | notice


def _equal_neighbours(ordered: Column, key) -> Column:
    """Elements of a sorted array whose key equals that of the element before or behind them."""
    return F.filter(
        ordered,
        lambda x, j: F.coalesce(key(x) == key(F.get(ordered, j + 1)), F.lit(False))
        | F.coalesce(key(x) == key(F.get(ordered, j - 1)), F.lit(False)),
    )


def with_text_measures(df: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text column.

    Repeated windows are found by sorting (33 bits of hash, position) numbers, then confirmed by
    comparing the words themselves, so a hash collision never counts.
    """
    p = prefix
    t = F.coalesce(F.col(text), F.lit(""))
    words, rough, close = f"{p}__words", f"{p}__rough", f"{p}__close"
    df = df.withColumn(words, words_of(t))
    w = F.col(words)
    windows = F.when(F.size(w) >= WINDOW, F.sequence(F.lit(0), F.size(w) - WINDOW)).otherwise(
        F.array().cast("array<int>")
    )
    position = F.lit(0x7FFFFFFF).cast("long")
    df = df.withColumn(
        rough,
        F.sort_array(
            F.transform(
                windows,
                lambda i: F.shiftleft(F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))), 31).bitwiseOR(i.cast("long")),
            )
        ),
    )
    candidates = F.transform(
        _equal_neighbours(F.col(rough), lambda x: F.shiftright(x, 31)), lambda x: x.bitwiseAND(position).cast("int")
    )
    df = df.withColumn(
        close,
        F.sort_array(
            F.transform(candidates, lambda i: F.struct(F.array_join(F.slice(w, i + 1, WINDOW), " ").alias("g"), i.alias("i")))
        ),
    )
    repeated = F.sort_array(F.transform(_equal_neighbours(F.col(close), lambda x: x["g"]), lambda x: x["i"]))
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    lines = f"{p}__lines"
    df = df.withColumn(lines, F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD)))
    return df.select(
        "*",
        F.size(w).cast("long").alias(f"{p}n_words"),
        F.length(F.array_join(w, "")).cast("long").alias(f"{p}word_chars"),
        F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("long").alias(f"{p}n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias(f"{p}n_dup_lines"),
        covered.cast("long").alias(f"{p}n_repeat_words"),
    ).drop(words, rough, close, lines)


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost: float = 0.3,
                    carry: bool = False) -> DataFrame:
    """One row per document: its measures, the verdict and the text without failed lines.

    Columns: the id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    lost_words (words of failed lines) and clean_text.  Other columns of ``docs`` are not read, unless ``carry`` asks for the
    whole row as a struct ``row``.
    """
    row = [F.struct(*docs.columns).alias("row")] if carry else []
    df = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *row)
    df = with_text_measures(df, "text")
    judged = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda x: F.struct(x.alias("line"), (x.rlike(WORD) & line_fails(x)).alias("fails")),
    )
    df = df.withColumn("lines", judged)
    failing = F.filter("lines", lambda x: x["fails"])
    df = df.withColumn("lost_words", F.aggregate(failing, F.lit(0).cast("long"), lambda n, x: n + count_words(x["line"])))
    clean = F.array_join(F.transform(F.filter("lines", lambda x: ~x["fails"]), lambda x: x["line"]), "\n")
    df = df.withColumn("clean_text", F.when(F.col("lost_words") > 0, clean).otherwise(F.col("text")))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    df = df.withColumn("base_failed", failed)
    return select_once(
        df,
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("lost_words") <= F.col("n_words") * max_lost)).alias("kept"),
        "lost_words", "clean_text", *(["row"] if carry else []),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected documents and failed lines; ``n_chars``, where there is one, follows the text."""
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    kept = clean_documents(docs, carry=True).where("kept")
    return kept.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
