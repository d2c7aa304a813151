"""What every operator here means by a word, as Spark expressions and as Python helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space; other space characters belong to words.
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def count_words(text: Column) -> Column:
    """Number of words (null text: 0)."""
    return F.size(words_of(text)).cast("long")


def select_once(df: DataFrame, *columns) -> DataFrame:
    """``df.select(*columns)`` whose expressions later filters cannot be merged into.

    Spark moves a filter below a projection by copying the expressions it names.  For columns built
    with array functions that copy would be evaluated again for every array element.  Filters do
    not pass a generator, so the columns are made by one that yields a single row.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words with A-Z in lower case (``bytes`` methods touch ASCII only); null text has none."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []
