"""Helpers shared by the operators: period tagging and calendar gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.time import closed_local_window, instant_prefilter, parse_date

Period = tuple  # (period id, start date, end date or None)


def as_periods(periods) -> list[tuple[str, object, object]]:
    out = []
    for p in periods:
        pid, start, end = p
        parse_date(start)
        if end is not None:
            parse_date(end)
        out.append((str(pid), start, end))
    if not out:
        raise ValueError("at least one period is needed")
    return out


def prefilter_periods(df: DataFrame, instant_col: str, periods) -> DataFrame:
    """Keep rows whose raw instant can lie in one of the closed local periods.

    A loose bound stated on the stored column, so it reaches the Parquet scan; the exact local
    test is applied later, after any aggregation that needs whole local intervals.
    """
    pre = None
    for _, s, e in as_periods(periods):
        c = instant_prefilter(instant_col, s, e)
        pre = c if pre is None else (pre | c)
    return df.where(pre)


def tag_periods(df: DataFrame, local_col: str, periods, instant_col: str | None = None) -> DataFrame:
    """Add a ``period`` column: one copy of a row for every closed local period that holds it.

    Periods may overlap, so a row can belong to several; rows in none are dropped.  When
    ``instant_col`` is given, a loose bound on the raw instant is added first so that the
    scan skips what no period can hold.
    """
    periods = as_periods(periods)
    if instant_col is not None:
        df = prefilter_periods(df, instant_col, periods)
    if len(periods) == 1:
        pid, s, e = periods[0]
        return df.where(closed_local_window(local_col, s, e)).withColumn("period", F.lit(pid))
    hits = F.array(*[F.when(closed_local_window(local_col, s, e), F.lit(pid)) for pid, s, e in periods])
    return df.withColumn("period", F.explode(F.filter(hits, lambda x: x.isNotNull())))


def fill_gaps(df: DataFrame, keys: Sequence[str], slot: str, step: str, defaults: dict[str, Column]) -> DataFrame:
    """Add the empty slots between each key's first and last slot.

    ``slot`` is a date or ``TIMESTAMP_NTZ`` column holding calendar slots ``step`` apart
    (an interval literal such as ``1 day`` or ``1 month``).  Each row looks ahead to the next
    slot of its key and emits itself followed by the empty slots up to it, in one window and
    one generator over the already aggregated rows: the input is neither scanned twice nor
    joined to a calendar.  New rows take ``defaults``; other columns are null.
    """
    w = Window.partitionBy(*keys).orderBy(slot)
    interval = F.expr(f"INTERVAL {step}")
    cur = F.col(slot)
    nxt = F.col("_next")
    gap = F.when(
        nxt.isNotNull() & (cur + interval < nxt), F.sequence(cur + interval, nxt - interval, interval)
    ).otherwise(F.array().cast(T.ArrayType(df.schema[slot].dataType)))
    slots = F.concat(F.array(cur), gap)
    exploded = df.withColumn("_next", F.lead(slot).over(w)).select(
        "*", F.posexplode(slots).alias("_pos", "_slot")
    )
    original = F.col("_pos") == 0
    cols = []
    for c in df.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c == slot:
            cols.append(F.col("_slot").alias(c))
        else:
            default = defaults.get(c, F.lit(None)).cast(df.schema[c].dataType)
            cols.append(F.when(original, F.col(c)).otherwise(default).alias(c))
    return exploded.select(*cols)
