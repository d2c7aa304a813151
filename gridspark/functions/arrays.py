"""Reducers over one day's observations.

A day of one price series is small and bounded by the calendar (at most 25 hourly or 300
five-minute intervals), so it is gathered into an array per key and day and reduced with
Spark's higher-order functions, which run in the JVM.  The array holds
``struct(ts_utc, lmp)`` entries; sorting it orders the day by time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def values_of(obs, field: str = "lmp") -> Column:
    return F.transform(_col(obs), lambda o: o[field])


def non_null_values(obs, field: str = "lmp") -> Column:
    return F.filter(values_of(obs, field), lambda v: v.isNotNull())


def count_where(obs, pred) -> Column:
    return F.size(F.filter(_col(obs), pred)).cast("long")


def top_bottom_spread(obs, n: int, field: str = "lmp") -> Column:
    """Sum of the ``n`` largest values minus the sum of the ``n`` smallest.

    0 when the day has ``n`` rows or fewer; null when any value is null.
    """
    if n < 1:
        raise ValueError("the number of top and bottom values must be at least 1")
    obs = _col(obs)
    total = F.size(obs)
    present = F.array_sort(non_null_values(obs, field))
    top = F.slice(present, -n, n)
    bottom = F.slice(present, 1, n)
    return (
        F.when(F.size(present) < total, F.lit(None).cast("double"))
        .when(total <= n, F.lit(0.0))
        .otherwise(array_sum(top) - array_sum(bottom))
    )


def longest_negative_run(obs, field: str = "lmp") -> Column:
    """Largest number of consecutive entries (in array order) whose value is below 0.

    Zero, positive and null values end a run; the array is one day, so the day boundary
    ends it too.
    """
    init = F.struct(F.lit(0).cast("long").alias("cur"), F.lit(0).cast("long").alias("best"))

    def step(acc, o):
        neg = F.coalesce(o[field] < 0, F.lit(False))
        cur = F.when(neg, acc["cur"] + 1).otherwise(F.lit(0).cast("long"))
        return F.struct(cur.alias("cur"), F.greatest(acc["best"], cur).alias("best"))

    return F.aggregate(_col(obs), init, step, lambda acc: acc["best"])


def negative_sum(obs, field: str = "lmp") -> Column:
    return array_sum(F.filter(non_null_values(obs, field), lambda v: v < 0))


def mean_of(values: Column) -> Column:
    """Mean of an array of non-null doubles; null when empty."""
    return F.when(F.size(values) > 0, array_sum(values) / F.size(values))
