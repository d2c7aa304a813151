"""Value cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c) -> Column:
    """NaN becomes null so that aggregates skip it, as missing values should be."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b``; null when ``b`` is null or zero."""
    return F.when(b != 0, a / b)


def sum_skip_null(*cols: Column) -> Column:
    """Row-wise sum that counts a missing value as zero."""
    out = F.lit(0.0)
    for c in cols:
        out = out + F.coalesce(c, F.lit(0.0))
    return out


def pct_change(ref: Column, curr: Column) -> Column:
    """``100 * (curr - ref) / ref``; a negative reference flips the sign; null when ``ref`` is 0 or null."""
    return F.when(ref != 0, F.lit(100.0) * (curr - ref) / ref)
