"""Builders of small raw tables for tests."""

from __future__ import annotations

import datetime as dt

from gridspark.sources.tables import RAW_SCHEMAS

UTC = dt.timezone.utc


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def lmp_rows(spark, rows):
    """rows: (node, market_run_id, start instant, lmp[, congestion_price])."""
    out = []
    for r in rows:
        node, run, start, price = r[:4]
        cong = r[4] if len(r) > 4 else 0.0
        step = dt.timedelta(hours=1) if run == "DAM" else dt.timedelta(minutes=5)
        out.append((start, start + step, start.date(), 1, 0, node, run, price, price, cong, 0.0, "$/MWh"))
    return spark.createDataFrame(out, RAW_SCHEMAS["lmp"])


def pacific_hours(day: dt.date, values, node="N1", run="DAM", start_hour=0):
    """Hourly rows of one Pacific day in winter (UTC-8) starting at ``start_hour``."""
    base = dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(hours=8 + start_hour)
    return [(node, run, base + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
