"""Time handling.

Raw instants are Spark ``TIMESTAMP`` values.  Reports work in the market's wall clock
(Pacific, with daylight saving), held as ``TIMESTAMP_NTZ``.  Every conversion here is
independent of ``spark.sql.session.timeZone``: instants are turned into UTC wall-clock
values through their epoch microseconds, never through a cast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_TZ = "America/Los_Angeles"

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(value) -> _dt.date:
    """Accept a ``date``, a ``datetime`` or ISO text ``YYYY-MM-DD``; reject anything else."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if isinstance(value, str):
        return _dt.date.fromisoformat(value.strip()[:10])
    raise TypeError(f"not a date: {value!r}")


def utc_wall_clock(ts) -> Column:
    """UTC wall-clock time of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_NTZ_EPOCH))


def market_time(ts, tz: str = MARKET_TZ) -> Column:
    """Wall-clock time of an instant in the market's zone (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC (time and zone dropped)."""
    return F.to_date(utc_wall_clock(ts))


def strip_offset(text) -> Column:
    """Wall clock written in ISO text such as ``2024-11-03T01:05:00-08:00``, offset dropped, not converted."""
    return F.to_timestamp_ntz(F.substring(_col(text), 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))


def hour_start(ntz) -> Column:
    """Start of the wall-clock hour of a ``TIMESTAMP_NTZ`` value (no zone involved)."""
    t = _col(ntz)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def utc_hour_start(ts) -> Column:
    """Instant truncated to its UTC hour, computed on epoch microseconds."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def period_end(d, freq: str) -> Column:
    """Last day of the calendar month or quarter holding date ``d``."""
    d = _col(d)
    if freq == "month":
        return F.last_day(d)
    if freq == "quarter":
        return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))
    raise ValueError(f"freq must be 'month' or 'quarter', got {freq!r}")


def period_step_months(freq: str) -> int:
    if freq == "month":
        return 1
    if freq == "quarter":
        return 3
    raise ValueError(f"freq must be 'month' or 'quarter', got {freq!r}")


def ntz_midnight(day) -> Column:
    """``TIMESTAMP_NTZ`` literal for 00:00 of a date."""
    return F.expr(f"TIMESTAMP_NTZ'{parse_date(day).isoformat()} 00:00:00'")


def utc_midnight(day) -> Column:
    """Instant literal for 00:00 UTC of a date; comparisons with it reach the Parquet scan."""
    return F.expr(f"TIMESTAMP'{parse_date(day).isoformat()} 00:00:00+00:00'")


def date_lit(day) -> Column:
    return F.expr(f"DATE'{parse_date(day).isoformat()}'")


def closed_local_window(local_ts, start, end=None) -> Column:
    """``start 00:00 <= t <= end 00:00`` on market wall-clock time; no upper bound when ``end`` is None."""
    t = _col(local_ts)
    cond = t >= ntz_midnight(start)
    if end is not None:
        cond = cond & (t <= ntz_midnight(end))
    return cond


def instant_prefilter(ts, start, end=None) -> Column:
    """A loose bound on the raw instant that contains every row of ``closed_local_window``.

    Pacific wall clock trails UTC by 7 or 8 hours, so local ``[start 00:00, end 00:00]``
    lies inside UTC ``[start 00:00, end + 1 day 00:00)``.  This predicate is pushed down to
    the Parquet scan; the exact local test is applied afterwards.
    """
    t = _col(ts)
    cond = t >= utc_midnight(start)
    if end is not None:
        cond = cond & (t < utc_midnight(parse_date(end) + _dt.timedelta(days=1)))
    return cond


def whole_days(start, end) -> int:
    """Number of whole days from ``start`` to ``end``."""
    return (parse_date(end) - parse_date(start)).days


def period_label(start, end, sep: str = "-") -> str:
    """Label such as ``Jan 01, 2024-Jun 30, 2024``."""
    fmt = "%b %d, %Y"
    return f"{parse_date(start).strftime(fmt)}{sep}{parse_date(end).strftime(fmt)}"
