"""Which stretches of time the stored series do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The series of each table: the columns that tell them apart, and where an interval starts and ends.
SERIES = {
    "lmp": (("node", "market_run_id"), "intervalstarttime", "intervalendtime"),
    "anc_prices": (("anc_region", "market_run_id"), "intervalstarttime", "intervalendtime"),
    "renewables": (("trading_hub", "renewable_type"), "intervalstarttime", "intervalendtime"),
    "system_load": ((), "interval_start_utc", "interval_end_utc"),
    "fuel_mix": ((), "interval_start_utc", "interval_end_utc"),
}


def intervals(table: DataFrame, dataset: str) -> DataFrame:
    """``dataset``, ``series`` and the ``start`` and ``stop`` of every row, whatever its values."""
    keys, start, stop = SERIES[dataset]
    return table.select(F.lit(dataset).alias("dataset"), F.concat_ws("/", *keys).alias("series"), F.col(start).alias("start"), F.col(stop).alias("stop"))


def series_gaps(rows: DataFrame) -> DataFrame:
    """Longest stretches inside each series' span that none of its intervals covers.

    A series is cut by the UTC day its intervals start in.  The distinct intervals of a day are folded
    in order of their start, carrying the latest end so far; days are then chained by the latest end of
    all earlier ones, so a long series is never gathered and long or overlapping intervals count in full.
    """
    day = F.floor(F.unix_micros("start") / F.lit(86_400_000_000)).alias("day")
    daily = rows.where("start < stop").groupBy("dataset", "series", day).agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("covered"))
    fold = """aggregate(covered,
        CAST(struct(covered[0].start, array()) AS STRUCT<latest: TIMESTAMP, gaps: ARRAY<STRUCT<start: TIMESTAMP, stop: TIMESTAMP>>>),
        (s, c) -> named_struct('latest', greatest(s.latest, c.stop), 'gaps',
            IF(c.start > s.latest, concat(s.gaps, array(named_struct('start', s.latest, 'stop', c.start))), s.gaps)))"""
    daily = daily.select("dataset", "series", "day", F.col("covered")[0]["start"].alias("first"), F.expr(fold).alias("own"))
    earlier = Window.partitionBy("dataset", "series").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.withColumn("before", F.max("own.latest").over(earlier))
    # The time up to the day's first interval may be a gap too; an interval of an earlier day may reach over any of them.
    gaps = F.expr("""filter(transform(
        concat(IF(before < first, array(named_struct('start', before, 'stop', first)), array()), own.gaps),
        g -> named_struct('start', greatest(g.start, before), 'stop', g.stop)), g -> g.start < g.stop)""")
    found = daily.select("dataset", "series", F.explode(gaps).alias("gap"))
    hours = (F.unix_micros("gap.stop") - F.unix_micros("gap.start")) / F.lit(3_600_000_000.0)
    return found.select("dataset", "series", F.col("gap.start").alias("gap_start"), F.col("gap.stop").alias("gap_end"), hours.alias("missing_hours"))
