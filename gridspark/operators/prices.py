"""Nodal price measures: daily spreads, negative runs, extremes, buckets and KPIs.

Input is the raw ``lmp`` table: one row per node, market run and interval, where rows with
equal ``(node, market_run_id, intervalstarttime)`` are copies.  A trading hub fetched with
every batch of nodes repeats verbatim, so one node can hold a large share of all rows.

Daily measures gather each ``(node, market, local day)`` into a set of ``(ts_utc, lmp)``
pairs with ``collect_set``.  The set collapses copies during the map-side partial
aggregation, so a hot node's copies never cross the shuffle, and a group is bounded by the
calendar (at most 25 hourly or 300 five-minute intervals), whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions import arrays as A
from gridspark.functions.time import (
    closed_local_window,
    hour_start,
    instant_prefilter,
    market_time,
    month_start,
    period_end,
    utc_hour_start,
)
from gridspark.functions.values import nan_to_null, safe_divide
from gridspark.operators.common import fill_gaps, tag_periods
from gridspark.sources.ranges import MARKET_RUNS, market_run

PRICE_KEY = ("node", "market_run_id", "intervalstarttime")


def obs_per_hour(market: str) -> int:
    """Intervals per hour: 1 for day-ahead, 12 for five-minute real-time."""
    market_run(market)
    return 1 if market == "da" else 12


def market_code(run_col="market_run_id"):
    """``DAM`` -> ``da``, ``RTM`` -> ``rt``."""
    c = F.col(run_col)
    return F.when(c == "DAM", F.lit("da")).when(c == "RTM", F.lit("rt"))


def price_rows(lmp: DataFrame, market: str | None = None) -> DataFrame:
    """Typed price rows in market time: node, market, ts_utc, timestamp, day, prices (NaN as null).

    Copies are not removed here; the aggregations collapse them.
    """
    df = lmp
    if market is not None:
        df = df.where(F.col("market_run_id") == F.lit(market_run(market)))
    else:
        df = df.where(F.col("market_run_id").isin(*MARKET_RUNS.values()))
    local = market_time("intervalstarttime")
    return df.select(
        F.col("node"),
        market_code().alias("market"),
        F.col("intervalstarttime").alias("ts_utc"),
        local.alias("timestamp"),
        F.to_date(local).alias("day"),
        nan_to_null("lmp").alias("lmp"),
        nan_to_null("energy_price").alias("energy_price"),
        nan_to_null("congestion_price").alias("congestion_price"),
        nan_to_null("loss_price").alias("loss_price"),
    )


def distinct_intervals(rows: DataFrame, keys=("node", "market", "ts_utc")) -> DataFrame:
    """One row per interval key; copies are identical, so any one represents them."""
    return rows.dropDuplicates(list(keys))


def daily_observations(rows: DataFrame, by=("node", "market"), value: str = "lmp", slot: str = "day") -> DataFrame:
    """Per key and slot, the distinct ``(ts_utc, value)`` pairs in time order, as ``obs``."""
    return rows.groupBy(*by, slot).agg(
        F.array_sort(F.collect_set(F.struct(F.col("ts_utc"), F.col(value).alias("lmp")))).alias("obs")
    )


def with_daily_stats(daily: DataFrame, n: int | None = None) -> DataFrame:
    """Add per-day statistics computed from ``obs``."""
    obs = F.col("obs")
    present = A.non_null_values(obs)
    out = daily.select(
        "*",
        F.size(obs).cast("long").alias("n_rows"),
        F.size(present).cast("long").alias("n_priced"),
        F.array_min(present).alias("min_lmp"),
        F.array_max(present).alias("max_lmp"),
        A.mean_of(present).alias("mean_lmp"),
        A.count_where(obs, lambda o: o["lmp"] < 0).alias("n_negative"),
        A.negative_sum(obs).alias("negative_sum"),
        A.longest_negative_run(obs).alias("longest_run"),
    )
    if n is not None:
        out = out.withColumn("spread", A.top_bottom_spread(obs, n))
    return out


def empty_day() -> dict:
    """Values of a day without rows: zero counts, a 0 spread and a 0 run."""
    return {
        "n_rows": F.lit(0),
        "n_priced": F.lit(0),
        "n_negative": F.lit(0),
        "negative_sum": F.lit(0.0),
        "longest_run": F.lit(0),
        "spread": F.lit(0.0),
    }


def daily_price_stats(rows: DataFrame, by=("node", "market"), n: int | None = None, fill: bool = True) -> DataFrame:
    """Per key and local day: counts, extremes, mean, negative run and (with ``n``) the spread.

    With ``fill``, days without rows between a key's first and last day are added with zero
    counts, a 0 spread and a 0 run; their extremes and mean are null.
    """
    daily = with_daily_stats(daily_observations(rows, by), n).drop("obs")
    if fill:
        daily = fill_gaps(daily, list(by), "day", "1 day", empty_day())
    return daily


def spread_size(market: str, tb: int) -> int:
    if tb is None or int(tb) < 1:
        raise ValueError("tb must be at least 1")
    return int(tb) * obs_per_hour(market)


# ---------------------------------------------------------------- daily tables


def daily_tb_spreads(lmp: DataFrame, market: str = "da", tb: int = 4) -> DataFrame:
    """Daily top-bottom spread per node: the n dearest minus the n cheapest prices of the local day.

    ``n = tb`` hourly or ``12 * tb`` five-minute prices: the value a ``tb``-hour battery could
    capture by charging in the cheapest and discharging in the dearest intervals.
    """
    n = spread_size(market, tb)
    daily = daily_price_stats(price_rows(lmp, market), by=("node",), n=n)
    return daily.select("node", "day", "n_rows", "spread")


def negative_streak(lmp: DataFrame, market: str = "da") -> DataFrame:
    """Longest run of consecutive negatively priced intervals per node and local day."""
    daily = daily_price_stats(price_rows(lmp, market), by=("node",))
    return daily.select("node", "day", F.col("longest_run").cast("long").alias("longest_run"))


def price_extremes(lmp: DataFrame, first_date="2024-01-01", final_date=None) -> DataFrame:
    """Daily minimum and maximum day-ahead price per node over a closed local date range."""
    rows = price_rows(lmp.where(instant_prefilter("intervalstarttime", first_date, final_date)), "da")
    rows = rows.where(closed_local_window("timestamp", first_date, final_date))
    # Copies cannot change an extreme, so a plain partial aggregate does.
    daily = rows.groupBy("node", "day").agg(F.min("lmp").alias("daily_min"), F.max("lmp").alias("daily_max"))
    return fill_gaps(daily, ["node"], "day", "1 day", {"daily_min": F.lit(None).cast("double"), "daily_max": F.lit(None).cast("double")})


def congestion_prices(lmp: DataFrame, first_date="2024-01-01", final_date=None) -> DataFrame:
    """Day-ahead congestion component per node and hour over a closed local date range."""
    rows = price_rows(lmp.where(instant_prefilter("intervalstarttime", first_date, final_date)), "da")
    rows = rows.where(closed_local_window("timestamp", first_date, final_date))
    return distinct_intervals(rows).select("node", "ts_utc", "timestamp", "congestion_price")


def distinct_price_rows(lmp: DataFrame) -> DataFrame:
    """Whole-row distinct of the raw price table (null equals null, NaN equals NaN)."""
    return lmp.dropDuplicates()


def daily_congestion_by_node(lmp: DataFrame) -> DataFrame:
    """Daily congestion statistics per node in the day-ahead market."""
    daily = daily_observations(price_rows(lmp, "da"), by=("node",), value="congestion_price")
    obs = F.col("obs")
    present = A.non_null_values(obs)
    return daily.select(
        "node",
        "day",
        F.size(obs).cast("long").alias("n_rows"),
        A.mean_of(present).alias("mean_congestion"),
        F.array_min(present).alias("min_congestion"),
        F.array_max(present).alias("max_congestion"),
        A.count_where(obs, lambda o: o["lmp"] > 0).alias("n_positive"),
        A.count_where(obs, lambda o: o["lmp"] < 0).alias("n_negative"),
    )


def node_daily_price_summary(lmp: DataFrame) -> DataFrame:
    """One row per node, market and local day with the statistics used to rank battery sites.

    Both markets in one pass; the spread takes the 4 dearest and cheapest hours (48
    five-minute intervals in real time).
    """
    daily = with_daily_stats(daily_observations(price_rows(lmp), by=("node", "market")))
    n = F.when(F.col("market") == "da", F.lit(4)).otherwise(F.lit(48))
    obs = F.col("obs")
    present = F.array_sort(A.non_null_values(obs))
    spread = (
        F.when(F.size(present) < F.size(obs), F.lit(None).cast("double"))
        .when(F.size(obs) <= n, F.lit(0.0))
        .otherwise(A.array_sum(F.slice(present, -n, n)) - A.array_sum(F.slice(present, F.lit(1), n)))
    )
    return daily.select(
        "node", "market", "day", "n_rows", "n_priced", "min_lmp", "max_lmp", "mean_lmp", "n_negative",
        spread.alias("tb4_spread"),
        F.col("longest_run").alias("longest_negative_run"),
    )


# ---------------------------------------------------------------- buckets and profiles


def resample_prices(lmp: DataFrame, market: str = "da", freq: str = "day") -> DataFrame:
    """Calendar buckets of nodal prices in market time, empty buckets kept.

    Hour and day buckets are labelled by their start, month and quarter buckets by their
    last day at 00:00.  The repeated autumn hour falls in one hour bucket.

    Hour and day buckets hold at most 300 intervals, so each is gathered as a set of distinct
    ``(interval, price)`` pairs in one map-side-deduplicating shuffle.  Month and quarter
    buckets would hold thousands, so copies are removed by a separate shuffle first and the
    statistics use ordinary partial aggregates.
    """
    rows = price_rows(lmp, market)
    if freq == "hour":
        slot, step = hour_start("timestamp"), "1 hour"
    elif freq == "day":
        slot, step = F.col("day").cast("timestamp_ntz"), "1 day"
    elif freq == "month":
        slot, step = month_start("day"), "1 month"
    elif freq == "quarter":
        slot, step = F.trunc("day", "quarter"), "3 months"
    else:
        raise ValueError(f"freq must be 'hour', 'day', 'month' or 'quarter', got {freq!r}")
    if freq in ("hour", "day"):
        sets = daily_observations(rows.withColumn("slot", slot), by=("node",), slot="slot")
        obs = F.col("obs")
        present = A.non_null_values(obs)
        priced = F.filter(obs, lambda o: o["lmp"].isNotNull())
        agg = sets.select(
            "node", "slot",
            F.size(obs).cast("long").alias("n_rows"),
            A.mean_of(present).alias("mean_lmp"),
            F.array_min(present).alias("min_lmp"),
            F.array_max(present).alias("max_lmp"),
            A.array_sum(present).alias("sum_lmp"),
            F.when(F.size(priced) > 0, F.element_at(priced, F.size(priced)).getField("lmp")).alias("last_lmp"),
        )
    else:
        lmp_col = F.col("lmp")
        agg = distinct_intervals(rows).withColumn("slot", slot).groupBy("node", "slot").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(lmp_col).alias("mean_lmp"),
            F.min(lmp_col).alias("min_lmp"),
            F.max(lmp_col).alias("max_lmp"),
            F.coalesce(F.sum(lmp_col), F.lit(0.0)).alias("sum_lmp"),
            F.max_by(lmp_col, F.when(lmp_col.isNotNull(), F.col("ts_utc"))).alias("last_lmp"),
        )
    filled = fill_gaps(agg, ["node"], "slot", step, {"n_rows": F.lit(0), "sum_lmp": F.lit(0.0)})
    if freq in ("month", "quarter"):
        bucket = period_end("slot", freq).cast("timestamp_ntz")
    else:
        bucket = F.col("slot")
    return filled.select(
        "node", bucket.alias("bucket"), "n_rows", "mean_lmp", "min_lmp", "max_lmp", "sum_lmp", "last_lmp"
    )


def negative_price_hour_profile(lmp: DataFrame, market: str = "da") -> DataFrame:
    """Share of negatively priced intervals per node, local month and hour of day."""
    rows = price_rows(lmp, market).withColumn("month", month_start("day")).withColumn(
        "hour", F.hour("timestamp").cast("int")
    )
    daily = rows.groupBy("node", "month", "hour").agg(
        F.collect_set(F.struct(F.col("ts_utc"), F.col("lmp"))).alias("obs")
    )
    obs = F.col("obs")
    n_priced = A.count_where(obs, lambda o: o["lmp"].isNotNull())
    n_negative = A.count_where(obs, lambda o: o["lmp"] < 0)
    return (
        daily.select("node", "month", "hour", n_priced.alias("n_priced"), n_negative.alias("n_negative"))
        .where(F.col("n_priced") > 0)
        .withColumn("share_negative", F.col("n_negative") / F.col("n_priced"))
    )


def da_rt_price_difference(lmp: DataFrame) -> DataFrame:
    """Hourly real-time mean minus day-ahead price per node.

    Both markets are read in one scan and grouped together on ``(node, UTC hour)``: the
    day-ahead price is the row starting at the hour, the real-time rows are gathered as a set
    of distinct ``(interval, price)`` pairs (at most 12 per hour).  One shuffle, no join.
    Hours are UTC hours, so the two autumn 01:00 hours stay apart.
    """
    rows = price_rows(lmp).withColumn("hour_utc", utc_hour_start("ts_utc"))
    is_da = (F.col("market") == "da") & (F.col("ts_utc") == F.col("hour_utc"))
    is_rt = F.col("market") == "rt"
    hourly = rows.groupBy("node", "hour_utc").agg(
        F.max(F.when(is_da, F.col("lmp"))).alias("da_lmp"),
        F.collect_set(F.when(is_rt, F.struct(F.col("ts_utc"), F.col("lmp")))).alias("obs"),
    )
    present = A.non_null_values("obs")
    out = hourly.select(
        "node", "hour_utc", "da_lmp", A.mean_of(present).alias("rt_mean"), F.size(present).cast("long").alias("n_rt")
    ).where(F.col("da_lmp").isNotNull() & (F.col("n_rt") > 0))
    return out.select(
        "node",
        "hour_utc",
        market_time("hour_utc").alias("timestamp"),
        "da_lmp",
        "rt_mean",
        "n_rt",
        (F.col("rt_mean") - F.col("da_lmp")).alias("difference"),
    )


# ---------------------------------------------------------------- KPIs


def period_price_kpis(lmp: DataFrame, periods, market: str = "da", tb: int = 4, nodes=None) -> DataFrame:
    """The four price KPIs per period and node, from one scan of the price table.

    ``periods`` is a list of ``(id, start, end)``; a row counts in a period when
    ``start 00:00 <= market time <= end 00:00``.  Periods may overlap.  Days run from each
    node's first to last counted day; empty days count 0 towards the spread and run means.

    Columns: period, node, spread (mean daily top-bottom spread), negative_hours,
    avg_negative_price, avg_negative_duration.
    """
    k = obs_per_hour(market)
    n = spread_size(market, tb)
    raw = lmp
    if nodes is not None:
        raw = raw.where(F.col("node").isin(list(nodes)))
    rows = price_rows(raw, market)
    rows = tag_periods(rows, "timestamp", periods, instant_col="ts_utc")
    daily = daily_price_stats(rows, by=("period", "node"), n=n)
    return daily.groupBy("period", "node").agg(
        F.avg("spread").alias("spread"),
        (F.sum("n_negative") / F.lit(float(k))).alias("negative_hours"),
        safe_divide(F.sum("negative_sum"), F.sum("n_negative")).alias("avg_negative_price"),
        (F.avg("longest_run") / F.lit(float(k))).alias("avg_negative_duration"),
    )


def _one_period(lmp, market, start, end, tb=4):
    return period_price_kpis(lmp, [("p", start, end)], market=market, tb=tb)


def price_spreads(lmp: DataFrame, start, end, market: str = "da", tb: int = 4) -> DataFrame:
    """TB spread KPI per node: mean of the non-null daily spreads over the period."""
    return _one_period(lmp, market, start, end, tb).select("node", F.col("spread").alias("value"))


def negative_price_hours(lmp: DataFrame, start, end, market: str = "da") -> DataFrame:
    """Negatively priced hours per node: negative intervals divided by intervals per hour."""
    return _one_period(lmp, market, start, end).select("node", F.col("negative_hours").alias("value"))


def negative_price_magnitude(lmp: DataFrame, start, end, market: str = "da") -> DataFrame:
    """Average negative price per node: mean of the prices below 0, null when none."""
    return _one_period(lmp, market, start, end).select("node", F.col("avg_negative_price").alias("value"))


def negative_price_duration(lmp: DataFrame, start, end, market: str = "da") -> DataFrame:
    """Average negative duration per node: mean daily longest negative run, in hours."""
    return _one_period(lmp, market, start, end).select("node", F.col("avg_negative_duration").alias("value"))


def monthly_node_kpis(lmp: DataFrame, market: str = "da") -> DataFrame:
    """The four price KPIs for every node and local month in one pass."""
    k = obs_per_hour(market)
    daily = daily_price_stats(price_rows(lmp, market), by=("node",), n=4 * k)
    return daily.groupBy("node", month_start("day").alias("month")).agg(
        F.avg("spread").alias("tb4_spread"),
        (F.sum("n_negative") / F.lit(float(k))).alias("negative_hours"),
        safe_divide(F.sum("negative_sum"), F.sum("n_negative")).alias("avg_negative_price"),
        (F.avg("longest_run") / F.lit(float(k))).alias("avg_negative_duration"),
    )


def node_spread_ranking(lmp: DataFrame, start, end, market: str = "da", k: int = 20, tb: int = 4) -> DataFrame:
    """Top ``k`` nodes by mean daily TB spread over a period, to shortlist battery sites.

    The ranking keeps only ``k`` rows per partition before one small final sort.
    """
    n = spread_size(market, tb)
    rows = price_rows(lmp.where(instant_prefilter("intervalstarttime", start, end)), market)
    rows = rows.where(closed_local_window("timestamp", start, end))
    daily = daily_price_stats(rows, by=("node",), n=n)
    per_node = daily.groupBy("node").agg(
        F.avg("spread").alias("mean_spread"), F.count("spread").alias("n_days")
    ).where(F.col("n_days") > 0)
    top = per_node.orderBy(F.desc("mean_spread"), F.asc("node")).limit(int(k))
    w = Window.orderBy(F.desc("mean_spread"), F.asc("node"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "node", "mean_spread", "n_days")


# ---------------------------------------------------------------- sketches


def approx_price_percentiles(lmp: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of real-time prices per node and local month.

    Copies are removed first; the percentile sketch then merges map-side, so a hot node never
    needs its values in one place.  ``accuracy`` bounds the rank error by ``n / accuracy``; the
    default keeps it ten times inside 1% of the rank.
    """
    rows = distinct_intervals(price_rows(lmp, "rt")).where(F.col("lmp").isNotNull())
    q = F.percentile_approx("lmp", [0.05, 0.5, 0.95], accuracy)
    agg = rows.groupBy("node", month_start("day").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select(
        "node", "month", "n",
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
    )


def approx_negative_node_count(lmp: DataFrame, rsd: float | None = None) -> DataFrame:
    """Number of distinct nodes with a negative real-time price per local day.

    By default the count is exact: distinct ``(day, node)`` pairs are found by a partial
    aggregate before the shuffle, and their number is bounded by days times nodes, which is
    small next to the price rows.  With ``rsd`` a HyperLogLog++ sketch per day is used instead,
    for node sets too large to enumerate; its relative error is about ``rsd``.  Copies cannot
    change either count; days with real-time rows but no negative price give 0.
    """
    rows = price_rows(lmp, "rt")
    neg_node = F.when(F.col("lmp") < 0, F.col("node"))
    if rsd is None:
        count = F.count_distinct(neg_node)
    else:
        count = F.approx_count_distinct(neg_node, rsd)
    return rows.groupBy("day").agg(count.cast("long").alias("n_nodes_negative"))


# ---------------------------------------------------------------- basis


def node_basis_to_hub(lmp: DataFrame, hub: str = "HUB_MERIDIAN-APND", market: str = "da") -> DataFrame:
    """Daily locational basis: each node's mean price minus the trading hub's mean price that local day.

    A battery sited at a node earns the node's price, while hedges settle at the hub; the basis
    shows where congestion and losses work for or against a site.  The hub series has one row
    per day, bounded by the calendar, so it is broadcast to the node days.
    """
    daily = daily_observations(price_rows(lmp, market), by=("node",))
    present = A.non_null_values("obs")
    means = daily.select("node", "day", A.mean_of(present).alias("mean_lmp")).where(F.col("mean_lmp").isNotNull())
    hub_days = means.where(F.col("node") == F.lit(hub)).select("day", F.col("mean_lmp").alias("hub_mean"))
    nodes = means.where(F.col("node") != F.lit(hub))
    return nodes.join(F.broadcast(hub_days), "day", "inner").select(
        "node", "day", F.col("mean_lmp").alias("node_mean"), "hub_mean",
        (F.col("mean_lmp") - F.col("hub_mean")).alias("basis"),
    )
