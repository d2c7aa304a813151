"""Battery fleet revenue, the capacity-normalised revenue index, volumes and AS prices.

``market_revenue`` holds one row per 5-minute interval and market label; rows with equal
``(timestamp, market)`` are copies.  The revenue index divides each interval's revenue per
service group by the fleet capacity of that local day.  ``fleet_capacity`` has one row per
calendar day, so it is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.labels import MISLABELLED_VOLUME_LABELS, display_label, service_code, service_group
from gridspark.functions.time import instant_prefilter, market_time, ntz_midnight, period_end, period_step_months
from gridspark.functions.values import nan_to_null, safe_divide
from gridspark.operators.common import fill_gaps, prefilter_periods, tag_periods
from gridspark.sources.ranges import market_run

GROUPS = ("da_energy", "rt_energy", "as")


def revenue_rows(market_revenue: DataFrame) -> DataFrame:
    """One row per (instant, label): ts_utc, timestamp (market time), day, market, revenue."""
    local = market_time("timestamp")
    return market_revenue.dropDuplicates(["timestamp", "market"]).select(
        F.col("timestamp").alias("ts_utc"),
        local.alias("timestamp"),
        F.to_date(local).alias("day"),
        F.col("market"),
        nan_to_null("revenue").alias("revenue"),
    )


def service_revenue_pivot(market_revenue: DataFrame) -> DataFrame:
    """Revenue per local 5-minute interval split into day-ahead energy, real-time energy and AS.

    The split is written as conditional sums, so no pivot value discovery job runs.  The two
    autumn 01:xx intervals share a local timestamp and merge.
    """
    rows = revenue_rows(market_revenue).withColumn("group", service_group("market"))
    sums = [F.coalesce(F.sum(F.when(F.col("group") == g, F.col("revenue"))), F.lit(0.0)).alias(g) for g in GROUPS]
    return rows.groupBy("timestamp").agg(*sums)


def capacity_by_day(fleet_capacity: DataFrame, norm: str = "mw") -> DataFrame:
    """Daily capacity used to normalise revenue: ``mw_capacity`` or ``mwh_capacity``."""
    if norm not in ("mw", "mwh"):
        raise ValueError(f"norm must be 'mw' or 'mwh', got {norm!r}")
    return fleet_capacity.select(F.col("date").alias("day"), nan_to_null(f"{norm}_capacity").alias("capacity"))


def _normalise(cells: DataFrame, fleet_capacity: DataFrame, norm: str, value_cols) -> DataFrame:
    # fleet_capacity holds one row per calendar day (its date is unique), so its size is
    # bounded by the number of days covered, never by the revenue volume.
    cap = F.broadcast(capacity_by_day(fleet_capacity, norm))
    joined = cells.join(cap, "day", "left")
    out = [c for c in cells.columns if c not in value_cols]
    return joined.select(*out, *[safe_divide(F.col(c), F.col("capacity")).alias(c) for c in value_cols])


def revenue_index(market_revenue: DataFrame, fleet_capacity: DataFrame, norm: str = "mw") -> DataFrame:
    """Revenue per unit of fleet capacity for each local 5-minute interval and service group.

    Null where the local day has no capacity, or a null or zero one.
    """
    capacity_by_day(fleet_capacity, norm)
    pivot = service_revenue_pivot(market_revenue).withColumn("day", F.to_date("timestamp"))
    return _normalise(pivot, fleet_capacity, norm, GROUPS).select("timestamp", *GROUPS)


def index_cells(market_revenue: DataFrame, fleet_capacity: DataFrame, norm: str = "mw") -> DataFrame:
    """Revenue index with the day kept: timestamp, day and one column per service group."""
    pivot = service_revenue_pivot(market_revenue).withColumn("day", F.to_date("timestamp"))
    return _normalise(pivot, fleet_capacity, norm, GROUPS)


def revenue_index_daily(market_revenue: DataFrame, fleet_capacity: DataFrame) -> DataFrame:
    """Daily revenue index per service group: sums of the day's non-null index cells."""
    cells = index_cells(market_revenue, fleet_capacity)
    daily = cells.groupBy("day").agg(*[F.sum(g).alias(g) for g in GROUPS])
    return daily.select("day", *GROUPS, (F.col("da_energy") + F.col("rt_energy") + F.col("as")).alias("total"))


def _unfold(one_row: DataFrame, values: dict) -> DataFrame:
    """Turn a one-row aggregate into rows ``(period, value)``, one per entry of ``values``."""
    pairs = [F.struct(F.lit(pid).alias("period"), v.cast("double").alias("value")) for pid, v in values.items()]
    return one_row.select(F.inline(F.array(*pairs)))


def revenue_kpi(market_revenue: DataFrame, fleet_capacity: DataFrame, periods) -> DataFrame:
    """Per period ``(id, start, end)``: annualised merchant revenue in $/kW/year.

    The sum of the index cells with ``start 00:00 <= timestamp <= end 00:00`` times 365,
    divided by the whole days from start to end and by 1000.  All periods come from one global
    aggregate of conditional sums, so there is no shuffle by period and an empty period still
    gets its row (with 0).
    """
    from gridspark.functions.time import closed_local_window, whole_days
    from gridspark.operators.common import as_periods

    periods = as_periods(periods)
    for _, s, e in periods:
        if e is None or whole_days(s, e) <= 0:
            raise ValueError("a revenue period needs an end after its start")
    raw = prefilter_periods(market_revenue, "timestamp", periods)
    cells = index_cells(raw, fleet_capacity)
    aggs = []
    for i, (pid, s, e) in enumerate(periods):
        inside = closed_local_window("timestamp", s, e)
        total = None
        for g in GROUPS:
            part = F.coalesce(F.sum(F.when(inside, F.col(g))), F.lit(0.0))
            total = part if total is None else total + part
        aggs.append((total * 365.0 / float(whole_days(s, e)) / 1000.0).alias(f"v{i}"))
    one_row = cells.agg(*aggs)
    return _unfold(one_row, {pid: F.col(f"v{i}") for i, (pid, _, _) in enumerate(periods)})


def battery_revenues(market_revenue: DataFrame, fleet_capacity: DataFrame, start, end) -> DataFrame:
    """Merchant revenue KPI over one period, in $/kW/year.

    One period needs no period key: a global aggregate returns exactly one row, also when the
    period holds no revenue.
    """
    from gridspark.functions.time import closed_local_window, whole_days

    days = whole_days(start, end)
    if days <= 0:
        raise ValueError("a revenue period needs an end after its start")
    raw = prefilter_periods(market_revenue, "timestamp", [("p", start, end)])
    cells = index_cells(raw, fleet_capacity).where(closed_local_window("timestamp", start, end))
    total = sum((F.coalesce(F.sum(g), F.lit(0.0)) for g in GROUPS[1:]), F.coalesce(F.sum(GROUPS[0]), F.lit(0.0)))
    return cells.agg((total * 365.0 / float(days) / 1000.0).alias("value"))


def service_group_revenue(market_revenue: DataFrame, agg_energy: bool = False, agg_rt_energy: bool = True,
                          agg_as: bool = True) -> DataFrame:
    """Daily fleet revenue per service group under the grouping flags; the flags never change a day's total."""
    rows = revenue_rows(market_revenue).withColumn("service", service_group("market", agg_energy, agg_rt_energy, agg_as))
    return rows.groupBy("day", "service").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def index_lookback(market_revenue: DataFrame, fleet_capacity: DataFrame, start="2024-01-01", freq: str = "month",
                   agg_size: int = 0) -> DataFrame:
    """Revenue index summed per month or quarter from ``start``, with an optional block average.

    With ``agg_size > 0`` consecutive periods form blocks of ``agg_size`` (the last may be
    shorter) and each row carries its block's mean row total.  Periods are few (one per month),
    so the ordered window over them is small.
    """
    if agg_size is None or int(agg_size) < 0:
        raise ValueError("agg_size must be 0 or more")
    step = period_step_months(freq)
    raw = market_revenue.where(instant_prefilter("timestamp", start))
    cells = index_cells(raw, fleet_capacity).where(F.col("timestamp") >= ntz_midnight(start))
    slot = F.trunc("day", "month") if step == 1 else F.trunc("day", "quarter")
    per = cells.groupBy(slot.alias("slot"), F.lit(1).alias("_k")).agg(
        *[F.coalesce(F.sum(g), F.lit(0.0)).alias(g) for g in GROUPS]
    )
    per = fill_gaps(per, ["_k"], "slot", f"{step} months", {g: F.lit(0.0) for g in GROUPS})
    total = F.col("da_energy") + F.col("rt_energy") + F.col("as")
    if int(agg_size) > 0:
        order = Window.partitionBy("_k").orderBy("slot")
        block = F.floor((F.row_number().over(order) - 1) / F.lit(int(agg_size)))
        per = per.withColumn("_block", block).withColumn("_total", total)
        average = F.avg("_total").over(Window.partitionBy("_k", "_block"))
    else:
        average = F.lit(None).cast("double")
    return per.select(period_end("slot", freq).alias("period_end"), *GROUPS, average.alias("average"))


def revenue_waterfall(market_revenue: DataFrame, fleet_capacity: DataFrame, curr_end, ref_start="2024-01-01",
                      ref_end="2024-06-30", curr_start="2025-01-01") -> DataFrame:
    """Revenue waterfall: the reference-period index total, then the change per service to the current period.

    Services are codes without market aggregation (``ifm_energy``, ``ru``, ...); residual unit
    commitment energy is left out.  Rows: position 0 the reference total; one row per code in
    ascending order with current minus reference; last, the current-period label with no value.
    """
    from gridspark.functions.time import period_label

    periods = [("ref", ref_start, ref_end), ("curr", curr_start, curr_end)]
    # Every service code found in the table gets a row, even one absent from both periods.
    codes = (
        market_revenue.select(service_code("market").alias("code")).where(F.col("code") != "ruc_energy").distinct()
    )
    in_periods = prefilter_periods(market_revenue, "timestamp", periods)
    period_rows = revenue_rows(in_periods).withColumn("code", service_code("market")).where(F.col("code") != "ruc_energy")
    period_cells = period_rows.groupBy("timestamp", "code").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    period_cells = _normalise(period_cells.withColumn("day", F.to_date("timestamp")), fleet_capacity, "mw", ["revenue"])
    tagged = tag_periods(period_cells, "timestamp", periods)
    sums = tagged.groupBy("code").agg(
        F.sum(F.when(F.col("period") == "ref", F.col("revenue"))).alias("ref"),
        F.sum(F.when(F.col("period") == "curr", F.col("revenue"))).alias("curr"),
    )
    per_code = codes.join(sums, "code", "left").select(
        "code",
        F.coalesce("ref", F.lit(0.0)).alias("ref"),
        (F.coalesce("curr", F.lit(0.0)) - F.coalesce("ref", F.lit(0.0))).alias("delta"),
    )
    w = Window.partitionBy(F.lit(1)).orderBy("code")
    ranked = per_code.select(
        F.row_number().over(w).cast("int").alias("position"), display_label("code").alias("label"),
        F.col("delta").alias("value"), "ref",
    )
    ref_label = period_label(ref_start, ref_end, " to ")
    curr_label = period_label(curr_start, curr_end, " to ")
    opening = ranked.agg(F.coalesce(F.sum("ref"), F.lit(0.0)).alias("value")).select(
        F.lit(0).alias("position"), F.lit(ref_label).alias("label"), "value"
    )
    n_codes = ranked.agg(F.count(F.lit(1)).alias("n"))
    closing = n_codes.select(
        (F.col("n") + 1).cast("int").alias("position"), F.lit(curr_label).alias("label"),
        F.lit(None).cast("double").alias("value"),
    )
    return opening.unionByName(ranked.select("position", "label", "value")).unionByName(closing)


def volume_rows(market_volume: DataFrame, drop_mislabelled: bool = True) -> DataFrame:
    """Distinct volume rows in market time; optionally without the mislabelled ``nr`` labels."""
    df = market_volume.dropDuplicates()
    if drop_mislabelled:
        df = df.where(F.col("market").isNull() | ~F.col("market").isin(*MISLABELLED_VOLUME_LABELS))
    return df.select(
        F.col("timestamp").alias("ts_utc"),
        market_time("timestamp").alias("timestamp"),
        "market",
        "period_length",
        nan_to_null("volume_mw").alias("volume_mw"),
    )


def volume_pivot(market_volume: DataFrame) -> DataFrame:
    """Contracted volume per local interval and label (long form); labels absent in an interval are absent."""
    rows = volume_rows(market_volume).where(F.col("market").isNotNull())
    return rows.groupBy("timestamp", "market").agg(F.coalesce(F.sum("volume_mw"), F.lit(0.0)).alias("volume_mw"))


def label_weighted_prices(market_price: DataFrame, market_volume: DataFrame) -> DataFrame:
    """Volume-weighted daily clearing price per label, pairing prices and volumes interval by interval.

    Each side is first reduced to one mean value per (instant, label); both reductions are
    keyed like the join, so the join adds no shuffle.
    """
    prices = (
        market_price.dropDuplicates().where(F.col("market").isNotNull())
        .groupBy("timestamp", "market").agg(F.avg(nan_to_null("price")).alias("price"))
    )
    volumes = (
        market_volume.dropDuplicates().where(F.col("market").isNotNull())
        .groupBy("timestamp", "market").agg(F.avg(nan_to_null("volume_mw")).alias("volume_mw"))
    )
    pairs = prices.join(volumes, ["timestamp", "market"], "inner").where(
        F.col("price").isNotNull() & F.col("volume_mw").isNotNull()
    )
    daily = pairs.groupBy("market", F.to_date(market_time("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum("volume_mw").alias("volume"),
        F.sum(F.col("price") * F.col("volume_mw")).alias("pv"),
    )
    return daily.select("market", "day", "n_pairs", "volume", safe_divide(F.col("pv"), F.col("volume")).alias("weighted_price"))


def label_display_names(market_volume: DataFrame) -> DataFrame:
    """Display names of the market labels found in the volume table."""
    labels = market_volume.select("market").where(F.col("market").isNotNull()).distinct()
    return labels.select("market", display_label("market").alias("display"))


# ---------------------------------------------------------------- ancillary services

SYSTEM_REGION = "AS_SYS_EXP"


def as_rows(anc_prices: DataFrame, market: str | None = None) -> DataFrame:
    """Distinct AS price rows in market time (copies share region, market run and instant)."""
    df = anc_prices
    if market is not None:
        df = df.where(F.col("market_run_id") == F.lit(market_run(market)))
    local = market_time("intervalstarttime")
    return df.dropDuplicates(["anc_region", "market_run_id", "intervalstarttime"]).select(
        "anc_region",
        F.when(F.col("market_run_id") == "DAM", F.lit("da")).when(F.col("market_run_id") == "RTM", F.lit("rt")).alias("market"),
        F.col("intervalstarttime").alias("ts_utc"),
        local.alias("timestamp"),
        *[nan_to_null(c).alias(c) for c in ("reg_up", "reg_down", "spin", "non_spin")],
    )


def as_price_daily_summary(anc_prices: DataFrame) -> DataFrame:
    """Daily mean regulation and reserve prices per AS region and market."""
    rows = as_rows(anc_prices).where(F.col("market").isNotNull())
    return rows.groupBy("anc_region", "market", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(c).alias(f"mean_{c}") for c in ("reg_up", "reg_down", "spin", "non_spin")],
    )


def regulation_kpi(anc_prices: DataFrame, market_volume: DataFrame, periods, market: str = "da",
                   region: str = SYSTEM_REGION) -> DataFrame:
    """Per period: regulation up and down price means weighted by day-ahead regulation volumes ($/MW).

    Day-ahead prices are taken in the system-wide region only; real-time prices in every
    region.  Weights are the period sums of ``ifm ru`` and ``ifm rd`` volumes.  Each side is one
    global aggregate of conditional means and sums over all periods, unfolded to one row per
    period; the two meet on the period id.
    """
    from gridspark.functions.time import closed_local_window
    from gridspark.operators.common import as_periods

    periods = as_periods(periods)
    prices = as_rows(prefilter_periods(anc_prices, "intervalstarttime", periods), market)
    if market == "da":
        prices = prices.where(F.col("anc_region") == F.lit(region))
    vols = volume_rows(prefilter_periods(market_volume, "timestamp", periods), drop_mislabelled=False)
    vols = vols.where(F.col("market").isin("ifm ru", "ifm rd"))
    price_aggs, vol_aggs = [], []
    for i, (_, s, e) in enumerate(periods):
        inside = closed_local_window("timestamp", s, e)
        price_aggs += [F.avg(F.when(inside, F.col("reg_up"))).alias(f"up{i}"),
                       F.avg(F.when(inside, F.col("reg_down"))).alias(f"down{i}")]
        ru = inside & (F.col("market") == "ifm ru")
        rd = inside & (F.col("market") == "ifm rd")
        vol_aggs += [F.coalesce(F.sum(F.when(ru, F.col("volume_mw"))), F.lit(0.0)).alias(f"wu{i}"),
                     F.coalesce(F.sum(F.when(rd, F.col("volume_mw"))), F.lit(0.0)).alias(f"wd{i}")]

    def unfold_pairs(one_row: DataFrame, a: str, b: str) -> DataFrame:
        pairs = [F.struct(F.lit(pid).alias("period"), F.col(f"{a}{i}").alias(a), F.col(f"{b}{i}").alias(b))
                 for i, (pid, _, _) in enumerate(periods)]
        return one_row.select(F.inline(F.array(*pairs)))

    # Each side is one row per period; they meet on the period id.
    means = unfold_pairs(prices.agg(*price_aggs), "up", "down")
    weights = unfold_pairs(vols.agg(*vol_aggs), "wu", "wd")
    j = means.join(weights, "period")
    up, down, wu, wd = F.col("up"), F.col("down"), F.col("wu"), F.col("wd")
    return j.select("period", safe_divide(up * wu + down * wd, wu + wd).alias("value"))


def regulation_prices(anc_prices: DataFrame, market_volume: DataFrame, start, end, market: str = "da") -> DataFrame:
    """Regulation prices KPI over one period, in $/MW."""
    return regulation_kpi(anc_prices, market_volume, [("p", start, end)], market).select("value")


def revenue_mix_monthly(market_revenue: DataFrame) -> DataFrame:
    """Fleet revenue per local month and service group, with the share earned from ancillary services.

    ``as_share`` is AS revenue over the month's total; null when the total is 0.
    """
    rows = revenue_rows(market_revenue).withColumn("group", service_group("market"))
    sums = [F.coalesce(F.sum(F.when(F.col("group") == g, F.col("revenue"))), F.lit(0.0)).alias(g) for g in GROUPS]
    monthly = rows.groupBy(F.trunc("day", "month").alias("month")).agg(*sums)
    total = F.col("da_energy") + F.col("rt_energy") + F.col("as")
    return monthly.select("month", *GROUPS, total.alias("total"), safe_divide(F.col("as"), total).alias("as_share"))
