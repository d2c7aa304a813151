"""Analysis jobs over a folder of raw tables.

Each job reads the tables it needs from ``tables_dir`` (``<name>.parquet``) and returns a lazy
DataFrame.  Defaults cover the whole span the tables can hold (2024-01-01 to 2025-06-30,
local), so a job runs over whole tables unless the caller narrows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators import arbitrage, assets, comparisons, coverage, day_ahead, grid, prices, revenue
from gridspark.sources import ranges
from gridspark.sources.tables import read_table, union_by_name

SPAN_START = "2024-01-01"
SPAN_END = "2025-07-01"


def _t(spark: SparkSession, tables_dir: str, name: str, required=()) -> DataFrame:
    return read_table(spark, tables_dir, name, required)


# ---------------------------------------------------------------- range reads


def read_energy_prices(spark, tables_dir, market="da", first_date=SPAN_START, final_date=None, nodes=None):
    """Raw prices of one market by operating date, for the listed nodes (every node by default)."""
    return ranges.read_energy_prices(_t(spark, tables_dir, "lmp"), nodes, market, first_date, final_date)


def read_as_prices(spark, tables_dir, market="da", first_date=SPAN_START, final_date=None):
    """Raw ancillary service prices of one market run, by operating date."""
    return ranges.read_as_prices(_t(spark, tables_dir, "anc_prices"), market, first_date, final_date)


def read_contracted_volumes(spark, tables_dir, first_date=SPAN_START, final_date=None):
    """Raw contracted volumes by their date column."""
    return ranges.read_contracted_volumes(_t(spark, tables_dir, "market_volume"), first_date, final_date)


def read_index_volume(spark, tables_dir, first_date=SPAN_START, final_date=None):
    """Raw index volumes by instant (midnight UTC bounds)."""
    return ranges.read_index_volume(_t(spark, tables_dir, "market_volume"), first_date, final_date)


def read_index_price(spark, tables_dir, first_date=SPAN_START, final_date=None):
    """Raw clearing prices per label by instant (midnight UTC bounds)."""
    return ranges.read_index_price(_t(spark, tables_dir, "market_price"), first_date, final_date)


def read_index_revenue(spark, tables_dir, first_date=SPAN_START, final_date=None):
    """Raw 5-minute fleet revenue per label by instant (midnight UTC bounds)."""
    return ranges.read_index_revenue(_t(spark, tables_dir, "market_revenue"), first_date, final_date)


def read_index_capacity(spark, tables_dir, first_date=SPAN_START, final_date=None):
    """Raw daily fleet capacity by date."""
    return ranges.read_index_capacity(_t(spark, tables_dir, "fleet_capacity"), first_date, final_date)


def read_fuel_mix(spark, tables_dir, first_date=SPAN_START, final_date=None):
    """Solar and wind output by UTC start (midnight UTC bounds)."""
    return ranges.read_fuel_mix(_t(spark, tables_dir, "fuel_mix"), first_date, final_date)


def read_renewables(spark, tables_dir, first_date=SPAN_START, final_date=None):
    """Raw hourly wind and solar output by operating date."""
    return ranges.read_renewables(_t(spark, tables_dir, "renewables"), first_date, final_date)


def read_generator_capabilities(spark, tables_dir):
    """The whole versioned capability table, every row as stored."""
    return ranges.read_generator_capabilities(_t(spark, tables_dir, "gen_capabilities"))


# ---------------------------------------------------------------- prices


def daily_tb_spreads(spark, tables_dir, market="da", tb=4):
    """Daily top-bottom spread per node: the n dearest minus the n cheapest prices of the local day."""
    return prices.daily_tb_spreads(_t(spark, tables_dir, "lmp"), market, tb)


def negative_streak(spark, tables_dir, market="da"):
    """Longest run of consecutive negatively priced intervals per node and local day."""
    return prices.negative_streak(_t(spark, tables_dir, "lmp"), market)


def congestion_prices(spark, tables_dir, first_date=SPAN_START, final_date=None):
    """Day-ahead congestion component per node and hour over a closed local date range."""
    return prices.congestion_prices(_t(spark, tables_dir, "lmp"), first_date, final_date)


def resample_prices(spark, tables_dir, market="rt", freq="hour"):
    """Calendar buckets of nodal prices in market time, empty buckets kept."""
    return prices.resample_prices(_t(spark, tables_dir, "lmp"), market, freq)


def distinct_price_rows(spark, tables_dir):
    """Whole-row distinct of the raw price table (null equals null, NaN equals NaN)."""
    return prices.distinct_price_rows(_t(spark, tables_dir, "lmp"))


def node_spread_ranking(spark, tables_dir, start=SPAN_START, end=SPAN_END, market="da", k=20):
    """Top ``k`` nodes by mean daily TB spread over a period, to shortlist battery sites."""
    return prices.node_spread_ranking(_t(spark, tables_dir, "lmp"), start, end, market, k)


def da_rt_price_difference(spark, tables_dir):
    """Hourly real-time mean minus day-ahead price per node."""
    return prices.da_rt_price_difference(_t(spark, tables_dir, "lmp"))


def negative_price_hour_profile(spark, tables_dir, market="da"):
    """Share of negatively priced intervals per node, local month and hour of day."""
    return prices.negative_price_hour_profile(_t(spark, tables_dir, "lmp"), market)


def monthly_node_kpis(spark, tables_dir, market="da"):
    """The four price KPIs for every node and local month in one pass."""
    return prices.monthly_node_kpis(_t(spark, tables_dir, "lmp"), market)


def daily_congestion_by_node(spark, tables_dir):
    """Daily congestion statistics per node in the day-ahead market."""
    return prices.daily_congestion_by_node(_t(spark, tables_dir, "lmp"))


def price_spreads(spark, tables_dir, start=SPAN_START, end=SPAN_END, market="da", tb=4):
    """TB spread KPI per node: mean of the non-null daily spreads over the period."""
    return prices.price_spreads(_t(spark, tables_dir, "lmp"), start, end, market, tb)


def negative_price_hours(spark, tables_dir, start=SPAN_START, end=SPAN_END, market="da"):
    """Negatively priced hours per node: negative intervals divided by intervals per hour."""
    return prices.negative_price_hours(_t(spark, tables_dir, "lmp"), start, end, market)


def negative_price_magnitude(spark, tables_dir, start=SPAN_START, end=SPAN_END, market="da"):
    """Average negative price per node: mean of the prices below 0, null when none."""
    return prices.negative_price_magnitude(_t(spark, tables_dir, "lmp"), start, end, market)


def negative_price_duration(spark, tables_dir, start=SPAN_START, end=SPAN_END, market="da"):
    """Average negative duration per node: mean daily longest negative run, in hours."""
    return prices.negative_price_duration(_t(spark, tables_dir, "lmp"), start, end, market)


def approx_price_percentiles(spark, tables_dir):
    """Approximate 5th, 50th and 95th percentiles of real-time prices per node and local month."""
    return prices.approx_price_percentiles(_t(spark, tables_dir, "lmp"))


def approx_negative_node_count(spark, tables_dir):
    """Distinct nodes with a negative real-time price per local day (exact; a sketch on request)."""
    return prices.approx_negative_node_count(_t(spark, tables_dir, "lmp"))


def battery_node_spread_report(spark, tables_dir, tb=4):
    """Monthly mean day-ahead TB spread at each battery's pricing node.

    Daily spreads are computed once per node; the battery-to-node pairs (a dimension bounded by
    the master list) are joined on afterwards.
    """
    lmp = _t(spark, tables_dir, "lmp")
    ml = _t(spark, tables_dir, "master_list")
    rn = _t(spark, tables_dir, "resource_nodes")
    nodes = assets.battery_nodes(ml, rn)
    daily = prices.daily_tb_spreads(lmp.join(nodes, "node", "left_semi"), "da", tb)
    monthly = daily.where(F.col("spread").isNotNull()).groupBy("node", F.trunc("day", "month").alias("month")).agg(
        F.avg("spread").alias("mean_spread"), F.count(F.lit(1)).alias("n_days")
    )
    pairs = assets.asset_database(ml, rn).select("RESOURCE_ID", "NODE_ID").where(F.col("NODE_ID").isNotNull()).distinct()
    return pairs.join(monthly, pairs["NODE_ID"] == monthly["node"], "inner").select(
        "RESOURCE_ID", "NODE_ID", "month", "mean_spread", "n_days"
    )


# ---------------------------------------------------------------- grid


def net_load(spark, tables_dir):
    """Load minus solar and wind per interval present in both tables."""
    return grid.net_load(_t(spark, tables_dir, "system_load"), _t(spark, tables_dir, "fuel_mix"))


def net_load_ramp(spark, tables_dir):
    """Largest rise in net load over ``hours`` hours per local day: the evening ramp batteries serve."""
    return grid.net_load_ramp(_t(spark, tables_dir, "system_load"), _t(spark, tables_dir, "fuel_mix"))


def hourly_generation_means(spark, tables_dir):
    """Hourly mean load, solar and wind on the local wall clock, empty hours included."""
    return grid.hourly_generation_means(_t(spark, tables_dir, "system_load"), _t(spark, tables_dir, "fuel_mix"))


def solar_generation(spark, tables_dir, start=SPAN_START, end=SPAN_END):
    """Solar generation KPI in TWh: sum of hourly mean solar output over the period / 1e6."""
    return grid.solar_generation(_t(spark, tables_dir, "fuel_mix"), start, end)


def solar_peak(spark, tables_dir, start=SPAN_START, end=SPAN_END):
    """Solar peak KPI in GW: mean over days of the highest hourly mean solar output / 1000."""
    return grid.solar_peak(_t(spark, tables_dir, "fuel_mix"), start, end)


def load_total(spark, tables_dir, start=SPAN_START, end=SPAN_END):
    """Load KPI in GW: the mean system load over the period / 1000."""
    return grid.load_total(_t(spark, tables_dir, "system_load"), start, end)


def load_net(spark, tables_dir, start=SPAN_START, end=SPAN_END):
    """Net load KPI in GW: the mean of load minus solar and wind over the period / 1000."""
    return grid.load_net(_t(spark, tables_dir, "system_load"), _t(spark, tables_dir, "fuel_mix"), start, end)


def renewables_daily_energy(spark, tables_dir):
    """Daily wind and solar energy (MWh) per trading hub from hourly output."""
    return grid.renewables_daily_energy(_t(spark, tables_dir, "renewables"))


# ---------------------------------------------------------------- revenue, volumes, AS


def service_revenue_pivot(spark, tables_dir):
    """Revenue per local 5-minute interval split into day-ahead energy, real-time energy and AS."""
    return revenue.service_revenue_pivot(_t(spark, tables_dir, "market_revenue"))


def revenue_index(spark, tables_dir, norm="mw"):
    """Revenue per unit of fleet capacity for each local 5-minute interval and service group."""
    return revenue.revenue_index(_t(spark, tables_dir, "market_revenue"), _t(spark, tables_dir, "fleet_capacity"), norm)


def revenue_index_daily(spark, tables_dir):
    """Daily revenue index per service group: sums of the day's non-null index cells."""
    return revenue.revenue_index_daily(_t(spark, tables_dir, "market_revenue"), _t(spark, tables_dir, "fleet_capacity"))


def battery_revenues(spark, tables_dir, start=SPAN_START, end=SPAN_END):
    """Merchant revenue KPI over one period, in $/kW/year."""
    return revenue.battery_revenues(
        _t(spark, tables_dir, "market_revenue"), _t(spark, tables_dir, "fleet_capacity"), start, end
    )


def service_group_revenue(spark, tables_dir, agg_energy=False, agg_rt_energy=True, agg_as=True):
    """Daily fleet revenue per service group under the grouping flags; the flags never change a day's total."""
    return revenue.service_group_revenue(_t(spark, tables_dir, "market_revenue"), agg_energy, agg_rt_energy, agg_as)


def volume_pivot(spark, tables_dir):
    """Contracted volume per local interval and label (long form); labels absent in an interval are absent."""
    return revenue.volume_pivot(_t(spark, tables_dir, "market_volume"))


def label_weighted_prices(spark, tables_dir):
    """Volume-weighted daily clearing price per label, pairing prices and volumes interval by interval."""
    return revenue.label_weighted_prices(_t(spark, tables_dir, "market_price"), _t(spark, tables_dir, "market_volume"))


def label_display_names(spark, tables_dir):
    """Display names of the market labels found in the volume table."""
    return revenue.label_display_names(_t(spark, tables_dir, "market_volume"))


def as_price_daily_summary(spark, tables_dir):
    """Daily mean regulation and reserve prices per AS region and market."""
    return revenue.as_price_daily_summary(_t(spark, tables_dir, "anc_prices"))


def regulation_prices(spark, tables_dir, start=SPAN_START, end=SPAN_END, market="da"):
    """Regulation prices KPI over one period, in $/MW."""
    return revenue.regulation_prices(
        _t(spark, tables_dir, "anc_prices"), _t(spark, tables_dir, "market_volume"), start, end, market
    )


# ---------------------------------------------------------------- assets


def asset_database(spark, tables_dir):
    """The battery master list with its pricing nodes: one row per battery and node (null node when none)."""
    return assets.asset_database(_t(spark, tables_dir, "master_list"), _t(spark, tables_dir, "resource_nodes"))


def battery_node_prices(spark, tables_dir, market="da", first_date=SPAN_START, final_date=None):
    """Prices at battery pricing nodes for one market and an operating-date range."""
    return assets.battery_node_prices(
        _t(spark, tables_dir, "lmp"), _t(spark, tables_dir, "master_list"), _t(spark, tables_dir, "resource_nodes"),
        market, first_date, final_date,
    )


def battery_assets(spark, tables_dir):
    """Battery versions with an operation date, dates made plain; every version kept."""
    return assets.battery_assets(_t(spark, tables_dir, "gen_capabilities"))


def new_operational_assets(spark, tables_dir, date="2024-01-01"):
    """Battery versions whose operation date is on or after ``date``, by operation date."""
    return assets.new_operational_assets(_t(spark, tables_dir, "gen_capabilities"), date)


def fleet_capacity_asof(spark, tables_dir, first="2021-01-01", final="2025-06-30"):
    """Operational battery fleet capacity on each day of ``[first, final]`` (0 when none)."""
    return assets.fleet_capacity_asof(_t(spark, tables_dir, "gen_capabilities"), first, final)


def period_end_capacity(spark, tables_dir, freq="month"):
    """Last known fleet capacity in each month or quarter, with the date it was known."""
    return assets.period_end_capacity(_t(spark, tables_dir, "fleet_capacity"), freq)


def resource_capability_asof(spark, tables_dir, date="2024-11-03"):
    """The capability version in force for each battery resource on ``date``."""
    return assets.resource_capability_asof(_t(spark, tables_dir, "gen_capabilities"), date)


def fleet_capacity_by_zone(spark, tables_dir, first="2021-01-01", final="2025-06-30"):
    """Operational battery capacity per zone at each month end; zones sum to the fleet build-out."""
    return assets.fleet_capacity_by_zone(_t(spark, tables_dir, "gen_capabilities"), first, final)


def _node_sets(spark, tables_dir):
    """Two node sets from the tables: the resource map's nodes, and nodes that saw a negative real-time price."""
    mapped = _t(spark, tables_dir, "resource_nodes").select(F.col("NODE_ID").alias("node"))
    lmp = _t(spark, tables_dir, "lmp")
    negative = lmp.where((F.col("market_run_id") == "RTM") & (F.col("lmp") < 0)).select("node")
    return [mapped, negative]


def prices_for_node_union(spark, tables_dir, market="da"):
    """Prices at the nodes of any of several key sets."""
    return assets.prices_for_node_union(_t(spark, tables_dir, "lmp"), _node_sets(spark, tables_dir), market)


def prices_for_node_intersection(spark, tables_dir, market="da"):
    """Prices at the nodes present in every one of several key sets."""
    return assets.prices_for_node_intersection(_t(spark, tables_dir, "lmp"), _node_sets(spark, tables_dir), market)


def node_basis_to_hub(spark, tables_dir, hub="HUB_MERIDIAN-APND", market="da"):
    """Daily locational basis: each node's mean price minus the trading hub's mean price that local day."""
    return prices.node_basis_to_hub(_t(spark, tables_dir, "lmp"), hub, market)


def revenue_mix_monthly(spark, tables_dir):
    """Fleet revenue per local month and service group, with the share earned from ancillary services."""
    return revenue.revenue_mix_monthly(_t(spark, tables_dir, "market_revenue"))


# ---------------------------------------------------------------- checks and comparisons


def battery_arbitrage_capture(spark, tables_dir):
    """The most each battery could have earned per day at its nodes, with its own power and energy."""
    return arbitrage.battery_arbitrage_capture(*(_t(spark, tables_dir, t) for t in ("lmp", "master_list", "resource_nodes", "storage_ratings")))


def series_gap_report(spark, tables_dir):
    """Every stretch of time that the price, load and generation series lack."""
    return coverage.series_gaps(union_by_name(coverage.intervals(_t(spark, tables_dir, t), t) for t in coverage.SERIES))


def index_revenue_reconciliation(spark, tables_dir):
    """The index's reported revenue beside clearing price times volume, per label and day."""
    return comparisons.index_revenue_reconciliation(*(_t(spark, tables_dir, t) for t in ("market_revenue", "market_price", "market_volume")))


def node_price_correlation(spark, tables_dir, market="da", hub=comparisons.HUB):
    """Monthly correlation of each battery node's daily spread with the trading hub's."""
    return comparisons.node_price_correlation(*(_t(spark, tables_dir, t) for t in ("lmp", "master_list", "resource_nodes")), market, hub)


def zone_price_separation(spark, tables_dir, market="da"):
    """Monthly price differences between each two zones."""
    return comparisons.zone_price_separation(_t(spark, tables_dir, "lmp"), _t(spark, tables_dir, "node_zones"), market)


def battery_register_reconciliation(spark, tables_dir):
    """Batteries that the two registers and the node map disagree on."""
    return comparisons.battery_register_reconciliation(
        *(_t(spark, tables_dir, t) for t in ("master_list", "gen_capabilities", "resource_nodes", "lmp")))


def fleet_capture_rate(spark, tables_dir):
    """Monthly share of the spread at battery nodes that the fleet turned into energy revenue."""
    return comparisons.fleet_capture_rate(
        *(_t(spark, tables_dir, t) for t in ("lmp", "market_revenue", "fleet_capacity", "master_list", "resource_nodes")))


def fleet_dispatch_report(spark, tables_dir, hub=comparisons.HUB):
    """Energy, prices and cycles of the battery fleet per local day."""
    return grid.fleet_dispatch_report(*(_t(spark, tables_dir, t) for t in ("fuel_mix", "lmp", "fleet_capacity")), hub)


def battery_capacity_history(spark, tables_dir):
    """Each battery's capacity over time, as runs of days."""
    return assets.battery_capacity_history(_t(spark, tables_dir, "gen_capabilities"))


def day_ahead_price_forecast(spark, tables_dir):
    """Hourly day-ahead prices beside forecasts made from earlier days."""
    return day_ahead.day_ahead_price_forecast(_t(spark, tables_dir, "lmp"))


def day_ahead_schedule_backtest(spark, tables_dir):
    """Monthly real-time spread earned by schedules made from day-ahead prices."""
    return day_ahead.day_ahead_schedule_backtest(_t(spark, tables_dir, "lmp"))
