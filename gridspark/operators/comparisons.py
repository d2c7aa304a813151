"""Comparisons of tables and series that should tell the same story."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.arrays import top_bottom_spread
from gridspark.functions.labels import label_service
from gridspark.functions.time import market_time, month_start
from gridspark.functions.values import nan_to_null, safe_divide
from gridspark.operators.arbitrage import battery_power
from gridspark.operators.assets import BATTERY_SOURCE
from gridspark.operators.prices import daily_observations, price_rows, spread_size
from gridspark.operators.revenue import capacity_by_day

HUB = "HUB_MERIDIAN-APND"


def _local_day(ts: str):
    return F.to_date(market_time(ts)).alias("day")


def _daily_revenue(market_revenue: DataFrame) -> DataFrame:
    """Sum of non-null revenue per label and local day, copies once."""
    rows = market_revenue.where("market IS NOT NULL").dropDuplicates(["timestamp", "market"])
    return rows.groupBy("market", _local_day("timestamp")).agg(F.sum(nan_to_null("revenue")).alias("revenue"))


def index_revenue_reconciliation(market_revenue: DataFrame, market_price: DataFrame, market_volume: DataFrame) -> DataFrame:
    """Reported fleet revenue beside clearing price times volume, per label and local day.

    Differing rows of one instant and label are averaged first.  A label and day that only one side
    knows is kept, with nulls on the other.
    """

    def averaged(table: DataFrame, *values: str) -> DataFrame:
        rows = table.where("market IS NOT NULL").dropDuplicates()
        return rows.groupBy("timestamp", "market").agg(*(F.avg(nan_to_null(F.col(v).cast("double"))).alias(v) for v in values))

    pairs = averaged(market_price, "price").join(averaged(market_volume, "volume_mw", "period_length"), ["timestamp", "market"])
    pairs = pairs.where("price IS NOT NULL AND volume_mw IS NOT NULL").groupBy("market", _local_day("timestamp")).agg(
        F.sum(F.col("price") * F.col("volume_mw") * F.col("period_length") / 60).alias("implied_revenue"), F.count("*").alias("n_pairs"))
    reported = _daily_revenue(market_revenue).where("revenue IS NOT NULL").withColumnRenamed("revenue", "reported_revenue")
    # Both sides have one row per label and day, so stacking and grouping matches them like a full outer join.
    both = reported.unionByName(pairs, allowMissingColumns=True).groupBy("market", "day").agg(
        F.max("reported_revenue").alias("reported_revenue"), F.max("implied_revenue").alias("implied_revenue"),
        F.coalesce(F.max("n_pairs"), F.lit(0)).alias("n_pairs"))
    return both.withColumn("difference", F.col("reported_revenue") - F.col("implied_revenue"))


def battery_pricing_nodes(master_list: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct pricing nodes of single battery resources with an operation date, as ``node``."""
    batteries = battery_power(master_list).select("RESOURCE_ID")
    return nodes.join(batteries, "RESOURCE_ID", "left_semi").select(F.col("NODE_ID").alias("node")).where("node IS NOT NULL").distinct()


def _daily_spreads(lmp: DataFrame, nodes: DataFrame, market: str = "da") -> DataFrame:
    """Non-null four-hour spreads of the given nodes per local day."""
    rows = price_rows(lmp.join(nodes, "node", "left_semi"), market)
    daily = daily_observations(rows, ("node",))
    return daily.select("node", "day", top_bottom_spread("obs", spread_size(market, 4)).alias("spread")).where("spread IS NOT NULL")


def node_price_correlation(lmp: DataFrame, master_list: DataFrame, nodes: DataFrame, market: str = "da", hub: str = HUB) -> DataFrame:
    """Monthly correlation of each battery node's daily spread with the trading hub's, over days both have one."""
    at_nodes = _daily_spreads(lmp, battery_pricing_nodes(master_list, nodes), market)
    at_hub = _daily_spreads(lmp.where(F.col("node") == hub), lmp.sparkSession.createDataFrame([(hub,)], "node string"), market)
    # The hub has one row per calendar day.
    days = at_nodes.join(F.broadcast(at_hub.select("day", F.col("spread").alias("hub_spread"))), "day")
    changes = (F.min("spread") < F.max("spread")) & (F.min("hub_spread") < F.max("hub_spread"))
    # Spark's corr divides by zero on constant series, whatever is made of its result.
    correlation = F.try_divide(F.covar_pop("spread", "hub_spread"), F.stddev_pop("spread") * F.stddev_pop("hub_spread"))
    return days.groupBy("node", month_start("day").alias("month")).agg(
        F.count("*").alias("n_days"), F.when(changes, correlation).alias("correlation"))


def zone_price_separation(lmp: DataFrame, node_zones: DataFrame, market: str = "da") -> DataFrame:
    """Monthly differences between the mean prices of each two zones.

    Rows are shuffled once, by interval; copies, zone means and pairs are then worked out where they lie.
    """
    zones = node_zones.where("zone IS NOT NULL").groupBy("node").agg(F.min("zone").alias("zone"))
    rows = price_rows(lmp, market).where("lmp IS NOT NULL").select("node", "ts_utc", F.trunc("day", "month").alias("month"), "lmp")
    rows = rows.join(zones, "node").repartition("ts_utc")
    once = rows.groupBy("ts_utc", "month", "zone", "node").agg(F.max("lmp").alias("lmp"))
    means = once.groupBy("ts_utc", "month", "zone").agg(F.avg("lmp").alias("price"))
    by_time = means.groupBy("ts_utc", "month").agg(F.array_sort(F.collect_list(F.struct("zone", "price"))).alias("zones"))
    pairs = F.expr("""flatten(transform(zones, (a, i) -> transform(slice(zones, i + 2, size(zones)),
        b -> named_struct('zone_a', a.zone, 'zone_b', b.zone, 'difference', a.price - b.price))))""")
    apart = by_time.select("month", F.inline(pairs))
    return apart.groupBy("zone_a", "zone_b", "month").agg(
        F.count("*").alias("n_intervals"), F.avg("difference").alias("mean_difference"), F.avg(F.abs("difference")).alias("mean_abs_difference"),
        F.max(F.abs("difference")).alias("max_abs_difference"))


def battery_register_reconciliation(master_list: DataFrame, gen_capabilities: DataFrame, nodes: DataFrame, lmp: DataFrame) -> DataFrame:
    """Batteries of either register with both capacities and how many of their pricing nodes have prices."""
    units = master_list.where(F.col("ENERGY_SOURCE") == BATTERY_SOURCE).dropDuplicates(["RESOURCE_ID", "GEN_UNIT_NAME"])
    listed = units.groupBy(F.col("RESOURCE_ID").alias("resource_id")).agg(
        F.lit(True).alias("in_master_list"), F.sum(nan_to_null("NET_DEPENDABLE_CAPACITY")).alias("master_mw"))
    latest = F.max(F.struct("valid_from", nan_to_null("net_dependable_capacity").alias("mw")))["mw"]
    versions = gen_capabilities.where(F.col("energy_source") == BATTERY_SOURCE).groupBy("resource_id").agg(
        F.lit(True).alias("in_capabilities"), latest.alias("capability_mw"))
    priced = lmp.where(nan_to_null("lmp").isNotNull()).select(F.col("node").alias("NODE_ID")).distinct().withColumn("priced", F.lit(1))
    at_nodes = nodes.select(F.col("RESOURCE_ID").alias("resource_id"), "NODE_ID").distinct().join(priced, "NODE_ID", "left")
    at_nodes = at_nodes.groupBy("resource_id").agg(F.count("NODE_ID").alias("n_nodes"), F.count("priced").alias("n_priced_nodes"))
    return listed.join(versions, "resource_id", "full").join(at_nodes, "resource_id", "left").select(
        "resource_id", F.coalesce("in_master_list", F.lit(False)).alias("in_master_list"),
        F.coalesce("in_capabilities", F.lit(False)).alias("in_capabilities"), "master_mw", "capability_mw",
        (F.col("capability_mw") - F.col("master_mw")).alias("mw_difference"),
        F.coalesce("n_nodes", F.lit(0)).alias("n_nodes"), F.coalesce("n_priced_nodes", F.lit(0)).alias("n_priced_nodes"))


def fleet_capture_rate(lmp: DataFrame, market_revenue: DataFrame, fleet_capacity: DataFrame, master_list: DataFrame, nodes: DataFrame) -> DataFrame:
    """Monthly energy revenue of the fleet per megawatt beside the mean day-ahead spread at battery nodes.

    A day counts when it has revenue, a positive capacity and a spread.
    """
    revenue = _daily_revenue(market_revenue.where(label_service("market") == "energy")).groupBy("day").agg(F.sum("revenue").alias("revenue"))
    available = _daily_spreads(lmp, battery_pricing_nodes(master_list, nodes)).groupBy("day").agg(F.avg("spread").alias("available"))
    days = revenue.join(capacity_by_day(fleet_capacity), "day").join(available, "day").where("revenue IS NOT NULL AND capacity > 0")
    months = days.groupBy(month_start("day").alias("month")).agg(
        F.count("*").alias("n_days"), F.sum(F.col("revenue") / F.col("capacity")).alias("earned"), F.sum("available").alias("available"))
    return months.withColumn("capture_rate", safe_divide(F.col("earned"), F.col("available")))
