"""What a battery could earn at its node with the power and energy it really has.

The best schedule of a day is found in one pass over its prices, one hour after another.  The pass
carries the value of stored energy: a list of what each further megawatt-hour in store is worth,
cheapest first.  An hour with price p offers to buy or to sell the full power at p.  That puts twice
the power into the list at p; selling the full power right away earns p and is paid for from the cheap
end of the list; what exceeds the store falls off the dear end.  What was bought too early is thereby
taken back, so no later hour can reveal a better schedule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.arrays import non_null_values
from gridspark.functions.values import nan_to_null
from gridspark.operators.assets import BATTERY_SOURCE
from gridspark.operators.prices import daily_observations, price_rows


def best_earnings(prices: str, hours: str) -> Column:
    """The most that one megawatt with room for ``hours`` of full power earns on an array of hourly prices in order.

    Both are column names.  The store is empty before and after, losses are left out, and idling is always possible.
    """
    held = "ARRAY<STRUCT<price: DOUBLE, hours: DOUBLE>>"
    # Settling an hour: the cheapest stored hours cover one hour of sales, the next ones stay while there is room.
    settled = f"""aggregate(
        array_sort(concat(state.held, array(struct(p AS price, 2D AS hours)))),
        CAST(struct(1D, {hours}, 0D, array()) AS STRUCT<unsold: DOUBLE, room: DOUBLE, paid: DOUBLE, held: {held}>),
        (s, v) -> named_struct(
            'unsold', s.unsold - least(v.hours, s.unsold),
            'room', s.room - least(v.hours - least(v.hours, s.unsold), s.room),
            'paid', s.paid + v.price * least(v.hours, s.unsold),
            'held', IF(v.hours > s.unsold AND s.room > 0,
                       concat(s.held, array(named_struct('price', v.price, 'hours', least(v.hours - s.unsold, s.room)))), s.held)))"""
    return F.expr(f"""aggregate(
        {prices}, CAST(struct(0D, array()) AS STRUCT<earned: DOUBLE, held: {held}>),
        (state, p) -> transform(array({settled}), s -> named_struct('earned', state.earned + p - s.paid, 'held', s.held))[0]).earned""")


def battery_power(master_list: DataFrame) -> DataFrame:
    """Power of each single battery resource with an operation date: the sum over its units, copies once."""
    units = master_list.where(
        (F.col("RESOURCE_AGG_TYPE") == "N") & (F.col("ENERGY_SOURCE") == BATTERY_SOURCE) & F.col("COD").isNotNull())
    units = units.dropDuplicates(["RESOURCE_ID", "GEN_UNIT_NAME"])
    return units.groupBy("RESOURCE_ID").agg(F.sum(nan_to_null("NET_DEPENDABLE_CAPACITY")).alias("power_mw"))


def battery_arbitrage_capture(lmp: DataFrame, master_list: DataFrame, nodes: DataFrame, storage_ratings: DataFrame) -> DataFrame:
    """The most each battery could earn per local day at each of its nodes on day-ahead prices, without losses.

    Hours without a price stay idle.  Batteries without positive power and energy give no rows.
    """
    energy = storage_ratings.groupBy("RESOURCE_ID").agg(F.max(nan_to_null("MAX_STORED_MWH")).alias("energy_mwh"))
    batteries = battery_power(master_list).join(energy, "RESOURCE_ID").where("power_mw > 0 AND energy_mwh > 0")
    sites = batteries.join(nodes.select("RESOURCE_ID", "NODE_ID").where("NODE_ID IS NOT NULL").distinct(), "RESOURCE_ID")
    prices = price_rows(lmp.join(sites.select(F.col("NODE_ID").alias("node")).distinct(), "node", "left_semi"), "da").where("lmp IS NOT NULL")
    days = daily_observations(prices, ("node",)).select(F.col("node").alias("NODE_ID"), "day", non_null_values("obs").alias("prices"))
    sized = sites.join(days, "NODE_ID").withColumn("full_hours", F.col("energy_mwh") / F.col("power_mw"))
    earned = sized.withColumn("captured_spread", best_earnings("prices", "full_hours"))
    return earned.select(
        "RESOURCE_ID", "NODE_ID", "day", "power_mw", "energy_mwh", (F.col("captured_spread") * F.col("power_mw")).alias("revenue"), "captured_spread")
