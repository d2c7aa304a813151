"""What day-ahead prices are worth to a battery that has to plan: forecasts of them, and schedules made from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.arrays import array_sum
from gridspark.functions.time import month_start, utc_hour_start
from gridspark.functions.values import safe_divide
from gridspark.operators.prices import price_rows

FORECAST_DAYS = 14
MIN_EARLIER_DAYS = 3


def day_ahead_price_forecast(lmp: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Each node's hourly day-ahead prices beside a forecast made from earlier local days only.

    The forecast is the node's mean price at the same local hour over the last ``days`` days; if it had none
    then, the mean of all its earlier prices.  Hours of nodes with prices on fewer than three
    earlier days are left out.
    """
    rows = price_rows(lmp, "da").where("lmp IS NOT NULL").groupBy("node", "ts_utc", "timestamp", "day").agg(F.max("lmp").alias("actual"))
    rows = rows.select("node", "ts_utc", F.hour("timestamp").alias("hour"), F.unix_date("day").alias("day"), "actual").repartition("node")
    by_day = Window.partitionBy("node").orderBy("day")
    same_hour = Window.partitionBy("node", "hour").orderBy("day").rangeBetween(-days, -1)
    found = rows.select(
        "node", F.col("ts_utc").alias("hour_utc"),
        F.coalesce(F.avg("actual").over(same_hour), F.avg("actual").over(by_day.rangeBetween(Window.unboundedPreceding, -1))).alias("forecast"),
        "actual", (F.dense_rank().over(by_day) - 1).alias("earlier_days"))
    return found.where(F.col("earlier_days") >= MIN_EARLIER_DAYS).drop("earlier_days")


def day_ahead_schedule_backtest(lmp: DataFrame, hours: int = 4) -> DataFrame:
    """Monthly real-time spread of a battery whose hours day-ahead prices choose, beside the best possible one.

    On each local day it charges in the ``hours`` cheapest day-ahead hours and discharges in the
    dearest, at the mean real-time price of each hour.  Days need twice as many hours with both prices.
    """
    rows = price_rows(lmp).where("lmp IS NOT NULL").withColumn("hour_utc", utc_hour_start("ts_utc"))
    planned = (F.col("market") == "da") & (F.col("ts_utc") == F.col("hour_utc"))
    hourly = rows.groupBy("node", "hour_utc").agg(
        F.min("day").alias("day"), F.max(F.when(planned, F.col("lmp"))).alias("da"),
        F.collect_set(F.when(F.col("market") == "rt", F.struct("ts_utc", "lmp"))).alias("rt"))
    hourly = hourly.where("da IS NOT NULL AND size(rt) > 0").withColumn("rt", array_sum(F.col("rt.lmp")) / F.size("rt"))
    daily = hourly.groupBy("node", "day").agg(F.array_sort(F.collect_list(F.struct("da", "hour_utc", "rt"))).alias("plan")).where(F.size("plan") >= 2 * hours)

    def spread(prices):
        return array_sum(F.slice(prices, -hours, hours)) - array_sum(F.slice(prices, 1, hours))

    daily = daily.select("node", "day", spread(F.col("plan.rt")).alias("planned"), spread(F.array_sort("plan.rt")).alias("best"))
    months = daily.groupBy("node", month_start("day").alias("month")).agg(
        F.count("*").alias("n_days"), F.avg("planned").alias("planned_spread"), F.avg("best").alias("best_spread"))
    return months.withColumn("capture_rate", safe_divide(F.col("planned_spread"), F.col("best_spread")))
