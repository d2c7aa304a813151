"""Prices that the market operator corrects after publication.

A store holds three published tables: ``prices``, one row per node and day-ahead interval;
``spreads``, each node's daily spread; and ``replaced``, every price that a correction replaced.  A
batch first records what it will replace, then changes the prices, then the spreads of the days it
touches.  Each step can be repeated, so a batch applied again, or after a stop, ends in the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.arrays import top_bottom_spread
from gridspark.operators.prices import daily_observations, price_rows
from gridspark.sources.published import in_partitions_of, publish, read_published, upsert
from gridspark.session import ensure_checkpoint_dir


def _prices(lmp: DataFrame) -> DataFrame:
    rows = price_rows(lmp, "da").groupBy("node", "ts_utc", "day").agg(F.max("lmp").alias("lmp"))
    return rows.withColumn("month", F.trunc("day", "month"))


def _spreads(prices: DataFrame) -> DataFrame:
    daily = daily_observations(prices, ("node", "month"))
    return daily.select("node", "day", top_bottom_spread("obs", 4).alias("spread"), "month")


def build_price_store(store: str, lmp: DataFrame) -> None:
    """Day-ahead prices and their daily spreads, from raw prices."""
    prices = publish(_prices(lmp), os.path.join(store, "prices"), ["month"])
    publish(_spreads(prices), os.path.join(store, "spreads"), ["month"])


def apply_price_corrections(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Replace prices by a batch of raw ones and update the spreads of the nodes and days it touches.

    Returns one row per node and day of the batch: how many intervals it corrects, and the spread
    before and after.
    """
    ensure_checkpoint_dir(spark)
    new = _prices(batch).checkpoint()
    months = in_partitions_of(new, ["month"])
    old = read_published(spark, os.path.join(store, "prices")).where(months)
    replaced = new.withColumnRenamed("lmp", "corrected").join(old.select("node", "ts_utc", "lmp"), ["node", "ts_utc"])
    replaced = replaced.where(~F.col("lmp").eqNullSafe(F.col("corrected"))).select("node", "ts_utc", "lmp", "corrected", "month")
    upsert(replaced, os.path.join(store, "replaced"), ["node", "ts_utc", "lmp", "corrected"], ["month"])
    prices = upsert(new, os.path.join(store, "prices"), ["node", "ts_utc"], ["month"])

    touched = new.groupBy("node", "day").agg(F.count("*").alias("n_corrected"))
    before = read_published(spark, os.path.join(store, "spreads")).where(months).select("node", "day", F.col("spread").alias("spread_before"))
    after = _spreads(prices.where(months).join(touched, ["node", "day"], "left_semi")).checkpoint()
    upsert(after, os.path.join(store, "spreads"), ["node", "day"], ["month"])
    return touched.join(before, ["node", "day"], "left").join(after.select("node", "day", F.col("spread").alias("spread_after")), ["node", "day"]).select(
        "node", "day", "n_corrected", "spread_before", "spread_after")
