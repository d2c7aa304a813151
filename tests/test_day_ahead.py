"""Forecasts look back only and beat the price of a day before; corrections change what they touch and nothing else."""

import os

from pyspark.sql import functions as F

from gridspark.operators import day_ahead
from gridspark.operators.prices import price_rows
from gridspark.plans import corrections
from gridspark.sources.published import read_published
from gridspark.sources.tables import read_table

from .conftest import data_root
from .oracle import spark_rows


def _rounded(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in spark_rows(df))


def test_forecasts_beat_yesterday(spark):
    lmp = read_table(spark, os.path.join(data_root(), "sf0.1"), "lmp")
    found = day_ahead.day_ahead_price_forecast(lmp)
    before = found.select("node", (F.unix_seconds("hour_utc") + 86400).alias("at"), F.col("actual").alias("yesterday"))
    both = found.withColumn("at", F.unix_seconds("hour_utc")).join(before, ["node", "at"])
    n, ours, naive = both.agg(F.count("*"), F.avg(F.abs(F.col("forecast") - F.col("actual"))), F.avg(F.abs(F.col("yesterday") - F.col("actual")))).first()
    assert n > 1000 and ours <= 0.8 * naive
    assert found.where("forecast IS NULL OR isnan(forecast)").isEmpty()


def test_forecasts_use_earlier_days_only(spark, sf_dir):
    lmp = read_table(spark, sf_dir, "lmp").where("market_run_id = 'DAM'")
    day = price_rows(lmp, "da").agg(F.max("day")).first()[0]
    late = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit("America/Los_Angeles"), F.col("intervalstarttime").cast("timestamp_ntz"))) >= F.lit(day)
    changed = lmp.withColumn("lmp", F.when(late, F.col("lmp") * 7 + 1).otherwise(F.col("lmp")))
    assert _rounded(day_ahead.day_ahead_price_forecast(lmp).drop("actual")) == _rounded(day_ahead.day_ahead_price_forecast(changed.union(changed)).drop("actual"))


def test_corrections_equal_building_from_corrected_prices(spark, sf_dir, scratch):
    lmp = read_table(spark, sf_dir, "lmp").where("market_run_id = 'DAM'")
    wrong = F.expr("pmod(xxhash64(node, intervalstarttime), 40) = 0")
    batch = lmp.where(wrong).withColumn("lmp", F.lit(-5.0))
    store, whole = os.path.join(scratch, "store"), os.path.join(scratch, "whole")
    corrections.build_price_store(store, lmp)
    report = corrections.apply_price_corrections(spark, store, batch)
    first = _rounded(report)
    corrections.build_price_store(whole, lmp.withColumn("lmp", F.when(wrong, F.lit(-5.0)).otherwise(F.col("lmp"))))

    def tables(folder, *names):
        return [_rounded(read_published(spark, os.path.join(folder, name))) for name in names]

    assert tables(store, "prices", "spreads") == tables(whole, "prices", "spreads")
    replaced = tables(store, "replaced")
    assert len(replaced[0]) == batch.select("node", "intervalstarttime").distinct().count() > 0
    corrections.apply_price_corrections(spark, store, batch)
    assert tables(store, "prices", "spreads") == tables(whole, "prices", "spreads") and tables(store, "replaced") == replaced
    assert _rounded(report) == first
