"""Curation: raw tables into typed, deduplicated tables in market time, published as Parquet.

Every curation checks its required columns while the plan is built, before a row is read.
Tables change as a whole (see ``gridspark.sources.published``), so a stopped run leaves the old
table, a rerun gives the same one, and results returned earlier stay readable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.time import market_time, strip_offset
from gridspark.functions.values import nan_to_null
from gridspark.operators import assets
from gridspark.operators.prices import market_code
from gridspark.session import output_dir
from gridspark.sources.published import publish, read_published, upsert
from gridspark.sources.tables import FUEL_COLUMNS, read_table, require_columns

PRICE_COLUMNS = ("node", "market", "ts_utc", "timestamp", "opr_dt", "lmp", "energy_price", "congestion_price",
                 "loss_price")


def curated_location(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stable location of a curated table built from ``tables_dir``, under the shared folder."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_dir(spark, "curated", tag, run_id=name)


def _month(local_ts: str = "timestamp"):
    return F.trunc(F.to_date(local_ts), "month").alias("month")


# ---------------------------------------------------------------- transforms


def curate_energy_prices(lmp: DataFrame) -> DataFrame:
    """One row per (node, market, interval) with market time; partition columns market and month."""
    require_columns(lmp, ["intervalstarttime", "node", "market_run_id", "lmp", "congestion_price"], "lmp")
    local = market_time("intervalstarttime")
    rows = lmp.where(F.col("market_run_id").isin("DAM", "RTM")).select(
        "node",
        market_code().alias("market"),
        F.col("intervalstarttime").alias("ts_utc"),
        local.alias("timestamp"),
        F.to_date(local).alias("opr_dt"),
        *[nan_to_null(c).alias(c) if c in lmp.columns else F.lit(None).cast("double").alias(c)
          for c in ("lmp", "energy_price", "congestion_price", "loss_price")],
    )
    return rows.dropDuplicates(["node", "market", "ts_utc"]).withColumn("month", F.trunc("opr_dt", "month"))


def curate_as_prices(anc: DataFrame) -> DataFrame:
    require_columns(anc, ["intervalstarttime", "anc_region", "market_run_id", "reg_up", "reg_down"], "anc_prices")
    local = market_time("intervalstarttime")
    rows = anc.where(F.col("market_run_id").isin("DAM", "RTM")).select(
        "anc_region",
        market_code().alias("market"),
        F.col("intervalstarttime").alias("ts_utc"),
        local.alias("timestamp"),
        *[nan_to_null(c).alias(c) if c in anc.columns else F.lit(None).cast("double").alias(c)
          for c in ("reg_up", "reg_down", "spin", "non_spin")],
    )
    return rows.dropDuplicates(["anc_region", "market", "ts_utc"]).withColumn("month", _month())


def curate_volumes(market_volume: DataFrame, drop_mislabelled: bool) -> DataFrame:
    """Contracted or index volumes: exact repeats once; optionally without the mislabelled labels."""
    require_columns(market_volume, ["timestamp", "market", "volume_mw"], "market_volume")
    df = market_volume.dropDuplicates()
    if drop_mislabelled:
        df = df.where(F.col("market").isNull() | ~F.col("market").isin("ifm nr", "fmm nr"))
    period = F.col("period_length") if "period_length" in market_volume.columns else F.lit(None).cast("int")
    return df.select(
        F.col("timestamp").alias("ts_utc"), market_time("timestamp").alias("timestamp"), "market",
        period.alias("period_length"), nan_to_null("volume_mw").alias("volume_mw"),
    ).withColumn("month", _month())


def curate_index_price(market_price: DataFrame) -> DataFrame:
    require_columns(market_price, ["timestamp", "market", "price"], "market_price")
    return market_price.dropDuplicates().select(
        F.col("timestamp").alias("ts_utc"), market_time("timestamp").alias("timestamp"), "market",
        nan_to_null("price").alias("price"), "price_unit",
    ).withColumn("month", _month())


def curate_index_revenue(market_revenue: DataFrame) -> DataFrame:
    require_columns(market_revenue, ["timestamp", "market", "revenue"], "market_revenue")
    return market_revenue.dropDuplicates(["timestamp", "market"]).select(
        F.col("timestamp").alias("ts_utc"), market_time("timestamp").alias("timestamp"), "market",
        nan_to_null("revenue").alias("revenue"),
    ).withColumn("month", _month())


def curate_index_capacity(fleet_capacity: DataFrame) -> DataFrame:
    require_columns(fleet_capacity, ["date", "mw_capacity"], "fleet_capacity")
    mwh = nan_to_null("mwh_capacity") if "mwh_capacity" in fleet_capacity.columns else F.lit(None).cast("double")
    return fleet_capacity.select(
        F.to_date("date").alias("date"), nan_to_null("mw_capacity").alias("mw_capacity"), mwh.alias("mwh_capacity")
    )


def curate_load(system_load: DataFrame) -> DataFrame:
    require_columns(system_load, ["interval_start_local", "load"], "system_load")
    return system_load.dropDuplicates(["interval_start_utc"]).select(
        F.col("interval_start_utc").alias("ts_utc"), strip_offset("interval_start_local").alias("timestamp"),
        nan_to_null("load").alias("load"),
    ).withColumn("month", _month())


def curate_fuel_mix(fuel_mix: DataFrame) -> DataFrame:
    require_columns(fuel_mix, ["interval_start_local", "solar", "wind"], "fuel_mix")
    fuels = [nan_to_null(f).alias(f) if f in fuel_mix.columns else F.lit(None).cast("double").alias(f)
             for f in FUEL_COLUMNS]
    return fuel_mix.dropDuplicates(["interval_start_utc"]).select(
        F.col("interval_start_utc").alias("ts_utc"), strip_offset("interval_start_local").alias("timestamp"), *fuels
    ).withColumn("month", _month())


def curate_renewables(renewables: DataFrame) -> DataFrame:
    require_columns(renewables, ["intervalstarttime", "renewable_type", "mw"], "renewables")
    return renewables.dropDuplicates(["intervalstarttime", "trading_hub", "renewable_type"]).select(
        F.col("intervalstarttime").alias("ts_utc"), market_time("intervalstarttime").alias("timestamp"),
        "trading_hub", "renewable_type", nan_to_null("mw").alias("mw"),
    ).withColumn("month", _month())


def curate_generator_capabilities(gen: DataFrame) -> DataFrame:
    require_columns(
        gen, ["resource_id", "energy_source", "net_dependable_capacity", "cod", "valid_from", "valid_to"],
        "gen_capabilities",
    )
    return gen.dropDuplicates()


def curate_resource_nodes(nodes: DataFrame) -> DataFrame:
    return assets.resource_nodes(nodes)


# ---------------------------------------------------------------- datasets


class Dataset(NamedTuple):
    """How one curated dataset comes from its raw table, and whether the order of the raw rows matters."""

    raw: str
    curate: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    partition_by: tuple[str, ...] = ("month",)
    ordered: bool = False


_VOLUME_COLUMNS = ("ts_utc", "timestamp", "market", "period_length", "volume_mw")

DATASETS = {
    "energy_prices": Dataset("lmp", curate_energy_prices, PRICE_COLUMNS, ("market", "month")),
    "as_prices": Dataset(
        "anc_prices", curate_as_prices,
        ("anc_region", "market", "ts_utc", "timestamp", "reg_up", "reg_down", "spin", "non_spin"), ("market", "month")),
    "contracted_volumes": Dataset("market_volume", lambda df: curate_volumes(df, True), _VOLUME_COLUMNS),
    "index_volume": Dataset("market_volume", lambda df: curate_volumes(df, False), _VOLUME_COLUMNS),
    "index_price": Dataset("market_price", curate_index_price, ("ts_utc", "timestamp", "market", "price", "price_unit")),
    "index_revenue": Dataset("market_revenue", curate_index_revenue, ("ts_utc", "timestamp", "market", "revenue")),
    "index_capacity": Dataset("fleet_capacity", curate_index_capacity, ("date", "mw_capacity", "mwh_capacity"), ()),
    "load": Dataset("system_load", curate_load, ("ts_utc", "timestamp", "load")),
    "fuel_mix": Dataset("fuel_mix", curate_fuel_mix, ("ts_utc", "timestamp", *FUEL_COLUMNS)),
    "renewables": Dataset("renewables", curate_renewables, ("ts_utc", "timestamp", "trading_hub", "renewable_type", "mw")),
    "generator_capabilities": Dataset(
        "gen_capabilities", curate_generator_capabilities,
        ("resource_id", "resource_name", "energy_source", "net_dependable_capacity", "pmax", "cod", "valid_from", "valid_to", "zone"), ()),
    "resource_nodes": Dataset("resource_nodes", curate_resource_nodes, ("RESOURCE_ID", "NODE_ID"), ()),
    "battery_master_list": Dataset("master_list", assets.battery_master_list, ("*",), (), True),
}


# ---------------------------------------------------------------- jobs


def _ingest(spark, tables_dir, name):
    """Curate a dataset from its raw table and publish it anew."""
    made = DATASETS[name]
    table = publish(made.curate(read_table(spark, tables_dir, made.raw)), curated_location(spark, tables_dir, name), made.partition_by)
    return table.select(*made.columns)


def ingest_energy_prices(spark, tables_dir):
    """Curated nodal prices, partitioned by market and local month."""
    return _ingest(spark, tables_dir, "energy_prices")


def ingest_as_prices(spark, tables_dir):
    """Curated ancillary service prices, partitioned by market and local month."""
    return _ingest(spark, tables_dir, "as_prices")


def ingest_contracted_volumes(spark, tables_dir):
    """Curated contracted volumes without the two mislabelled non-spinning labels."""
    return _ingest(spark, tables_dir, "contracted_volumes")


def ingest_index_volume(spark, tables_dir):
    """Curated index volumes, every label kept."""
    return _ingest(spark, tables_dir, "index_volume")


def ingest_index_price(spark, tables_dir):
    """Curated clearing prices per label in market time, price unit kept."""
    return _ingest(spark, tables_dir, "index_price")


def ingest_index_revenue(spark, tables_dir):
    """Curated 5-minute fleet revenue per label in market time, one row per instant and label."""
    return _ingest(spark, tables_dir, "index_revenue")


def ingest_index_capacity(spark, tables_dir):
    """Curated daily fleet capacity, nothing filled."""
    return _ingest(spark, tables_dir, "index_capacity")


def ingest_load(spark, tables_dir):
    """Curated 5-minute system load on the local wall clock written in the data."""
    return _ingest(spark, tables_dir, "load")


def ingest_fuel_mix(spark, tables_dir):
    """Curated 5-minute generation by fuel on the local wall clock written in the data."""
    return _ingest(spark, tables_dir, "fuel_mix")


def ingest_renewables(spark, tables_dir):
    """Curated hourly wind and solar output per trading hub in market time."""
    return _ingest(spark, tables_dir, "renewables")


def ingest_generator_capabilities(spark, tables_dir):
    """Curated capability versions, exact repeats once, instants kept."""
    return _ingest(spark, tables_dir, "generator_capabilities")


def ingest_resource_nodes(spark, tables_dir):
    """Curated resource-to-node pairs, repeats once."""
    return _ingest(spark, tables_dir, "resource_nodes")


def battery_master_list(spark, tables_dir):
    """The curated battery list: one row per single battery resource, latest operation date first."""
    return _ingest(spark, tables_dir, "battery_master_list").orderBy(F.desc_nulls_last("COD"))


# ---------------------------------------------------------------- merge


def merge_prices(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw prices into a curated price table by (node, market, ts_utc).

    A key already present takes the batch's row; only the months and markets the batch touches are
    read and written again.  Merging the same batch again changes nothing.
    """
    incoming = curate_energy_prices(batch).select(*PRICE_COLUMNS, "month")
    return upsert(incoming, table_path, ["node", "market", "ts_utc"], ["market", "month"]).select(*PRICE_COLUMNS)


def build_prices(spark: SparkSession, table_path: str, raw: DataFrame) -> DataFrame:
    """Create or rebuild a curated price table from raw prices."""
    rows = curate_energy_prices(raw).select(*PRICE_COLUMNS, "month")
    return publish(rows, table_path, ("market", "month")).select(*PRICE_COLUMNS)


def curated(spark: SparkSession, tables_dir: str, name: str, refresh: bool = False) -> DataFrame:
    """A curated dataset: read it when it has been built, otherwise (or with ``refresh``) build it first.

    Reading never narrows the table; callers apply their own ranges to the result.
    """
    if name not in DATASETS:
        raise ValueError(f"unknown dataset {name!r}; one of {sorted(DATASETS)}")
    existing = None if refresh else read_published(spark, curated_location(spark, tables_dir, name))
    return _ingest(spark, tables_dir, name) if existing is None else existing.select(*DATASETS[name].columns)
