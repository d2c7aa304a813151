"""Raw tables as the market operator's reports and the warehouse deliver them.

Each table has a declared schema.  Jobs name the columns they need and fail while the
plan is built, before any row is read, when one is missing.  Extra columns pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "lmp": (
        "intervalstarttime timestamp, intervalendtime timestamp, opr_dt date, opr_hr int, opr_interval int, "
        "node string, market_run_id string, lmp double, energy_price double, congestion_price double, "
        "loss_price double, price_unit string"
    ),
    "anc_prices": (
        "intervalstarttime timestamp, intervalendtime timestamp, opr_dt date, opr_hr int, opr_interval int, "
        "anc_region string, market_run_id string, reg_up double, reg_down double, spin double, non_spin double, "
        "price_unit string"
    ),
    "market_revenue": "timestamp timestamp, date date, market string, revenue double",
    "market_volume": "timestamp timestamp, date date, period_length int, market string, volume_mw double",
    "market_price": "timestamp timestamp, date date, market string, price double, price_unit string",
    "fleet_capacity": "date date, mw_capacity double, mwh_capacity double",
    "system_load": (
        "interval_start_local string, interval_start_utc timestamp, interval_end_local string, "
        "interval_end_utc timestamp, load double"
    ),
    "fuel_mix": (
        "interval_start_local string, interval_start_utc timestamp, interval_end_local string, "
        "interval_end_utc timestamp, solar double, wind double, geothermal double, biomass double, biogas double, "
        "small_hydro double, coal double, nuclear double, large_hydro double, imports double, other double, "
        "natural_gas double, batteries double"
    ),
    "renewables": (
        "intervalstarttime timestamp, intervalendtime timestamp, opr_dt date, opr_hr int, opr_interval int, "
        "market_run_id string, trading_hub string, renewable_type string, mw double"
    ),
    "gen_capabilities": (
        "resource_id string, resource_name string, energy_source string, net_dependable_capacity double, "
        "pmax double, cod timestamp, valid_from timestamp, valid_to timestamp, zone string"
    ),
    "master_list": (
        "RESOURCE_ID string, GEN_UNIT_NAME string, RESOURCE_AGG_TYPE string, RESOURCE_TYPE string, "
        "OWNER_OR_QF string, ENERGY_SOURCE string, ZONE string, PTO_AREA string, COD string, BAA_ID string, "
        "UDC string, NET_DEPENDABLE_CAPACITY double, NAMEPLATE_CAPACITY double"
    ),
    "resource_nodes": "RESOURCE_ID string, NODE_ID string",
    "storage_ratings": "RESOURCE_ID string, MAX_STORED_MWH double",
    "node_zones": "node string, zone string",
}

FUEL_COLUMNS = (
    "solar", "wind", "geothermal", "biomass", "biogas", "small_hydro", "coal", "nuclear",
    "large_hydro", "imports", "other", "natural_gas", "batteries",
)


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs."""


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def require_columns(df: DataFrame, columns, dataset: str = "table") -> DataFrame:
    """Fail before any row is read when ``df`` lacks one of ``columns``."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnsError(f"{dataset} lacks required columns: {', '.join(missing)}")
    return df


def table_path(tables_dir: str, name: str) -> str:
    """A table is ``<name>.parquet`` (a file or a folder of files) in the tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, required=()) -> DataFrame:
    """A table with every column that any of its files has."""
    df = spark.read.option("mergeSchema", True).parquet(table_path(tables_dir, name))
    return require_columns(df, required, name)


def read_source(spark: SparkSession, table: str | None = None, sql: str | None = None, jdbc: dict | None = None,
                required=(), dataset: str = "source") -> DataFrame:
    """Load a warehouse table, a query result or a JDBC table, configured entirely by the caller.

    Exactly one of ``table`` (a catalog name), ``sql`` (a statement Spark runs) or ``jdbc``
    (options for Spark's JDBC source: ``url``, ``dbtable`` or ``query``, credentials, and
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` for parallel reads) is given.
    """
    given = [x for x in (table, sql, jdbc) if x]
    if len(given) != 1:
        raise ValueError("give exactly one of table, sql or jdbc")
    if table:
        df = spark.table(table)
    elif sql:
        df = spark.sql(sql)
    else:
        df = spark.read.format("jdbc").options(**jdbc).load()
    return require_columns(df, required, dataset)


def union_by_name(frames) -> DataFrame:
    """UNION ALL aligned by column name; a column absent from a frame is null there."""
    frames = list(frames)
    if not frames:
        raise ValueError("at least one DataFrame is needed")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
