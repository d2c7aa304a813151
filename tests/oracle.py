"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "lmp", "anc_prices", "market_revenue", "market_volume", "market_price", "fleet_capacity",
    "system_load", "fuel_mix", "renewables", "gen_capabilities", "master_list", "resource_nodes",
    "storage_ratings", "node_zones",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return int(v.timestamp() * 1_000_000)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def spark_rows(df: DataFrame, digits: int = 6):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f"`{f.name}`")).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.date_format(F.col(f"`{f.name}`"), "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return [tuple(_norm(v, digits) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, digits: int = 6):
    out = []
    for r in con.execute(sql).fetchall():
        row = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                row.append(v.strftime("%Y-%m-%d %H:%M:%S"))
            else:
                row.append(_norm(v, digits))
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else (x if x is not None else 0))
                 for x in row)


def assert_same(spark_df: DataFrame, con, sql: str, digits: int = 6):
    a = sorted(spark_rows(spark_df, digits), key=_key)
    b = sorted(duck_rows(con, sql, digits), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"column counts differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"
