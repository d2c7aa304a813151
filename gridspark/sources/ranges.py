"""Range reads of the raw tables.

Each keeps the rows whose range column lies in the half-open ``[first_date, final_date)``
(open-ended when ``final_date`` is None), all columns and repeats unchanged, ordered by
time.  Date columns are compared with dates; instants with midnight UTC of the bounds, so
the result does not depend on the session time zone and the predicate reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.time import date_lit, utc_midnight

MARKET_RUNS = {"da": "DAM", "rt": "RTM"}
MARKET_CODES = {v: k for k, v in MARKET_RUNS.items()}


def market_run(market: str) -> str:
    """``da`` (day-ahead) -> ``DAM``; ``rt`` (real-time) -> ``RTM``; anything else is an error."""
    try:
        return MARKET_RUNS[market]
    except (KeyError, TypeError):
        raise ValueError(f"market must be 'da' or 'rt', got {market!r}") from None


def _date_range(col: str, first_date, final_date):
    cond = F.col(col) >= date_lit(first_date)
    if final_date:
        cond = cond & (F.col(col) < date_lit(final_date))
    return cond


def _instant_range(col: str, first_date, final_date):
    cond = F.col(col) >= utc_midnight(first_date)
    if final_date:
        cond = cond & (F.col(col) < utc_midnight(final_date))
    return cond


def read_energy_prices(lmp: DataFrame, nodes, market: str = "da", first_date="2025-01-01",
                       final_date=None) -> DataFrame:
    """Nodal prices of one market run for the listed nodes, by operating date.

    ``nodes`` is a non-empty list of names, a one-column DataFrame of names, or None for every
    node.  A DataFrame is applied as a left semi join, so the list never passes through the
    driver.
    """
    run = market_run(market)
    df = lmp.where((F.col("market_run_id") == F.lit(run)) & _date_range("opr_dt", first_date, final_date))
    if nodes is None:
        pass
    elif isinstance(nodes, DataFrame):
        keys = nodes.select(F.col(nodes.columns[0]).alias("node")).where(F.col("node").isNotNull()).distinct()
        df = df.join(keys, "node", "left_semi")
    else:
        names = [n for n in ([nodes] if isinstance(nodes, str) else list(nodes))]
        if not names:
            raise ValueError("nodes must name at least one node")
        df = df.where(F.col("node").isin(names))
    return df.select(*lmp.columns).orderBy("intervalstarttime")


def read_as_prices(anc_prices: DataFrame, market: str = "da", first_date="2025-01-01", final_date=None) -> DataFrame:
    run = market_run(market)
    return (
        anc_prices.where((F.col("market_run_id") == F.lit(run)) & _date_range("opr_dt", first_date, final_date))
        .orderBy("intervalstarttime")
    )


def read_contracted_volumes(market_volume: DataFrame, first_date="2025-01-01", final_date=None) -> DataFrame:
    return market_volume.where(_date_range("date", first_date, final_date)).orderBy("timestamp")


def read_index_volume(market_volume: DataFrame, first_date="2025-01-01", final_date=None) -> DataFrame:
    return market_volume.where(_instant_range("timestamp", first_date, final_date)).orderBy("timestamp")


def read_index_price(market_price: DataFrame, first_date="2025-01-01", final_date=None) -> DataFrame:
    return market_price.where(_instant_range("timestamp", first_date, final_date)).orderBy("timestamp")


def read_index_revenue(market_revenue: DataFrame, first_date="2025-01-01", final_date=None) -> DataFrame:
    return market_revenue.where(_instant_range("timestamp", first_date, final_date)).orderBy("timestamp")


def read_index_capacity(fleet_capacity: DataFrame, first_date="2025-01-01", final_date=None) -> DataFrame:
    return fleet_capacity.where(_date_range("date", first_date, final_date)).orderBy("date")


def read_fuel_mix(fuel_mix: DataFrame, first_date="2025-01-01", final_date=None) -> DataFrame:
    return (
        fuel_mix.where(_instant_range("interval_start_utc", first_date, final_date))
        .select("interval_start_utc", "interval_start_local", "solar", "wind")
        .orderBy("interval_start_utc")
    )


def read_renewables(renewables: DataFrame, first_date="2025-01-01", final_date=None) -> DataFrame:
    return (
        renewables.where(_date_range("opr_dt", first_date, final_date))
        .select("intervalstarttime", "opr_dt", "trading_hub", "renewable_type", "mw")
        .orderBy("intervalstarttime")
    )


def read_generator_capabilities(gen_capabilities: DataFrame) -> DataFrame:
    return gen_capabilities
