"""Bringing market data in from an outside source and keeping the curated tables up to date.

A store is a folder with ``landed/<raw table>``, the source's rows as they came, and
``curated/<dataset>``.  Both hold published tables, which exist only once they are complete, so a
run that was stopped is simply continued by the next one.  A source is a function that returns a raw
table by name, or None when it has no such table; ``gridspark.sources.tables.read_source`` reads from
catalogs, statements and JDBC.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.time import market_time
from gridspark.operators.assets import with_table_order
from gridspark.plans.curation import DATASETS, curated_location
from gridspark.sources.published import publish, read_published
from gridspark.sources.tables import read_table

Source = Callable[[str], DataFrame | None]

#: The datasets that are series in time, with the raw column their rows' local day comes from.
SERIES = {
    "energy_prices": "intervalstarttime", "as_prices": "intervalstarttime", "contracted_volumes": "timestamp", "index_volume": "timestamp",
    "index_price": "timestamp", "index_revenue": "timestamp", "index_capacity": "date", "load": "interval_start_utc",
    "fuel_mix": "interval_start_utc", "renewables": "intervalstarttime",
}


def folder_source(spark: SparkSession, tables_dir: str) -> Source:
    """A folder of raw tables as an outside source."""

    def read(name: str) -> DataFrame | None:
        try:
            return read_table(spark, tables_dir, name)
        except AnalysisException as problem:
            if problem.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    return read


def _landed(store: str, raw: str) -> str:
    return os.path.join(store, "landed", raw)


def _curated(store: str, dataset: str) -> str:
    return os.path.join(store, "curated", dataset)


def load_datasets(spark: SparkSession, store: str, source: Source, refresh: bool = False, datasets: Iterable[str] = tuple(DATASETS)
                  ) -> dict[str, DataFrame]:
    """The curated datasets of a store, made where they are missing.

    A saved dataset is used as it is.  Otherwise its landed rows are curated, and where there are none
    either, the source's rows are landed first.  ``refresh`` starts from the source again.
    """
    found, fresh = {}, set()
    for name in datasets:
        made = DATASETS[name]
        table = None if refresh else read_published(spark, _curated(store, name))
        if table is None:
            raw = read_published(spark, _landed(store, made.raw)) if not refresh or made.raw in fresh else None
            if raw is None:
                rows = source(made.raw)
                if rows is None:
                    raise LookupError(f"{name}: the source has no table {made.raw}" + ("" if refresh else ", and no rows were landed earlier"))
                if made.ordered:
                    rows = with_table_order(rows).orderBy("_file", "_row").drop("_file", "_row")
                raw = publish(rows, _landed(store, made.raw), in_order=made.ordered)
                fresh.add(made.raw)
            table = publish(made.curate(raw), _curated(store, name), made.partition_by)
        found[name] = table.select(*made.columns)
    return found


def load_all_datasets(spark, tables_dir, refresh=False):
    """Land, curate and save every dataset, or reuse what is saved; one row of counts per dataset."""
    store = curated_location(spark, tables_dir, "store")
    tables, reports = load_datasets(spark, store, folder_source(spark, tables_dir), refresh), []
    nothing = F.lit(None).cast("timestamp")
    for name, table in tables.items():
        raw = read_published(spark, _landed(store, DATASETS[name].raw))
        ts = F.col("ts_utc") if "ts_utc" in table.columns else nothing
        reports.append(table.agg(F.lit(None).cast("long").alias("landed"), F.count("*").alias("curated"), F.min(ts).alias("first"), F.max(ts).alias("last"))
                       .withColumn("dataset", F.lit(name)))
        reports.append(raw.agg(F.count("*").alias("landed"), F.lit(None).cast("long").alias("curated"), F.max(nothing).alias("first"), F.max(nothing).alias("last"))
                       .withColumn("dataset", F.lit(name)))
    return reduce(DataFrame.unionByName, reports).groupBy("dataset").agg(
        F.max("landed").alias("landed_rows"), F.max("curated").alias("curated_rows"), F.max("first").alias("first_ts"), F.max("last").alias("last_ts"))


def _day(name: str):
    """Local day of a raw row."""
    time = SERIES[name]
    return F.to_date(time) if time == "date" else F.to_date(market_time(time))


def _day_of_curated(name: str):
    return F.to_date("date" if SERIES[name] == "date" else "timestamp")


def add_missing_days(spark: SparkSession, store: str, source: Source, datasets: Iterable[str] = tuple(SERIES)) -> DataFrame:
    """Add the local days that stored series lack and the source has; one row of counts per dataset.

    Only those days' rows are taken from the source, and all days of a dataset appear at once.
    Days that are stored are taken to be complete.
    """
    rows = []
    for name in datasets:
        made, path = DATASETS[name], _curated(store, name)
        raw, table = source(made.raw), read_published(spark, path)
        if raw is None or table is None:
            raise LookupError(f"{name}: {'the source has no table ' + made.raw if raw is None else 'nothing is stored yet'}")
        before = table.groupBy(_day_of_curated(name).alias("day")).count().collect()
        days = {r.day for r in raw.select(_day(name).alias("day")).distinct().collect()} - {r.day for r in before} - {None}
        n_before, added = sum(r["count"] for r in before), []
        if days:
            wanted = raw.where(_day(name).isin(sorted(days)))
            table = publish(made.curate(wanted), path, made.partition_by, "add")
            added = table.where(_day_of_curated(name).isin(sorted(days))).groupBy(_day_of_curated(name).alias("day")).count().collect()
        n_added = sum(r["count"] for r in added)
        rows.append((name, n_before, n_added, n_before + n_added, len(added)))
    return spark.createDataFrame(rows, "dataset string, rows_before long, rows_added long, rows_after long, days_added long")
