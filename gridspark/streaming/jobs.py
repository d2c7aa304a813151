"""Streaming jobs.

Rows may arrive late, out of order and more than once, and by default every row counts, so no
watermark drops late data.  State is bounded where the semantics allow: per node and local day
a stream keeps the set of distinct ``(interval, price)`` pairs, at most 300 per day.
Deduplication of the raw feed and the load/generation join must remember every key they have
seen, so their state grows with the table; it is kept in the state store under the checkpoint,
partitioned by key.  Their ``max_delay`` option bounds it with a watermark instead, when
ignoring rows later than that is acceptable.

Results go to Parquet tables.  Aggregates are upserted by key from ``foreachBatch`` into published
tables partitioned by local month, so a late row rewrites only its month, a stop leaves the table before
or after the batch, and a batch replayed after a restart rewrites the same rows.  Append sinks use Spark's file sink, whose
log makes each batch's files visible exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspark.functions import arrays as A
from gridspark.functions.time import month_start, strip_offset
from gridspark.functions.values import nan_to_null
from gridspark.operators.prices import price_rows
from gridspark.sources.published import publish, read_published, upsert
from gridspark.sources.tables import schema_of


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A Parquet table as a stream.  ``path`` is a folder of files, or one file (read through its folder)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _run(writer, trigger: dict | None):
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if (trigger or {"availableNow": True}).get("availableNow") or (trigger or {}).get("once"):
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- daily interval sets


def daily_interval_sets(stream: DataFrame, market: str | None = None) -> DataFrame:
    """Per node, market and local day, the set of distinct ``(ts_utc, lmp)`` seen so far."""
    rows = price_rows(stream, market)
    return rows.groupBy("node", "market", "day").agg(
        F.collect_set(F.struct(F.col("ts_utc"), F.col("lmp"))).alias("obs")
    )


def spreads_from_sets(sets: DataFrame, n: int = 48) -> DataFrame:
    return sets.select(
        "node", "day", F.size("obs").cast("long").alias("n_rows"), A.top_bottom_spread("obs", n).alias("spread"),
    )


def negative_counts_from_sets(sets: DataFrame) -> DataFrame:
    return sets.select(
        "node", "market", "day", F.size("obs").cast("long").alias("n_rows"),
        A.count_where("obs", lambda o: o["lmp"] < 0).alias("n_negative"),
    )


def upsert_daily(rows: DataFrame, table: str, keys) -> None:
    """Insert or replace daily rows by key in a table partitioned by month.

    A day has one small row per node, so a folder for each day would cost more to write and list than
    its rows.  A table that still has such folders is first written again by month.
    """
    month = month_start("day")
    current = read_published(rows.sparkSession, table)
    if current is not None and "month" not in current.columns:
        publish(current.withColumn("month", month), table, ["month"])
    upsert(rows.withColumn("month", month), table, keys, ["month"])


def run_rt_daily_spreads(spark: SparkSession, source: str, table: str, checkpoint: str, trigger=None,
                         max_files_per_trigger=None):
    """Maintain each node's daily real-time TB4 spread (48 five-minute prices each side) as rows arrive."""
    sets = daily_interval_sets(stream_table(spark, source, schema_of("lmp"), max_files_per_trigger), "rt")

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_daily(spreads_from_sets(batch), table, ["node", "day"])

    writer = sets.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _run(writer, trigger)


def run_negative_price_counts(spark: SparkSession, source: str, table: str, checkpoint: str, trigger=None,
                              max_files_per_trigger=None):
    """Maintain counts of distinct and negatively priced intervals per node, market and local day."""
    sets = daily_interval_sets(stream_table(spark, source, schema_of("lmp"), max_files_per_trigger))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_daily(negative_counts_from_sets(batch), table, ["node", "market", "day"])

    writer = sets.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _run(writer, trigger)


# ---------------------------------------------------------------- append sinks


def deduplicated_prices(stream: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Each (node, market, interval) once, in market time.

    By default every key ever written stays in state, so a copy arriving at any later time is
    still dropped.  ``max_delay`` (such as ``"7 days"``) bounds the state instead: keys are
    forgotten once the watermark passes them, and a copy arriving later than that would be
    written again.
    """
    rows = price_rows(stream).select("node", "market", "ts_utc", "timestamp", "lmp")
    if max_delay:
        rows = rows.withWatermark("ts_utc", max_delay)
    return rows.dropDuplicates(["node", "market", "ts_utc"])


def run_price_dedup(spark: SparkSession, source: str, table: str, checkpoint: str, trigger=None,
                    max_files_per_trigger=None, max_delay: str | None = None):
    """Append every new interval of the raw price feed to the curated table exactly once."""
    out = deduplicated_prices(stream_table(spark, source, schema_of("lmp"), max_files_per_trigger), max_delay)
    writer = (
        out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    return _run(writer, trigger)


def net_load_stream(load: DataFrame, mix: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Stream-stream inner join of load and generation on the interval's UTC start.

    Each side is deduplicated first; by default both keep their rows in state so that a late
    interval on either side still finds its partner.  ``max_delay`` bounds that state with a
    watermark on both sides: rows later than it no longer match.
    """
    if max_delay:
        load = load.withWatermark("interval_start_utc", max_delay)
        mix = mix.withWatermark("interval_start_utc", max_delay)
    left = load.dropDuplicates(["interval_start_utc"]).select(
        F.col("interval_start_utc").alias("ts_utc"),
        strip_offset("interval_start_local").alias("timestamp"),
        nan_to_null("load").alias("load"),
    )
    right = mix.dropDuplicates(["interval_start_utc"]).select(
        F.col("interval_start_utc").alias("ts_utc"),
        nan_to_null("solar").alias("solar"),
        nan_to_null("wind").alias("wind"),
    )
    net = F.col("load") - (F.coalesce("solar", F.lit(0.0)) + F.coalesce("wind", F.lit(0.0)))
    return left.join(right, "ts_utc", "inner").select("ts_utc", "timestamp", net.alias("net_load"))


def run_net_load(spark: SparkSession, load_source: str, mix_source: str, table: str, checkpoint: str, trigger=None,
                 max_files_per_trigger=None, max_delay: str | None = None):
    """Append net load for each interval once both its load and generation rows have arrived."""
    load = stream_table(spark, load_source, schema_of("system_load"), max_files_per_trigger)
    mix = stream_table(spark, mix_source, schema_of("fuel_mix"), max_files_per_trigger)
    writer = (
        net_load_stream(load, mix, max_delay).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", table)
    )
    return _run(writer, trigger)


# ---------------------------------------------------------------- jobs over a tables folder


def _locations(spark: SparkSession, tables_dir: str, name: str):
    from gridspark.plans.curation import curated_location

    base = curated_location(spark, tables_dir, f"stream_{name}")
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def stream_rt_daily_spreads(spark, tables_dir):
    """Daily real-time TB4 spreads per node, maintained by a stream over the price feed."""
    table, ckpt = _locations(spark, tables_dir, "rt_daily_spreads")
    run_rt_daily_spreads(spark, os.path.join(tables_dir, "lmp.parquet"), table, ckpt)
    return read_published(spark, table).select("node", "day", "n_rows", "spread")


def stream_negative_price_counts(spark, tables_dir):
    """Distinct and negatively priced intervals per node, market and local day, maintained by a stream."""
    table, ckpt = _locations(spark, tables_dir, "negative_price_counts")
    run_negative_price_counts(spark, os.path.join(tables_dir, "lmp.parquet"), table, ckpt)
    return read_published(spark, table).select("node", "market", "day", "n_rows", "n_negative")


def stream_price_dedup(spark, tables_dir):
    """The curated price table fed by a deduplicating stream."""
    table, ckpt = _locations(spark, tables_dir, "price_dedup")
    run_price_dedup(spark, os.path.join(tables_dir, "lmp.parquet"), table, ckpt)
    return spark.read.parquet(table).select("node", "market", "ts_utc", "timestamp", "lmp")


def stream_net_load(spark, tables_dir):
    """Net load per interval from streams of load and generation."""
    table, ckpt = _locations(spark, tables_dir, "net_load")
    run_net_load(
        spark, os.path.join(tables_dir, "system_load.parquet"), os.path.join(tables_dir, "fuel_mix.parquet"), table, ckpt
    )
    return spark.read.parquet(table).select("ts_utc", "timestamp", "net_load")
