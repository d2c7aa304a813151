"""Battery assets: the master list, node map and versioned capability table.

Capability versions are valid over ``[valid_from, valid_to)``; a null ``valid_to`` is still
valid.  On a date ``d`` a battery version counts when ``cod <= d``, ``valid_from <= d`` and
``valid_to`` is null or later than ``d``.  Of the counting versions of a resource, the one with
the earliest ``valid_from`` is in force (a tie goes to the larger capacity).

As-of capacity is computed without a range join: every version is expanded into the calendar
dates it can count on (bounded by the requested calendar), the version in force is picked per
``(date, resource)`` with a partial aggregate, and dates without any resource are added from
the calendar with zero capacity.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions.time import date_lit, parse_date, period_end, period_step_months, utc_date
from gridspark.functions.values import nan_to_null
from gridspark.operators.common import fill_gaps
from gridspark.session import ensure_checkpoint_dir
from gridspark.sources.tables import require_columns

BATTERY_SOURCE = "LESR"
BROADCAST_KEYS = 1_000_000

MASTER_LIST_COLUMNS = (
    "RESOURCE_ID", "GEN_UNIT_NAME", "NET_DEPENDABLE_CAPACITY", "NAMEPLATE_CAPACITY", "OWNER_OR_QF",
    "ENERGY_SOURCE", "ZONE", "PTO_AREA", "COD", "BAA_ID", "UDC",
)


def with_table_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: a file's full path and the row's position in it.

    File-backed tables expose both through Spark's hidden ``_metadata`` column; other inputs
    fall back to the partition order.
    """
    try:
        return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except Exception:
        return df.select("*", F.lit("").alias("_file"), F.monotonically_increasing_id().alias("_row"))


def battery_master_list(master_list: DataFrame) -> DataFrame:
    """Single battery resources with an operation date: the first qualifying row per resource in table order.

    Keeps ``RESOURCE_AGG_TYPE = 'N'`` and ``ENERGY_SOURCE = 'LESR'`` exactly and a non-null
    ``COD``, which is parsed to a date.  The first row is found with a ``min`` over
    ``(file, row)`` structs, a partial aggregate, so a resource with many rows is never gathered.
    Ordered by ``COD``, latest first.
    """
    require_columns(master_list, ["RESOURCE_ID", "RESOURCE_AGG_TYPE", "ENERGY_SOURCE", "COD"], "master_list")
    ordered = with_table_order(master_list).where(
        (F.col("RESOURCE_AGG_TYPE") == "N") & (F.col("ENERGY_SOURCE") == BATTERY_SOURCE) & F.col("COD").isNotNull()
    )
    payload = [c for c in MASTER_LIST_COLUMNS if c != "RESOURCE_ID"]
    first = ordered.groupBy("RESOURCE_ID").agg(
        F.min(F.struct("_file", "_row", *payload)).alias("f")
    )
    out = first.select(
        "RESOURCE_ID",
        *[
            (F.try_to_date(F.col(f"f.{c}"), "yyyy-MM-dd") if c == "COD" else F.col(f"f.{c}")).alias(c)
            for c in payload
        ],
    )
    return out.select(*MASTER_LIST_COLUMNS).orderBy(F.desc_nulls_last("COD"))


def resource_nodes(nodes: DataFrame) -> DataFrame:
    """Distinct resource-to-node pairs, values as stored."""
    require_columns(nodes, ["RESOURCE_ID", "NODE_ID"], "resource_nodes")
    return nodes.select("RESOURCE_ID", "NODE_ID").distinct()


def asset_database(master_list: DataFrame, nodes: DataFrame) -> DataFrame:
    """The battery master list with its pricing nodes: one row per battery and node (null node when none)."""
    batteries = battery_master_list(master_list).select(
        "RESOURCE_ID", "GEN_UNIT_NAME", "NET_DEPENDABLE_CAPACITY", "ZONE", "COD"
    )
    pairs = resource_nodes(nodes).where(F.col("RESOURCE_ID").isNotNull())
    return batteries.join(pairs, "RESOURCE_ID", "left")


def battery_nodes(master_list: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct non-null pricing nodes of battery resources, as ``node``."""
    batteries = battery_master_list(master_list).select("RESOURCE_ID")
    pairs = resource_nodes(nodes)
    return (
        pairs.join(batteries, "RESOURCE_ID", "left_semi")
        .select(F.col("NODE_ID").alias("node"))
        .where(F.col("node").isNotNull())
        .distinct()
    )


def battery_node_prices(lmp: DataFrame, master_list: DataFrame, nodes: DataFrame, market: str = "da",
                        first_date="2025-01-01", final_date=None) -> DataFrame:
    """Prices at battery pricing nodes for one market and an operating-date range.

    The node set is applied as a left semi join.  It is bounded by the master list, not by the
    price table; adaptive execution broadcasts it when its measured size is small and falls back
    to a shuffle join otherwise.
    """
    from gridspark.operators.prices import distinct_intervals, price_rows
    from gridspark.sources.ranges import market_run

    market_run(market)
    raw = lmp.where(F.col("opr_dt") >= date_lit(first_date))
    if final_date:
        raw = raw.where(F.col("opr_dt") < date_lit(final_date))
    raw = raw.join(battery_nodes(master_list, nodes), "node", "left_semi")
    rows = distinct_intervals(price_rows(raw, market))
    return rows.select("node", "ts_utc", "timestamp", "lmp", "congestion_price")


# ---------------------------------------------------------------- capability versions


def battery_versions(gen_capabilities: DataFrame) -> DataFrame:
    """Battery versions with an operation date; exact repeats once; dates as UTC calendar dates."""
    require_columns(
        gen_capabilities, ["resource_id", "energy_source", "net_dependable_capacity", "cod", "valid_from", "valid_to"],
        "gen_capabilities",
    )
    rows = gen_capabilities.where((F.col("energy_source") == BATTERY_SOURCE) & F.col("cod").isNotNull()).dropDuplicates()
    return rows.select(
        "resource_id",
        "resource_name",
        nan_to_null("net_dependable_capacity").alias("net_dependable_capacity"),
        "zone",
        utc_date("cod").alias("cod"),
        utc_date("valid_from").alias("valid_from"),
        utc_date("valid_to").alias("valid_to"),
    )


def battery_assets(gen_capabilities: DataFrame) -> DataFrame:
    """Battery versions with an operation date, dates made plain; every version kept."""
    return battery_versions(gen_capabilities)


def new_operational_assets(gen_capabilities: DataFrame, date="2025-01-01") -> DataFrame:
    """Battery versions whose operation date is on or after ``date``, by operation date."""
    return battery_versions(gen_capabilities).where(F.col("cod") >= date_lit(date)).orderBy("cod")


def battery_capacity_history(gen_capabilities: DataFrame) -> DataFrame:
    """Each battery's capacity as runs of days without overlap: when it came, grew and went.

    A resource's capacity can only change where one of its versions begins or ends.  At each such date the
    version in force is chosen as everywhere here; equal neighbours then form one run.
    """
    versions = battery_versions(gen_capabilities).where("net_dependable_capacity IS NOT NULL AND valid_from IS NOT NULL")
    versions = versions.groupBy("resource_id").agg(F.collect_set(F.struct(
        "valid_from", (-F.col("net_dependable_capacity")).alias("less"), F.greatest("cod", "valid_from").alias("first"), "valid_to")).alias("versions"))
    in_force = """explode(transform(array_distinct(concat(versions.first, filter(versions.valid_to, d -> d IS NOT NULL))),
        d -> struct(d AS date, -array_min(filter(versions, v -> v.first <= d AND (v.valid_to IS NULL OR v.valid_to > d))).less AS mw)))"""
    steps = versions.select("resource_id", F.expr(in_force).alias("step")).select("resource_id", "step.*")
    by_date = Window.partitionBy("resource_id").orderBy("date")
    steps = steps.withColumn("before", F.lag("mw").over(by_date)).where("NOT (mw <=> before)")
    runs = steps.withColumn("end_date", F.lead("date").over(by_date)).where("mw IS NOT NULL")
    return runs.select(
        "resource_id", F.col("date").alias("start_date"), "end_date", F.col("mw").alias("capacity_mw"),
        (F.col("mw") - F.coalesce("before", F.lit(0.0))).alias("change_mw"))


def _in_force(expanded: DataFrame, extra=()) -> DataFrame:
    """Per (date, resource) the counting version with the earliest ``valid_from``, larger capacity on ties."""
    pick = F.min(
        F.struct(
            F.col("valid_from"),
            (-F.col("net_dependable_capacity")).alias("neg_cap"),
            F.col("net_dependable_capacity"),
            *[F.col(c) for c in extra],
        )
    ).alias("v")
    return expanded.groupBy("date", "resource_id").agg(pick)


def _expand_daily(versions: DataFrame, first, final) -> DataFrame:
    lo = F.greatest(F.col("cod"), F.col("valid_from"), date_lit(first))
    hi_open = F.coalesce(F.date_sub(F.col("valid_to"), 1), date_lit(final))
    hi = F.least(hi_open, date_lit(final))
    return versions.where(F.col("valid_from").isNotNull()).select(
        "*", F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("date")
    )


def month_or_quarter_ends(first, final, freq: str) -> list[_dt.date]:
    """Calendar month or quarter ends within ``[first, final]``."""
    step = period_step_months(freq)
    a, b = parse_date(first), parse_date(final)
    out = []
    y, m = a.year, a.month
    if step == 3:
        m = ((m - 1) // 3) * 3 + 1
    while True:
        ny, nm = (y + (m + step - 1) // 12, (m + step - 1) % 12 + 1)
        end = _dt.date(ny, nm, 1) - _dt.timedelta(days=1)
        if end > b:
            break
        if end >= a:
            out.append(end)
        y, m = ny, nm
    return out


def _expand_to_dates(versions: DataFrame, dates: list[_dt.date]) -> DataFrame:
    """Each version paired with the listed dates it counts on (the list is a short calendar)."""
    arr = F.array(*[date_lit(d) for d in dates]) if dates else F.array().cast("array<date>")
    d = F.col("date")
    counts = (F.col("cod") <= d) & (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") > d))
    return versions.where(F.col("valid_from").isNotNull()).select("*", F.explode(arr).alias("date")).where(counts)


def _calendar(spark: SparkSession, first, final) -> DataFrame:
    a, b = parse_date(first), parse_date(final)
    n = (b - a).days + 1
    return spark.range(max(n, 0)).select(F.date_add(date_lit(a), F.col("id").cast("int")).alias("date"))


def fleet_capacity_asof(gen_capabilities: DataFrame, first="2021-01-01", final="2025-06-30") -> DataFrame:
    """Operational battery fleet capacity on each day of ``[first, final]`` (0 when none)."""
    versions = battery_versions(gen_capabilities)
    chosen = _in_force(_expand_daily(versions, first, final))
    per_day = chosen.groupBy("date").agg(
        F.sum("v.net_dependable_capacity").alias("capacity_mw"), F.count(F.lit(1)).alias("n_resources")
    )
    calendar = _calendar(gen_capabilities.sparkSession, first, final)
    return calendar.join(per_day, "date", "left").select(
        "date",
        F.coalesce("capacity_mw", F.lit(0.0)).alias("capacity_mw"),
        F.coalesce("n_resources", F.lit(0)).cast("long").alias("n_resources"),
    )


def capacity_at_period_ends(gen_capabilities: DataFrame, freq: str = "month", first="2021-01-01",
                            final="2025-06-30", by_zone: bool = False) -> DataFrame:
    """Fleet capacity at each month or quarter end in ``[first, final]``; optionally per zone."""
    ends = month_or_quarter_ends(first, final, freq)
    versions = battery_versions(gen_capabilities)
    chosen = _in_force(_expand_to_dates(versions, ends), extra=("zone",))
    keys = ["date", F.col("v.zone").alias("zone")] if by_zone else ["date"]
    return chosen.groupBy(*keys).agg(
        F.sum("v.net_dependable_capacity").alias("capacity_mw"), F.count(F.lit(1)).alias("n_resources")
    ).withColumnRenamed("date", "period_end")


def with_capacity_change(df: DataFrame, x: str, order: str) -> DataFrame:
    """Existing and new capacity from a series ``x`` over few ordered periods.

    ``existing`` is the previous period's value (the value itself in the first period);
    ``new`` is the change from the previous period (null in the first, or when either is null).
    """
    w = Window.partitionBy(F.lit(1)).orderBy(order)
    prev = F.lag(x).over(w)
    first = F.row_number().over(w) == 1
    return df.select(
        order,
        F.when(first, F.col(x)).otherwise(prev).alias("existing_capacity"),
        F.when(first, F.lit(None).cast("double")).otherwise(F.col(x) - prev).alias("new_capacity"),
    )


def fleet_buildout(gen_capabilities: DataFrame, freq: str = "month", first="2021-01-01",
                   final="2025-06-30") -> DataFrame:
    """Existing and new battery capacity at each month or quarter end, from the capability versions."""
    ends = month_or_quarter_ends(first, final, freq)
    spark = gen_capabilities.sparkSession
    spine = spark.createDataFrame([(d,) for d in ends], "period_end date")
    cap = capacity_at_period_ends(gen_capabilities, freq, first, final)
    x = spine.join(cap, "period_end", "left").select(
        "period_end", F.coalesce("capacity_mw", F.lit(0.0)).alias("x")
    )
    return with_capacity_change(x, "x", "period_end")


def fleet_capacity_by_zone(gen_capabilities: DataFrame, first="2021-01-01", final="2025-06-30") -> DataFrame:
    """Operational battery capacity per zone at each month end; zones sum to the fleet build-out."""
    return capacity_at_period_ends(gen_capabilities, "month", first, final, by_zone=True).select(
        "period_end", "zone", "capacity_mw", "n_resources"
    )


def resource_capability_asof(gen_capabilities: DataFrame, date) -> DataFrame:
    """The capability version in force for each battery resource on ``date``."""
    d = parse_date(date)
    versions = battery_versions(gen_capabilities)
    chosen = _in_force(_expand_to_dates(versions, [d]), extra=("cod", "valid_to"))
    return chosen.select(
        "resource_id",
        F.col("v.net_dependable_capacity").alias("net_dependable_capacity"),
        F.col("v.cod").alias("cod"),
        F.col("v.valid_from").alias("valid_from"),
        F.col("v.valid_to").alias("valid_to"),
    )


# ---------------------------------------------------------------- index capacity


def _period_capacity(fleet_capacity: DataFrame, freq: str, first=None, final=None) -> DataFrame:
    step = period_step_months(freq)
    df = fleet_capacity.select("date", nan_to_null("mw_capacity").alias("mw"))
    if first is not None:
        df = df.where(F.col("date") >= date_lit(first))
    if final is not None:
        df = df.where(F.col("date") <= date_lit(final))
    slot = F.trunc("date", "month") if step == 1 else F.trunc("date", "quarter")
    per = df.groupBy(slot.alias("slot"), F.lit(1).alias("_k")).agg(
        F.max_by(F.col("date"), F.when(F.col("mw").isNotNull(), F.col("date"))).alias("as_of"),
        F.max_by(F.col("mw"), F.when(F.col("mw").isNotNull(), F.col("date"))).alias("mw_capacity"),
    )
    per = per.select(
        "slot", "_k",
        F.when(F.col("mw_capacity").isNotNull(), F.col("as_of")).alias("as_of"), "mw_capacity",
    )
    per = fill_gaps(per, ["_k"], "slot", f"{step} months", {})
    return per.select(period_end("slot", freq).alias("period_end"), "as_of", "mw_capacity")


def period_end_capacity(fleet_capacity: DataFrame, freq: str = "month") -> DataFrame:
    """Last known fleet capacity in each month or quarter, with the date it was known."""
    return _period_capacity(fleet_capacity, freq)


def fleet_buildout_from_index_capacity(fleet_capacity: DataFrame, freq: str = "month", first="2021-01-01",
                                       final="2025-06-30") -> DataFrame:
    """Build-out from the index's daily fleet capacity: last known capacity per period, existing and new."""
    per = _period_capacity(fleet_capacity, freq, first, final)
    return with_capacity_change(per, "mw_capacity", "period_end")


# ---------------------------------------------------------------- key sets


def _key_frame(spark: SparkSession, keys, name: str = "node") -> DataFrame:
    if isinstance(keys, DataFrame):
        return keys.select(F.col(keys.columns[0]).cast("string").alias(name))
    vals = [keys] if isinstance(keys, str) else list(keys)
    return spark.createDataFrame([(v,) for v in vals], f"{name} string")


def union_keys(spark: SparkSession, key_sets, name: str = "node") -> DataFrame:
    """Distinct union of several key sets (lists or one-column DataFrames); nulls dropped."""
    frames = [_key_frame(spark, k, name) for k in key_sets]
    if not frames:
        raise ValueError("at least one key set is needed")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col(name).isNotNull()).distinct()


def intersect_keys(spark: SparkSession, key_sets, name: str = "node") -> DataFrame:
    """Keys found in every key set; nulls dropped."""
    frames = [_key_frame(spark, k, name).where(F.col(name).isNotNull()) for k in key_sets]
    if not frames:
        raise ValueError("at least one key set is needed")
    out = frames[0].distinct()
    for f in frames[1:]:
        out = out.intersect(f)
    return out


def key_filter_join(df: DataFrame, keys: DataFrame, on, carry: bool = False) -> DataFrame:
    """Keep the rows of ``df`` whose ``on`` columns match a key row.

    A left semi join by default; with ``carry`` an inner join that also brings the key
    table's other columns.  Null keys never match.  Adaptive execution broadcasts the key side
    when its measured size is small and shuffles otherwise.
    """
    on = [on] if isinstance(on, str) else list(on)
    cond = None
    for c in on:
        x = F.col(c).isNotNull()
        cond = x if cond is None else cond & x
    keys = keys.where(cond)
    if carry:
        return df.join(keys, on, "inner")
    return df.join(keys.select(*on), on, "left_semi")


def prices_for_keys(lmp: DataFrame, keys: DataFrame, market: str) -> DataFrame:
    """Distinct intervals of one market at the given nodes: node, ts_utc, timestamp, lmp.

    The keys may come from a scan of the prices themselves, whose size says nothing about them, so they
    are worked out and counted first: a short list is broadcast and prices stay where they are.
    """
    from gridspark.operators.prices import distinct_intervals, price_rows

    ensure_checkpoint_dir(lmp.sparkSession)
    keys = keys.select("node").distinct().checkpoint()
    raw = key_filter_join(lmp, F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "node")
    return distinct_intervals(price_rows(raw, market)).select("node", "ts_utc", "timestamp", "lmp")


def prices_for_node_union(lmp: DataFrame, node_sets, market: str = "da") -> DataFrame:
    """Prices at the nodes of any of several key sets."""
    return prices_for_keys(lmp, union_keys(lmp.sparkSession, node_sets), market)


def prices_for_node_intersection(lmp: DataFrame, node_sets, market: str = "da") -> DataFrame:
    """Prices at the nodes present in every one of several key sets."""
    return prices_for_keys(lmp, intersect_keys(lmp.sparkSession, node_sets), market)
